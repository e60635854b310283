-- The 50 rows of dataset filmreviews with the smallest row ids.
SELECT row_id, text FROM review_corpus WHERE dataset = 'filmreviews' ORDER BY row_id LIMIT 50
