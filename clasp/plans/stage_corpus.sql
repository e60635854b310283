-- The staged snapshot of dataset filmreviews equals its rows.
SELECT row_id, text FROM review_corpus WHERE dataset = 'filmreviews'
