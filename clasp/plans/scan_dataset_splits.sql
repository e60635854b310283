-- Every row of dataset filmreviews with the split taken from its file name.
SELECT row_id, split_part(regexp_extract(source_file, '[^/]*$'), '-', 1) AS split, text
FROM review_corpus WHERE dataset = 'filmreviews'
