-- The test split of dataset filmreviews.
SELECT row_id, split, text FROM (
  SELECT row_id, split_part(regexp_extract(source_file, '[^/]*$'), '-', 1) AS split, text
  FROM review_corpus WHERE dataset = 'filmreviews'
) WHERE split IN ('test')
