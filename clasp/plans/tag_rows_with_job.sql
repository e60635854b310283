-- Rows of dataset filmreviews tagged with job id 0011234.
SELECT row_id, split_part(regexp_extract(source_file, '[^/]*$'), '-', 1) AS split, text, '0011234' AS jobid
FROM review_corpus WHERE dataset = 'filmreviews'
