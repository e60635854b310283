-- Job id of every upload: file name up to its first underscore.
SELECT file_id, path, split_part(regexp_extract(path, '[^/]*$'), '_', 1) AS jobid FROM upload_files
