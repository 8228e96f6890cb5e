SELECT attached_file_id, file_name,
       coalesce(lower(regexp_extract(file_name, '[^./\\][^/\\]*(\.[^./\\]*)$', 1)), '') AS extension
FROM attached_file
