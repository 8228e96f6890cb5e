SELECT file_path, regexp_extract(file_path, '[^/]*$') AS file_hash,
       octet_length(file_bytes) AS size_bytes,
       file_path = left(file_hash, 3) || '/' || file_hash AS in_place
FROM file_store
