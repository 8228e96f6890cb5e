SELECT attached_file_id, left(hash, 3) || '/' || nullif(hash, '') AS source_path,
       attached_file_id // 1000 || '/' || attached_file_id AS target_path,
       if(file_path IS NULL, 'missing', 'copied') AS status,
       octet_length(file_bytes) AS size_bytes, sha1(file_bytes) AS sha1
FROM attached_file LEFT JOIN file_store ON file_path = left(hash, 3) || '/' || hash
