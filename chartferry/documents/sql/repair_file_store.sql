WITH intact AS (
    SELECT attached_file_id, file_path, file_bytes,
           file_path = left(hash, 3) || '/' || hash AS placed
    FROM attached_file JOIN file_store ON sha1(file_bytes) = lower(hash)
    QUALIFY row_number() OVER (PARTITION BY attached_file_id ORDER BY placed DESC, file_path) = 1
)
SELECT attached_file_id, CASE
           WHEN NOT regexp_full_match(coalesce(hash, ''), '[0-9a-fA-F]{40}') THEN 'bad_hash'
           WHEN placed THEN 'kept'
           WHEN NOT placed THEN 'recovered'
           ELSE 'lost' END AS action,
       file_path AS from_path, octet_length(file_bytes) AS size_bytes, sha1(file_bytes) AS sha1
FROM attached_file LEFT JOIN intact USING (attached_file_id)
