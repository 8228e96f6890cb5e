WITH files AS (
    SELECT l.*, sha1(f.file_bytes) AS actual_hash
    FROM {{list_files}} l JOIN file_store f USING (file_path)
), registered AS (
    SELECT hash, count(*) AS registered_rows FROM attached_file GROUP BY hash
)
SELECT file_path, actual_hash, size_bytes, registered_rows,
       (SELECT min(other.file_path) FROM files other WHERE other.actual_hash = f.file_hash)
           AS intact_path
FROM files f JOIN registered ON registered.hash = f.file_hash
WHERE f.actual_hash <> f.file_hash
