WITH registered AS (
    SELECT hash, count(*) AS n FROM attached_file WHERE hash IS NOT NULL GROUP BY hash
), stored AS (
    SELECT file_hash AS hash, count(*) AS n, sum(size_bytes)::BIGINT AS bytes,
           bool_or(in_place) AS in_place
    FROM {{list_files}} GROUP BY file_hash
)
SELECT hash, coalesce(registered.n, 0) AS registered_rows, coalesce(stored.n, 0) AS stored_files,
       coalesce(bytes, 0) AS stored_bytes,
       CASE WHEN stored.n IS NULL THEN 'missing'
            WHEN registered.n IS NULL THEN 'unregistered'
            WHEN NOT in_place THEN 'misplaced'
            WHEN stored.n > 1 THEN 'extra_copies'
            ELSE 'ok' END AS status
FROM registered FULL JOIN stored USING (hash)
