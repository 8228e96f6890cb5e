WITH sized AS (
    SELECT tgt_patient_id, manifest, hash, octet_length(file_bytes) AS size_bytes
    FROM {{build_manifests}} LEFT JOIN file_store ON file_path = left(hash, 3) || '/' || hash
), levelled AS (
    SELECT 'folder' AS level, * FROM sized
    UNION ALL SELECT 'patient', tgt_patient_id, NULL, hash, size_bytes FROM sized
    UNION ALL SELECT 'total', NULL, NULL, hash, size_bytes FROM sized
    UNION ALL SELECT 'total', NULL, NULL, NULL, NULL
), counted AS (
    SELECT *, row_number() OVER (PARTITION BY level, tgt_patient_id, manifest, hash) AS nth
    FROM levelled
)
SELECT level, tgt_patient_id, manifest, count(size_bytes) AS files,
       count(hash) - count(size_bytes) AS missing_files,
       coalesce(sum(size_bytes), 0)::BIGINT AS total_bytes,
       coalesce(sum(size_bytes) FILTER (nth = 1), 0)::BIGINT AS distinct_bytes,
       coalesce(max(size_bytes), 0) AS largest_bytes
FROM counted GROUP BY ALL
