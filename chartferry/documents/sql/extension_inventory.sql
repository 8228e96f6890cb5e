WITH links AS (
    SELECT a.*, octet_length(f.file_bytes) AS size_bytes,
           row_number() OVER (PARTITION BY source_table, raw_extension, file_path) AS nth
    FROM {{audit_attachments}} a JOIN file_store f USING (file_path)
)
SELECT coalesce(source_table, 'unlinked') AS source_table, raw_extension, file_extension, route,
       count(*) AS links, count(DISTINCT file_path) AS files,
       (sum(size_bytes) FILTER (nth = 1))::BIGINT AS total_bytes
FROM links GROUP BY ALL
