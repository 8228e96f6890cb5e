WITH links AS (
    SELECT attached_file_id, source_table,
           if(file_extension IN {{scan_extensions}}, 'scan', 'letter') AS route
    FROM {{repaired_extensions}}
), needed AS (
    SELECT DISTINCT route || '_categories' AS table_name, source_table AS name FROM links
), categories AS (
    SELECT table_name, name, min(id) AS id FROM target_lookup GROUP BY ALL
    UNION ALL
    SELECT table_name, name,
           (SELECT coalesce(max(id), 0) FROM target_lookup c WHERE c.table_name = needed.table_name)
           + row_number() OVER (PARTITION BY table_name ORDER BY name)
    FROM needed ANTI JOIN target_lookup USING (table_name, name)
)
SELECT links.*, id AS category_id
FROM links JOIN categories ON table_name = route || '_categories' AND name = source_table
