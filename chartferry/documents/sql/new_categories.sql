WITH needed AS (
    SELECT DISTINCT manifest || '_categories' AS table_name, source_table AS name
    FROM {{build_manifests}}
)
SELECT table_name, name,
       (SELECT coalesce(max(id), 0) FROM target_lookup c WHERE c.table_name = needed.table_name)
       + row_number() OVER (PARTITION BY table_name ORDER BY name) AS id
FROM needed ANTI JOIN target_lookup USING (table_name, name)
