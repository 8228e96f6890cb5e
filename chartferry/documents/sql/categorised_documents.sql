WITH categories AS (
    SELECT table_name, name, min(id) AS id
    FROM (SELECT table_name, name, id FROM target_lookup UNION ALL FROM {{new_categories}})
    GROUP BY ALL
)
SELECT m.*, c.id AS category_id
FROM {{build_manifests}} m
JOIN categories c ON c.table_name = m.manifest || '_categories' AND c.name = m.source_table
