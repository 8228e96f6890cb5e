WITH native AS (
    SELECT id, name, src_plan_id FROM target_lookup
    WHERE table_name = 'insurance_plans' AND src_plan_id IS NULL
)
SELECT * FROM native
UNION ALL
SELECT (SELECT coalesce(max(id), 0) FROM native) + row_number() OVER (ORDER BY id),
       plan_type || ' - ' || description, id::VARCHAR
FROM source_lookup WHERE table_name = 'ins_plan_type'
