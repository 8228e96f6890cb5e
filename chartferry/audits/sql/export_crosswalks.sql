WITH lineage AS (
    SELECT target_table, id, src_key FROM {{record_lineage}}
    WHERE target_table NOT IN ('medical_histories', 'personal_histories', 'episodes')
    UNION ALL
    SELECT table_name, id, CASE table_name
        WHEN 'insurance_companies' THEN src_insurer_id
        WHEN 'insurance_plans' THEN src_plan_id
        WHEN 'hospitals' THEN src_office_id::VARCHAR
        WHEN 'contact_types' THEN src_referral_type_id::VARCHAR
        WHEN 'appointment_descriptions' THEN src_description_id
        WHEN 'procedures' THEN src_procedure_id END
    FROM target_lookup
)
SELECT target_table, src_key, max(id) AS target_id, min(id) AS first_target_id, count(*) AS copies
FROM lineage WHERE src_key IS NOT NULL GROUP BY ALL
