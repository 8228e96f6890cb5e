SELECT p.id, p.primary_insurance_company_id AS src_insurance_id,
       i.id AS insurance_company_id, i.name AS insurer_name,
       CASE WHEN src_insurance_id IS NULL THEN 'uninsured'
            WHEN i.id IS NULL THEN 'unknown'
            ELSE 'translated' END AS outcome
FROM target_record p
LEFT JOIN {{migrate_insurers}} i ON i.src_insurer_id = p.primary_insurance_company_id::VARCHAR
WHERE p.table_name = 'patients' AND p.src_patient_id IS NOT NULL
