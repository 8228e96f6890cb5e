WITH merged AS (
    SELECT id AS old_patient_id, min(id) OVER (PARTITION BY src_patient_id) AS new_patient_id
    FROM target_record WHERE table_name = 'patients' AND src_patient_id IS NOT NULL
    QUALIFY old_patient_id <> new_patient_id
)
SELECT 'patients' AS target_table, old_patient_id AS id, *, 'removed' AS action FROM merged
UNION ALL
SELECT table_name, id, merged.*, 'moved'
FROM target_record JOIN merged ON old_patient_id = patient_id
WHERE table_name IN ('medical_histories', 'personal_histories', 'episodes',
                     'patient_contact_details', 'appointments', 'surgeries', 'letters',
                     'scan_documents')
