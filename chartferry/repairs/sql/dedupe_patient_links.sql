WITH links AS (FROM target_record WHERE table_name = 'patient_contact_details')
SELECT id, patient_id, contact_id, contact_type_id,
       if(bool_or(is_primary = 1) OVER same, 1, is_primary) AS is_primary,
       src_patient_contact_id, count(*) OVER same AS merged_rows
FROM links WHERE patient_id IS NOT NULL AND contact_id IS NOT NULL
WINDOW same AS (PARTITION BY patient_id, contact_id, contact_type_id)
QUALIFY id = min(id) OVER same
UNION ALL
SELECT id, patient_id, contact_id, contact_type_id, is_primary, src_patient_contact_id, 1
FROM links WHERE patient_id IS NULL OR contact_id IS NULL
