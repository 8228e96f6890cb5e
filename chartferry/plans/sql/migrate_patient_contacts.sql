WITH links AS (SELECT * FROM target_record WHERE table_name = 'patient_contact_details')
SELECT (SELECT coalesce(max(id), 0) FROM links)
       + row_number() OVER (ORDER BY src_patient_contact_id, patient_id, contact_id) AS id,
       *, 1 AS is_primary
FROM {{translated_ties}} ties ANTI JOIN links USING (src_patient_contact_id)
