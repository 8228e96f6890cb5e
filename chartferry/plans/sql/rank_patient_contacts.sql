SELECT id, patient_id, contact_type_id, contact_id,
       row_number() OVER (PARTITION BY patient_id, contact_type_id ORDER BY id) AS rank_in_type,
       row_number() OVER (ORDER BY patient_id, contact_type_id, id) AS position
FROM target_record
WHERE table_name = 'patient_contact_details' AND contact_type_id IN (3, 11, 4)
  AND patient_id IS NOT NULL AND contact_id IS NOT NULL
