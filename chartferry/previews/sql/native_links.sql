SELECT id, patient_id, contact_id FROM target_record
WHERE table_name = 'patient_contact_details' AND src_patient_contact_id IS NULL
  AND patient_id IS NOT NULL AND contact_id IS NOT NULL
