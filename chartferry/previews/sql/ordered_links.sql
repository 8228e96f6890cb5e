SELECT patient_id, contact_type_id, id,
       row_number() OVER (ORDER BY patient_id NULLS FIRST, contact_type_id NULLS FIRST, id)
           AS position
FROM target_record WHERE table_name = 'patient_contact_details'
