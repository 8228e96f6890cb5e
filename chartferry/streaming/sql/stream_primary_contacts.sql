SELECT patient_id, contact_type_id,
       first(contact_id ORDER BY src_patient_contact_id, contact_id) AS contact_id,
       min(src_patient_contact_id) AS src_patient_contact_id, count(*) AS links
FROM {{translated_ties}} WHERE contact_type_id IN (3, 11, 4)
GROUP BY patient_id, contact_type_id
