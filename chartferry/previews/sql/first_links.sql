SELECT patient_id, contact_type_id, id, (rank_in_type = 1)::INT AS is_first
FROM {{rank_patient_contacts}}
