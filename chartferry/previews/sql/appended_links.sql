SELECT id, src_patient_contact_id, patient_id, contact_id, contact_type_id, is_primary
FROM target_record WHERE table_name = 'patient_contact_details'
UNION ALL
FROM {{migrate_patient_contacts}}
