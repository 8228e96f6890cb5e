SELECT id, surname, src_patient_id, NULL::BIGINT AS src_person_id
FROM target_record WHERE table_name = 'patients'
