WITH patients AS (SELECT id, src_patient_id FROM target_record WHERE table_name = 'patients')
SELECT patient_id AS src_patient_id,
       (SELECT coalesce(max(id), 0) FROM patients) + row_number() OVER (ORDER BY patient_id) AS id
FROM patient ANTI JOIN patients ON patients.src_patient_id = patient_id
