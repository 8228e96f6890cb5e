SELECT appointment_id, patient_id,
       row_number() OVER (PARTITION BY patient_id ORDER BY start_at NULLS FIRST, appointment_id)
           AS visit
FROM appointment
