SELECT t.id, coalesce(t.patient_id, s.patient_id) AS patient_id,
       coalesce(t.appointment_description_id, s.appointment_description_id)
           AS appointment_description_id,
       t.patient_id IS NULL AND s.patient_id IS NOT NULL AS patient_filled,
       t.appointment_description_id IS NULL AND s.appointment_description_id IS NOT NULL
           AS description_filled
FROM target_record t JOIN {{diary_in_target_terms}} s USING (src_appointment_id)
WHERE t.table_name = 'appointments' AND (patient_filled OR description_filled)
