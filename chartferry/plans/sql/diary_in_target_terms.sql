SELECT a.appointment_id, a.appointment_type_id, a.appointment_id::VARCHAR AS src_appointment_id,
       (SELECT max(p.id) FROM target_record p
        WHERE p.table_name = 'patients' AND p.src_patient_id = a.patient_id) AS patient_id,
       (SELECT max(d.id) FROM target_lookup d
        WHERE d.table_name = 'appointment_descriptions'
          AND d.src_description_id = a.appointment_type_id::VARCHAR) AS appointment_description_id,
       a.start_at::DATE AS appointment_date,
       strftime(a.start_at, '1970-02-01 %H:%M:%S')::TIMESTAMP AS start_time,
       strftime(a.end_at, '1970-02-01 %H:%M:%S')::TIMESTAMP AS end_time,
       a.notes AS appointment_notes, a.appointmentstatus_id AS appointment_status_id,
       a.autoremind_status_id AS reminders
FROM appointment a
