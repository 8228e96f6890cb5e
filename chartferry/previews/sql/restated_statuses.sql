SELECT id, t.appointment_date, loaded.appointment_status_id,
       t.appointment_status_id AS status_before
FROM target_record t JOIN {{migrate_appointments}} loaded USING (id)
WHERE t.table_name = 'appointments'
