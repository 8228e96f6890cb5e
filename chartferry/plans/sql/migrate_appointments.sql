WITH existing AS (
    SELECT id, src_appointment_id, patient_id, appointment_description_id, appointment_date,
           start_time, end_time, appointment_notes, appointment_status_id, reminders
    FROM target_record WHERE table_name = 'appointments'
), numbered AS (
    SELECT (SELECT coalesce(max(id), 0) FROM existing)
           + row_number() OVER (ORDER BY appointment_id) AS id,
           * EXCLUDE (appointment_id, appointment_type_id)
    FROM {{diary_in_target_terms}}
), loaded AS (
    SELECT * FROM existing
    UNION ALL
    SELECT * FROM numbered ANTI JOIN existing USING (src_appointment_id)
)
SELECT * REPLACE (CASE
    WHEN appointment_status_id <> 3 AND appointment_date >= DATE '2024-01-15' THEN 1
    WHEN appointment_status_id <> 3 AND appointment_date < DATE '2024-01-15' THEN 4
    ELSE appointment_status_id END AS appointment_status_id)
FROM loaded
