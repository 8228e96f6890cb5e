WITH existing AS {{repaired_surgeries}}, numbered AS (
    SELECT (SELECT coalesce(max(id), 0) FROM existing)
           + row_number() OVER (ORDER BY appointment_id) AS id,
           src_appointment_id AS src_surgery_id, patient_id,
           appointment_date AS admission_date, appointment_date AS surgery_date,
           start_time, end_time, appointment_notes, appointment_status_id
    FROM {{diary_in_target_terms}} WHERE appointment_type_id = 193
), loaded AS (
    SELECT * FROM existing
    UNION ALL
    SELECT * FROM numbered ANTI JOIN existing USING (src_surgery_id)
)
SELECT * REPLACE (CASE
    WHEN surgery_status_id <> 3 AND surgery_date >= DATE '2024-01-15' THEN 1
    WHEN surgery_status_id <> 3 AND surgery_date < DATE '2024-01-15' THEN 4
    ELSE surgery_status_id END AS surgery_status_id)
FROM loaded
