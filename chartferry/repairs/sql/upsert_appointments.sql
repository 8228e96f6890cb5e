WITH existing AS (
    FROM target_record WHERE table_name = 'appointments'
), expected AS {{diary_in_target_terms}}, judged AS (
    SELECT t, s, CASE
        WHEN s.appointment_id IS NULL
          OR (t.appointment_date IS NOT DISTINCT FROM s.appointment_date
              AND t.start_time IS NOT DISTINCT FROM s.start_time
              AND t.end_time IS NOT DISTINCT FROM s.end_time
              AND t.appointment_notes IS NOT DISTINCT FROM s.appointment_notes) THEN 'unchanged'
        WHEN t.created_at = t.updated_at THEN 'updated'
        ELSE 'conflict' END AS action
    FROM existing t LEFT JOIN expected s ON s.src_appointment_id = t.src_appointment_id
)
SELECT t.id, t.src_appointment_id,
       if(action = 'updated', s.appointment_date, t.appointment_date) AS appointment_date,
       if(action = 'updated', s.start_time, t.start_time) AS start_time,
       if(action = 'updated', s.end_time, t.end_time) AS end_time,
       if(action = 'updated', s.appointment_notes, t.appointment_notes) AS appointment_notes,
       action
FROM judged
UNION ALL
SELECT (SELECT coalesce(max(id), 0) FROM existing) + row_number() OVER (ORDER BY appointment_id),
       src_appointment_id, appointment_date, start_time, end_time, appointment_notes, 'inserted'
FROM expected ANTI JOIN existing USING (src_appointment_id)
