SELECT appointment_id,
       row_number() OVER (ORDER BY patient_id NULLS FIRST, start_at NULLS FIRST, appointment_id)
           AS position,
       position + last_appointment AS new_appointment_id, position + last_episode AS new_episode_id
FROM appointment, (
    SELECT coalesce(max(id) FILTER (table_name = 'appointments'), 0) AS last_appointment,
           coalesce(max(id) FILTER (table_name = 'episodes'), 0) AS last_episode
    FROM target_record)
