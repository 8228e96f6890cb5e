WITH in_source AS (
    SELECT coalesce(strftime(start_at, '%Y-%m'), 'unknown') AS month, count(*) AS n,
           count(*) FILTER (appointmentstatus_id = 3) AS cancelled,
           sum(length(notes))::BIGINT AS chars
    FROM appointment GROUP BY 1
), in_target AS (
    SELECT coalesce(strftime(appointment_date, '%Y-%m'), 'unknown') AS month, count(*) AS n,
           count(*) FILTER (appointment_status_id = 3) AS cancelled,
           sum(length(appointment_notes))::BIGINT AS chars
    FROM target_record WHERE table_name = 'appointments' AND src_appointment_id IS NOT NULL
    GROUP BY 1
)
SELECT month, coalesce(s.n, 0) AS source_rows, coalesce(t.n, 0) AS target_rows,
       coalesce(s.cancelled, 0) AS source_cancelled, coalesce(t.cancelled, 0) AS target_cancelled,
       coalesce(s.chars, 0) AS source_note_chars, coalesce(t.chars, 0) AS target_note_chars,
       source_rows = target_rows AND source_cancelled = target_cancelled
           AND source_note_chars = target_note_chars AS balanced
FROM in_source s FULL JOIN in_target t USING (month)
