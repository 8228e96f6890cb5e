SELECT coalesce(last_updated, created)::DATE AS change_date, count(*) AS changed_rows,
       count(*) FILTER (last_updated > created) AS amended_rows,
       count(*) FILTER (created > start_at) AS back_entered_rows,
       count(*) FILTER (appointment_type_id = 193) AS surgery_rows,
       max(appointment_id) AS highest_appointment_id
FROM appointment WHERE change_date IS NOT NULL GROUP BY 1
