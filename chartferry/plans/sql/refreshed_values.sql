WITH stored AS (
    SELECT table_name AS target_table, id, appointment_date AS day,
           appointment_status_id AS old_status, NULL AS surgery_date, NULL AS is_primary,
           false AS repaired
    FROM target_record WHERE table_name = 'appointments'
    UNION ALL
    SELECT s.table_name, s.id, r.surgery_date, s.surgery_status_id, r.surgery_date::VARCHAR, NULL,
           s.surgery_date IS DISTINCT FROM r.surgery_date::VARCHAR
    FROM target_record s JOIN {{repaired_surgeries}} r USING (id) WHERE s.table_name = 'surgeries'
    UNION ALL
    SELECT l.table_name, l.id, NULL, NULL, NULL, e.is_primary,
           l.is_primary IS DISTINCT FROM e.is_primary
    FROM target_record l JOIN {{elect_primary_contacts}} e USING (id)
    WHERE l.table_name = 'patient_contact_details'
), restated AS (
    SELECT *, old_status <> 3 AND day IS NOT NULL AS follows_date,
           if(follows_date, if(day >= DATE '2024-01-15', 1, 4), old_status) AS first_status,
           if(follows_date, if(day >= DATE '2024-01-16', 1, 4), old_status) AS status
    FROM stored
)
SELECT target_table, id, status, surgery_date, is_primary,
       CASE WHEN status <> first_status THEN DATE '2024-01-16'
            WHEN first_status <> old_status OR repaired THEN DATE '2024-01-15' END AS changed_on
FROM restated
