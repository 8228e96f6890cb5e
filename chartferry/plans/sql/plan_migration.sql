WITH after_load AS (
    SELECT 'contacts' AS table_name, id FROM {{migrate_contacts}}
    UNION ALL SELECT 'patients', id FROM {{migrate_patients}}
    UNION ALL SELECT 'patient_contact_details', id FROM {{migrate_patient_contacts}}
    UNION ALL SELECT 'appointments', id FROM {{migrate_appointments}}
    UNION ALL SELECT 'surgeries', id FROM {{migrate_surgeries}}
), added AS (
    SELECT table_name, count(*) AS n, min(id) AS first_id, max(id) AS last_id
    FROM after_load ANTI JOIN target_record USING (table_name, id) GROUP BY ALL
), present AS (
    SELECT table_name, count(*) AS n, max(id) AS highest FROM target_record GROUP BY ALL
)
SELECT table_name AS target_table, coalesce(present.n, 0) AS rows_now,
       coalesce(highest, 0) AS max_id_now, added.n IS NOT NULL AS has_work,
       coalesce(added.n, 0) AS rows_to_add, first_id, last_id
FROM unnest(['contacts', 'patients', 'patient_contact_details', 'appointments', 'surgeries'])
     AS loads(table_name)
LEFT JOIN present USING (table_name) LEFT JOIN added USING (table_name)
