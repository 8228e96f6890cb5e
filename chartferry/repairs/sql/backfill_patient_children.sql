SELECT child.name AS target_table, p.id AS patient_id,
       (SELECT coalesce(max(id), 0) FROM target_record WHERE table_name = child.name)
       + row_number() OVER (PARTITION BY child.name ORDER BY p.id) AS id,
       1::BIGINT AS src_id
FROM target_record p, unnest(['medical_histories', 'personal_histories', 'episodes']) child(name)
WHERE p.table_name = 'patients' AND p.src_patient_id IS NOT NULL
  AND NOT EXISTS (FROM target_record c WHERE c.table_name = child.name AND c.patient_id = p.id)
