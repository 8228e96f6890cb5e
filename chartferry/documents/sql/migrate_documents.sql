WITH loaded AS (
    SELECT 'letter' AS manifest, id FROM {{migrate_letters}}
    UNION ALL
    SELECT 'scan', id FROM {{migrate_scans}}
)
SELECT c.manifest, c.id, c.tgt_patient_id,
       loaded.id IS NOT NULL AS has_row, c.status = 'copied' AS has_file,
       CASE WHEN has_row AND has_file THEN 'complete'
            WHEN has_row THEN 'row_without_file'
            WHEN has_file THEN 'file_without_row'
            ELSE 'neither' END AS state
FROM {{copied_files}} c LEFT JOIN loaded ON loaded.manifest = c.manifest AND loaded.id = c.id
