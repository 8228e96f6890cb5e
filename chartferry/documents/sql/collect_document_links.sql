WITH owners AS (
    SELECT attached_file_id, patient_id, dated_at,
           if(table_name = 'patient_photo', table_name, 'image_attachment') AS source_table
    FROM source_tie
    WHERE table_name = 'patient_photo'
       OR (table_name = 'image_attachments' AND patient_id IS NOT NULL)
    UNION ALL BY NAME SELECT *, 'image_notes' AS source_table FROM {{note_files}}
    UNION ALL BY NAME SELECT * FROM {{xray_files}}
)
SELECT DISTINCT attached_file_id,
       if(source_table = 'image_notes' AND file_name = '', note_name || '.png', file_name)
           AS filename,
       hash, patient_id, dated_at::DATE AS document_date, source_table
FROM owners JOIN attached_file USING (attached_file_id)
