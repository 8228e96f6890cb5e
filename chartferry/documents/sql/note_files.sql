SELECT DISTINCT note.notes_id, tie.attached_file_id, note.patient_id, note.note_name, note.dated_at
FROM source_tie tie
JOIN source_tie note ON note.table_name = 'notes' AND note.notes_id = tie.notes_id
WHERE tie.table_name = 'notes_image_tie'
