SELECT attached_file_id, notes_id, file_name,
       if(file_name = '', note_name || '.png', file_name) AS filename
FROM {{note_files}} JOIN attached_file USING (attached_file_id)
