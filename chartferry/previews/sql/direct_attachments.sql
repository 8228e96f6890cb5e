SELECT DISTINCT table_name, attached_file_id, patient_id, dated_at::DATE AS dated_at
FROM source_tie WHERE table_name IN ('image_attachments', 'patient_photo')
