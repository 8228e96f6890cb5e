SELECT file_path, attached_file_id, patient_id, source_table FROM {{audit_attachments}}
