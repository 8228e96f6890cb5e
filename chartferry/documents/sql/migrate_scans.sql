SELECT m.id, tgt_patient_id AS patient_id, nullif(filename, '') AS description, m.document_date,
       category_id AS scan_category_id, '.pdf' AS file_extension, 4 AS status,
       attached_file_id AS src_attached_file_id, hash AS src_hash
FROM {{categorised_documents}} m
ANTI JOIN target_record t ON t.table_name = 'scan_documents'
 AND t.src_attached_file_id = m.attached_file_id AND t.src_hash = m.hash
WHERE manifest = 'scan'
