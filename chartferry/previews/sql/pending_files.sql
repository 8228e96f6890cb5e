SELECT attached_file_id AS src_attached_file_id, hash AS src_hash
FROM attached_file ANTI JOIN target_record t
  ON t.table_name IN ('letters', 'scan_documents')
 AND t.src_attached_file_id = attached_file_id AND t.src_hash = hash
