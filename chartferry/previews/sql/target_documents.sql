SELECT patient_id, document_date, description
FROM target_record WHERE table_name IN ('letters', 'scan_documents')
