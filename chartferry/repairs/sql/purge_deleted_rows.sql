WITH source_keys AS (
    SELECT unnest(['appointments', 'surgeries']) AS target_table, appointment_id::VARCHAR AS src_key
    FROM appointment
    UNION ALL
    SELECT 'patient_contact_details', patient_referrals_tie_id::VARCHAR FROM patient_referrals_tie
    UNION ALL
    SELECT unnest(['letters', 'scan_documents']), attached_file_id::VARCHAR FROM attached_file
)
SELECT target_table, id, src_key, if(edited, 'held', 'deleted') AS action
FROM {{record_lineage}} ANTI JOIN source_keys USING (target_table, src_key)
WHERE src_key IS NOT NULL AND target_table IN (
    'appointments', 'surgeries', 'patient_contact_details', 'letters', 'scan_documents')
