WITH entries AS (
    SELECT if(a.route = 'scan' OR a.file_extension = '.dcm', 'scan', 'letter') AS manifest,
           a.attached_file_id, a.filename, a.file_hash AS hash, p.id AS tgt_patient_id,
           a.document_date, a.source_table, a.file_extension
    FROM {{audit_attachments}} a
    JOIN target_record p ON p.table_name = 'patients' AND p.src_patient_id = a.patient_id
), numbered AS (
    SELECT manifest,
           (SELECT coalesce(max(id), 0) FROM target_record
            WHERE table_name = if(manifest = 'scan', 'scan_documents', 'letters'))
           + row_number() OVER (
               PARTITION BY manifest
               ORDER BY attached_file_id, filename NULLS FIRST, tgt_patient_id,
                        document_date NULLS FIRST, source_table) AS id,
           * EXCLUDE (manifest)
    FROM entries
)
SELECT *, id || file_extension AS target_file FROM numbered
