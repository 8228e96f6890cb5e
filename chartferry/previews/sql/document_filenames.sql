WITH links AS {{collect_document_links}}, documents AS (
    SELECT d.table_name, d.id, d.src_attached_file_id AS file_id, p.src_patient_id, d.document_date,
           coalesce(lower(regexp_extract(d.description, '[^./\\][^/\\]*(\.[^./\\]*)$', 1)), '')
               AS own,
           row_number() OVER (PARTITION BY d.table_name, d.patient_id, file_id, d.document_date
                              ORDER BY d.id) AS turn
    FROM target_record d
    LEFT JOIN target_record p ON p.table_name = 'patients' AND p.id = d.patient_id
    WHERE d.table_name IN ('letters', 'scan_documents')
), ways AS (
    SELECT DISTINCT d.*, source_table
    FROM documents d LEFT JOIN links l ON l.attached_file_id = file_id
    QUALIFY rank() OVER (PARTITION BY table_name, id ORDER BY
        l.patient_id IS DISTINCT FROM src_patient_id
        OR l.document_date IS DISTINCT FROM d.document_date) = 1
), repaired AS (
    SELECT *, if(own = '' OR (source_table = 'image_attachment' AND own NOT IN (
                  '.pdf', '.doc', '.docx', '.dcm', '.rtf', '.htm', '.html')), '.png', own) AS ending
    FROM ways
), judged AS (
    SELECT *, (ending IN {{scan_extensions}}) = (table_name = 'scan_documents') AS fits
    FROM repaired
), placed AS (
    SELECT *, fits AND (turn - 1) % count(*) OVER (PARTITION BY table_name, id, fits) + 1
              = row_number() OVER (PARTITION BY table_name, id, fits ORDER BY source_table) AS due
    FROM judged
)
SELECT table_name AS target_table, id,
       id || first(ending ORDER BY due DESC, source_table) AS target_file
FROM placed GROUP BY table_name, id
