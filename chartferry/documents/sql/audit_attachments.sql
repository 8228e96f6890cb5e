WITH matched AS (
    SELECT file_path, file_hash, attached_file_id, filename, patient_id, document_date,
           source_table,
           coalesce(lower(regexp_extract(filename, '[^./\\][^/\\]*(\.[^./\\]*)$', 1)), '')
               AS raw_extension
    FROM {{list_files}} f LEFT JOIN {{collect_document_links}} l ON l.hash = f.file_hash
), repaired AS (
    SELECT *, CASE
        WHEN raw_extension = '' THEN '.png'
        WHEN source_table = 'image_attachment'
         AND raw_extension NOT IN ('.pdf', '.doc', '.docx', '.dcm', '.rtf', '.htm', '.html')
        THEN '.png'
        ELSE raw_extension END AS file_extension
    FROM matched
)
SELECT *, if(file_extension IN ('.pdf', '.jpg', '.jp2', '.jpeg', '.png', '.tif', '.tiff',
                                '.html', '.htm'), 'scan', 'letter') AS route
FROM repaired
