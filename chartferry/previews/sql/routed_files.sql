WITH files AS (
    SELECT DISTINCT attached_file_id, source_table, file_extension AS extension
    FROM {{repaired_extensions}}
    UNION ALL
    SELECT attached_file_id, NULL, if(extension = '', '.png', extension)
    FROM {{file_extensions}} ANTI JOIN {{collect_document_links}} USING (attached_file_id)
)
SELECT if(extension IN {{scan_extensions}}, 'scan', 'letter') AS route, * FROM files
