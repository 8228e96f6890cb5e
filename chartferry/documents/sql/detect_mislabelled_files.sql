WITH formats AS (
    SELECT file_path, CASE
        WHEN digits LIKE hex('%PDF') || '%' THEN 'pdf'
        WHEN digits LIKE '89504E47%' THEN 'png'
        WHEN digits LIKE 'FFD8FF%' THEN 'jpg'
        WHEN digits LIKE '49492A00%' OR digits LIKE '4D4D002A%' THEN 'tif'
        WHEN digits LIKE '0000000C6A50%' THEN 'jp2'
        WHEN digits LIKE 'D0CF11E0%' THEN 'doc'
        WHEN digits LIKE '504B0304%' THEN 'docx'
        WHEN digits LIKE hex('{\rtf') || '%' THEN 'rtf'
        WHEN regexp_matches(digits, '^3C[46]8[57]4[46]D[46]C') THEN 'html'
        WHEN substr(digits, 257, 8) = hex('DICM') THEN 'dcm' END AS content_format
    FROM (SELECT file_path, hex(file_bytes) AS digits FROM file_store)
)
SELECT DISTINCT file_path, attached_file_id, file_extension, content_format
FROM {{audit_attachments}} JOIN formats USING (file_path)
WHERE attached_file_id IS NOT NULL AND '.' || content_format <> CASE file_extension
    WHEN '.jpeg' THEN '.jpg' WHEN '.tiff' THEN '.tif' WHEN '.htm' THEN '.html'
    ELSE file_extension END
