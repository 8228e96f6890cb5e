-- File systems refuse names of more than 255 bytes.
WITH planned AS (
    SELECT *, left(hash, 3) || '/' || hash AS source_path,
           tgt_patient_id || if(manifest = 'scan', '/scans/verified/', '/letters/') || target_file
               AS target_path
    FROM {{build_manifests}}
)
SELECT manifest, tgt_patient_id, id, source_path, target_path,
       CASE WHEN file_path IS NULL THEN 'missing'
            WHEN strlen(target_file) > 255 THEN 'error'
            ELSE 'copied' END AS status,
       if(status = 'copied', octet_length(file_bytes), NULL) AS size_bytes,
       if(status = 'copied', sha1(file_bytes), NULL) AS sha1
FROM planned LEFT JOIN file_store ON file_path = source_path
