SELECT hash, count(DISTINCT patient_id) AS patients,
       count(DISTINCT attached_file_id) AS registered_files,
       count(DISTINCT source_table) AS routes,
       first(patient_id ORDER BY document_date NULLS LAST, patient_id) AS first_patient_id,
       min(document_date) AS first_date
FROM {{collect_document_links}}
WHERE patient_id IS NOT NULL AND hash <> ''
GROUP BY hash HAVING patients > 1
