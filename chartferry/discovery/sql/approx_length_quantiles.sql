WITH lengths AS (
    SELECT 'patient' AS table_name, 'patient_notes' AS column_name, strlen(patient_notes) AS bytes
    FROM patient
    UNION ALL SELECT 'appointment', 'notes', strlen(notes) FROM appointment
    UNION ALL SELECT 'attached_file', 'file_name', strlen(file_name) FROM attached_file
    UNION ALL SELECT 'file_store', 'file_bytes', octet_length(file_bytes) FROM file_store
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY table_name ORDER BY bytes) AS place,
           count(*) OVER (PARTITION BY table_name) AS value_count
    FROM lengths WHERE bytes IS NOT NULL
)
SELECT table_name, column_name, percentile, value_count, bytes AS length_bytes
FROM ranked, unnest([50, 90, 99, 100]) AS wanted(percentile)
WHERE place = (percentile * value_count + 99) // 100
