-- Every filled cell of the source as text. Its owner is its table, or its table within a stack.
WITH texts AS (
    SELECT 'person' AS file, COLUMNS(*)::VARCHAR FROM person
    UNION ALL BY NAME SELECT 'patient' AS file, COLUMNS(*)::VARCHAR FROM patient
    UNION ALL BY NAME SELECT 'address' AS file, COLUMNS(*)::VARCHAR FROM address
    UNION ALL BY NAME SELECT 'referrals' AS file, COLUMNS(*)::VARCHAR FROM referrals
    UNION ALL BY NAME
    SELECT 'patient_referrals_tie' AS file, COLUMNS(*)::VARCHAR FROM patient_referrals_tie
    UNION ALL BY NAME SELECT 'appointment' AS file, COLUMNS(*)::VARCHAR FROM appointment
    UNION ALL BY NAME SELECT 'attached_file' AS file, COLUMNS(*)::VARCHAR FROM attached_file
    UNION ALL BY NAME SELECT 'source_tie' AS file, COLUMNS(*)::VARCHAR FROM source_tie
    UNION ALL BY NAME SELECT 'source_lookup' AS file, COLUMNS(*)::VARCHAR FROM source_lookup
), cells AS (
    UNPIVOT texts ON COLUMNS(* EXCLUDE (file, table_name)) INTO NAME column_name VALUE cell
)
SELECT file, coalesce(cells.table_name, file) AS owner, c.column_name, position, data_type, cell
FROM cells JOIN {{list_columns}} c ON c.table_name = file AND c.column_name = cells.column_name
