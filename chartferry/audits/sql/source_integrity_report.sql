WITH cells AS (
    SELECT 'patient' AS table_name, 'person_id' AS column_name, person_id AS value FROM patient
    UNION ALL SELECT 'person', 'address_id', address_id FROM person
    UNION ALL SELECT 'address', 'citystatezip_id', citystatezip_id FROM address
    UNION ALL
    SELECT 'referrals', unnest(['address_id', 'referral_type_id']),
           unnest([address_id, referral_type_id]) FROM referrals
    UNION ALL
    SELECT 'patient_referrals_tie', unnest(['patient_id', 'referrals_id']),
           unnest([patient_id, referrals_id]) FROM patient_referrals_tie
    UNION ALL
    SELECT 'appointment', unnest(['patient_id', 'appointment_type_id']),
           unnest([patient_id, appointment_type_id]) FROM appointment
    UNION ALL
    SELECT 'source_tie', unnest(['person_id', 'patient_id', 'insurance_id', 'attached_file_id']),
           unnest([person_id, patient_id, insurance_id, attached_file_id]) FROM source_tie
), known AS (
    SELECT 'person_id' AS column_name, person_id AS key FROM person
    UNION ALL SELECT 'patient_id', patient_id FROM patient
    UNION ALL SELECT 'address_id', address_id FROM address
    UNION ALL SELECT 'referrals_id', referrals_id FROM referrals
    UNION ALL SELECT 'attached_file_id', attached_file_id FROM attached_file
    UNION ALL SELECT table_name || '_id', id FROM source_lookup
), judged AS (
    SELECT cells.*, key, true AS counted
    FROM cells LEFT JOIN known ON known.column_name = cells.column_name AND key = value
)
SELECT table_name, column_name, count(counted) - count(value) AS null_rows,
       count(key) AS matched_rows, count(value) - count(key) AS dangling_rows,
       count(DISTINCT value) FILTER (key IS NULL) AS dangling_keys,
       min(value) FILTER (key IS NULL) AS lowest_dangling_key
FROM {{list_columns}} LEFT JOIN judged USING (table_name, column_name)
WHERE position > 1 AND table_name <> 'source_lookup' AND column_name IN (
    'person_id', 'address_id', 'citystatezip_id', 'referral_type_id', 'patient_id',
    'referrals_id', 'appointment_type_id', 'insurance_id', 'attached_file_id')
GROUP BY table_name, column_name
