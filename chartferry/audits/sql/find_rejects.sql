WITH texts AS (
    SELECT 'person' AS table_name, person_id AS row_id,
           unnest(['salute', 'first_name', 'last_name', 'email']) AS column_name,
           unnest([salute, first_name, last_name, email]) AS value
    FROM person
    UNION ALL SELECT 'attached_file', attached_file_id, 'file_name', file_name FROM attached_file
)
SELECT table_name, row_id, column_name, 'too_long' AS reason FROM texts WHERE length(value) > 255
UNION ALL
SELECT table_name, row_id, column_name, 'missing' FROM texts
WHERE value IS NULL AND column_name IN ('first_name', 'last_name')
UNION ALL
SELECT 'patient', patient_id, 'person_id', 'missing' FROM patient WHERE person_id IS NULL
UNION ALL
SELECT 'appointment', appointment_id, 'start_at', 'missing' FROM appointment WHERE start_at IS NULL
UNION ALL
SELECT 'attached_file', attached_file_id, 'hash', 'missing' FROM attached_file WHERE hash IS NULL
UNION ALL
SELECT 'patient', patient_id, 'patient_notes', 'too_long' FROM patient
WHERE strlen(patient_notes) > 65535
UNION ALL
SELECT 'appointment', appointment_id, 'notes', 'too_long' FROM appointment
WHERE strlen(notes) > 65535
UNION ALL
SELECT 'surgeries', t.id, 'surgery_date', 'bad_date'
FROM target_record t JOIN {{repaired_surgeries}} repaired USING (id)
WHERE t.table_name = 'surgeries' AND t.surgery_date IS NOT NULL
  AND (repaired.surgery_date IS NULL OR t.surgery_date = '0000-00-00')
UNION ALL
SELECT target_table, id,
       if(target_table = 'contacts', 'src_referral_id', 'src_appointment_id'), 'duplicate_key'
FROM {{record_lineage}}
WHERE target_table IN ('contacts', 'appointments')
QUALIFY count(src_key) OVER (PARTITION BY target_table, src_key) > 1
