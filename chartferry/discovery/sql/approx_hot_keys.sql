SELECT file AS table_name, column_name, cell AS key_value, count(*) AS approx_rows
FROM {{source_cells}}
WHERE file || '.' || column_name IN (
    'appointment.patient_id', 'patient_referrals_tie.referrals_id', 'person.address_id',
    'person.phone3', 'person.email', 'attached_file.hash')
GROUP BY file, column_name, cell
QUALIFY 100 * count(*) >= sum(count(*)) OVER (PARTITION BY file, column_name)
