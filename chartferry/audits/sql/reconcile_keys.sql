WITH source_keys AS (
    SELECT 'patients' AS target_table, patient_id::VARCHAR AS src_key FROM patient
    UNION ALL SELECT 'contacts', referrals_id::VARCHAR FROM referrals
    UNION ALL
    SELECT 'patient_contact_details', patient_referrals_tie_id::VARCHAR FROM patient_referrals_tie
    UNION ALL SELECT 'appointments', appointment_id::VARCHAR FROM appointment
    UNION ALL
    SELECT 'surgeries', appointment_id::VARCHAR FROM appointment WHERE appointment_type_id = 193
), records AS {{record_lineage}}, states AS (
    SELECT target_table, CASE count(id) WHEN 0 THEN 'pending' WHEN 1 THEN 'once' ELSE 'more' END
               AS state
    FROM source_keys LEFT JOIN records USING (target_table, src_key)
    GROUP BY target_table, src_key
    UNION ALL
    SELECT target_table, CASE WHEN r.src_key IS NULL THEN 'native'
                              WHEN s.src_key IS NULL THEN 'gone' ELSE 'matched' END
    FROM records r LEFT JOIN source_keys s USING (target_table, src_key)
)
SELECT target_table,
       count(*) FILTER (state IN ('pending', 'once', 'more')) AS source_rows,
       count(*) FILTER (state = 'pending') AS pending,
       count(*) FILTER (state = 'once') AS loaded_once,
       count(*) FILTER (state = 'more') AS loaded_repeatedly,
       count(*) FILTER (state IN ('native', 'matched', 'gone')) AS target_rows,
       count(*) FILTER (state = 'native') AS native_rows,
       count(*) FILTER (state = 'matched') AS matched_rows,
       count(*) FILTER (state = 'gone') AS source_gone_rows
FROM unnest(['patients', 'contacts', 'patient_contact_details', 'appointments', 'surgeries'])
     AS entities(target_table)
LEFT JOIN states USING (target_table)
GROUP BY target_table
