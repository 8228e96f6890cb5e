SELECT table_name, column_name, ordinal_position AS position,
       CASE c.data_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int'
                        WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
                        ELSE lower(c.data_type) END AS data_type,
       c.data_type IN ('INTEGER', 'BIGINT') AS searchable
FROM information_schema.columns c
WHERE table_name IN ('person', 'patient', 'address', 'referrals', 'patient_referrals_tie',
                     'appointment', 'attached_file', 'source_tie', 'source_lookup')
