WITH titles AS (
    SELECT name FROM target_lookup WHERE table_name = 'titles'
    UNION ALL SELECT name FROM {{migrate_titles}}
), types AS (
    (SELECT src_referral_type_id AS referral_type_id FROM target_lookup
     WHERE table_name = 'contact_types'
     UNION ALL SELECT src_referral_type_id FROM {{migrate_contact_types}})
    INTERSECT
    SELECT id FROM source_lookup WHERE table_name = 'referral_type'
), typed AS (
    SELECT 'salute' AS source_column, salute AS raw_value FROM person
    UNION ALL SELECT 'professional_title', professional_title FROM referrals
), misses AS (
    FROM typed ANTI JOIN titles
      ON name IS NOT DISTINCT FROM if(raw_value LIKE '%.', replace(raw_value, '.', ''), raw_value)
    UNION ALL
    SELECT 'referral_type_id', referral_type_id::VARCHAR
    FROM referrals ANTI JOIN types USING (referral_type_id)
)
SELECT source_column, raw_value, count(*) AS source_rows,
       if(source_column = 'salute', NULL, 1::BIGINT) AS fallback_id
FROM misses GROUP BY source_column, raw_value
