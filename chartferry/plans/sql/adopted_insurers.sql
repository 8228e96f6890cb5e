WITH loaded AS {{loaded_insurers}}
SELECT i.* REPLACE (coalesce(i.src_insurer_id, (
    SELECT donor.src_insurer_id FROM loaded donor
    WHERE donor.src_insurer_id IS NOT NULL
      AND lower(rtrim(donor.name, ' ')) = lower(rtrim(i.name, ' '))
    ORDER BY donor.id LIMIT 1
)) AS src_insurer_id)
FROM loaded i
