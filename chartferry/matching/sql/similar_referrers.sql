WITH named AS (
    SELECT referrals_id, citystatezip_id,
           nullif(trim(lower(first_name), E' \t'), '') || ' '
               || nullif(trim(lower(last_name), E' \t'), '') AS name
    FROM referrals JOIN address USING (address_id)
), sets AS (
    SELECT *, list_distinct([substr(name, i, 3) FOR i IN range(1, length(name) - 1)]) AS grams
    FROM named WHERE name IS NOT NULL
)
SELECT a.referrals_id, b.referrals_id AS other_referrals_id,
       len(list_intersect(a.grams, b.grams)) / len(list_distinct(a.grams || b.grams)) AS similarity
FROM sets a JOIN sets b ON a.citystatezip_id = b.citystatezip_id AND a.referrals_id < b.referrals_id
WHERE similarity >= 0.6
