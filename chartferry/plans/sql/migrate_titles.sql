WITH typed AS (
    SELECT salute AS title FROM person
    UNION ALL
    SELECT professional_title FROM referrals
), cleaned AS (
    SELECT DISTINCT regexp_replace(
        coalesce(if(title LIKE '%.', replace(title, '.', ''), title), ''),
        '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g') AS name
    FROM typed
), titles AS (
    SELECT * FROM target_lookup WHERE table_name = 'titles'
)
SELECT (SELECT coalesce(max(id), 0) FROM titles) + row_number() OVER (ORDER BY name) AS id,
       name, 100 AS order_by,
       TIMESTAMP '2024-01-15 12:00:00' AS created_at,
       TIMESTAMP '2024-01-15 12:00:00' AS updated_at
FROM cleaned ANTI JOIN titles USING (name)
