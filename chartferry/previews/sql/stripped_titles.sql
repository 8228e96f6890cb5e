SELECT person_id, salute,
       regexp_replace(coalesce(salute, ''), '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g') AS title
FROM person
