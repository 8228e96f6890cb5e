SELECT person_id, salute, if(salute LIKE '%.', replace(salute, '.', ''), salute) AS title
FROM person
