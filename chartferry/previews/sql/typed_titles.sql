FROM (SELECT salute AS name FROM person UNION SELECT professional_title FROM referrals)
WHERE name IS NOT NULL
