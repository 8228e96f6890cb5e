SELECT referrals_id, last_name, trim(upper(replace(last_name, 'ß', 'ss')), ' ') AS key
FROM referrals
