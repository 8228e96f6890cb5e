SELECT referrals_id, trim(concat(first_name, ' ', middle_name), ' ') AS given,
       trim(concat(first_name, ' ', middle_name, ' ', last_name), ' ') AS display
FROM referrals
