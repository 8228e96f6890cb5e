SELECT referrals_id AS src_referral_id, phone1 AS work_phone, phone2 AS home_phone,
       phone3 AS mobile, web_site AS website
FROM referrals
