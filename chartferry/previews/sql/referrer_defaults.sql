SELECT referrals_id, coalesce(kind.id, 1) AS contact_type_id,
       coalesce(first_name, '') AS first_name, coalesce(middle_name, '') AS middle_name,
       coalesce(last_name, '') AS last_name
FROM referrals
LEFT JOIN source_lookup own ON own.table_name = 'referral_type' AND own.id = referral_type_id
LEFT JOIN target_lookup kind
  ON kind.table_name = 'contact_types' AND kind.src_referral_type_id = own.id
