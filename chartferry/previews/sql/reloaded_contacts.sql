WITH native AS (
    SELECT id, src_referral_id FROM target_record
    WHERE table_name = 'contacts' AND src_referral_id IS NULL
)
FROM native
UNION ALL
SELECT (SELECT coalesce(max(id), 0) FROM native) + row_number() OVER (ORDER BY referrals_id),
       referrals_id
FROM referrals
