WITH contacts AS (
    SELECT * FROM target_record WHERE table_name = 'contacts'
), pending AS (
    SELECT r.referrals_id AS src_referral_id,
           coalesce(kind.id, 1) AS contact_type_id, coalesce(title.id, 1) AS title_id,
           trim(concat(r.first_name, ' ', r.middle_name), ' ') AS first_name,
           r.last_name AS sur_name,
           trim(concat(r.first_name, ' ', r.middle_name, ' ', r.last_name), ' ') AS display_name,
           a.address1, a.address2, a.town, a.county, a.postcode,
           r.phone1 AS work_phone, r.phone2 AS home_phone, r.phone3 AS mobile,
           r.email, r.web_site AS website
    FROM referrals r
    LEFT JOIN {{full_addresses}} a USING (address_id)
    LEFT JOIN source_lookup rt ON rt.table_name = 'referral_type' AND rt.id = r.referral_type_id
    LEFT JOIN target_lookup kind
      ON kind.table_name = 'contact_types' AND kind.src_referral_type_id = rt.id
    LEFT JOIN target_lookup title
      ON title.table_name = 'titles' AND title.name IS NOT DISTINCT FROM
         if(r.professional_title LIKE '%.', replace(r.professional_title, '.', ''),
            r.professional_title)
    WHERE NOT EXISTS (FROM contacts c WHERE c.src_referral_id = r.referrals_id)
)
SELECT (SELECT coalesce(max(id), 0) FROM contacts)
       + row_number() OVER (ORDER BY src_referral_id, contact_type_id, title_id) AS id, *
FROM pending
