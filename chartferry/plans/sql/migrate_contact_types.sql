WITH existing AS (
    SELECT id, trim(upper(name), ' ') AS name FROM target_lookup WHERE table_name = 'contact_types'
), offered AS (
    SELECT id, trim(upper(a_description), ' ') AS name
    FROM source_lookup WHERE table_name = 'referral_type'
)
SELECT (SELECT coalesce(max(id), 0) FROM existing) + row_number() OVER (ORDER BY o.id) AS id,
       o.id AS src_referral_type_id, o.name, o.name AS order_by
FROM offered o ANTI JOIN existing e ON e.name IS NOT DISTINCT FROM o.name
