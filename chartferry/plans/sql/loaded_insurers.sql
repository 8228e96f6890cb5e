WITH existing AS (
    SELECT id, name, address1, address2, town, postcode, src_insurer_id
    FROM target_lookup WHERE table_name = 'insurance_companies'
), carriers AS (
    SELECT (SELECT coalesce(max(id), 0) FROM existing) + row_number() OVER (ORDER BY i.id) AS id,
           i.carrier AS name, a.address1, a.address2, a.town, a.postcode,
           i.id::VARCHAR AS src_insurer_id
    FROM source_lookup i LEFT JOIN {{full_addresses}} a USING (address_id)
    WHERE i.table_name = 'insurance'
)
SELECT * FROM existing
UNION ALL
SELECT * FROM carriers ANTI JOIN existing USING (src_insurer_id)
