WITH hospitals AS (SELECT * FROM target_lookup WHERE table_name = 'hospitals')
SELECT (SELECT coalesce(max(id), 0) FROM hospitals) + row_number() OVER (ORDER BY o.id) AS id,
       o.id AS src_office_id, o.name, 4 AS type_id,
       a.address1, a.address2, a.town, a.county, a.postcode, o.phone, o.fax
FROM source_lookup o JOIN {{full_addresses}} a USING (address_id)
WHERE o.table_name = 'office' AND a.locality_id IS NOT NULL
  AND NOT EXISTS (FROM hospitals h WHERE h.src_office_id = o.id)
