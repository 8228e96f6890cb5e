SELECT person_id, address1, address2, town, county, postcode
FROM person LEFT JOIN {{full_addresses}} USING (address_id)
