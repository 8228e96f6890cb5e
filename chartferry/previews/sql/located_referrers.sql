SELECT referrals_id, address1, address2, town, county, postcode
FROM referrals JOIN {{full_addresses}} USING (address_id) WHERE locality_id IS NOT NULL
