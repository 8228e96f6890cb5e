SELECT address_id, address1 || ' - ' || address2 AS label FROM address
