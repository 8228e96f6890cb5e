SELECT a.address_id, a.address1, a.address2,
       l.id AS locality_id, l.city AS town, l.state AS county, l.zip AS postcode
FROM address a
LEFT JOIN source_lookup l ON l.table_name = 'citystatezip' AND l.id = a.citystatezip_id
