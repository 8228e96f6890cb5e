SELECT l.id, l.contact_id, if(c.id IS NULL, l.contact_type_id, c.contact_type_id) AS contact_type_id
FROM target_record l LEFT JOIN target_record c ON c.table_name = 'contacts' AND c.id = l.contact_id
WHERE l.table_name = 'patient_contact_details'
