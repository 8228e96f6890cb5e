SELECT l.id, l.patient_id, l.contact_id, l.contact_type_id,
       if(r.id IS NOT NULL AND l.created_at = l.updated_at,
          (r.rank_in_type = 1)::INT, l.is_primary) AS is_primary
FROM target_record l LEFT JOIN {{rank_patient_contacts}} r ON r.id = l.id
WHERE l.table_name = 'patient_contact_details'
