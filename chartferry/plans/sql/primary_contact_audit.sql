SELECT l.patient_id, l.contact_type_id, count(*) AS links,
       count(*) - count(*) FILTER (l.created_at = l.updated_at) AS edited_links,
       count(*) FILTER (l.is_primary = 1) AS primaries_before,
       count(*) FILTER (e.is_primary = 1) AS primaries_after, min(id) AS first_link_id
FROM target_record l
JOIN {{elect_primary_contacts}} e USING (id)
SEMI JOIN {{rank_patient_contacts}} USING (id)
WHERE l.table_name = 'patient_contact_details'
GROUP BY l.patient_id, l.contact_type_id HAVING primaries_after <> 1
