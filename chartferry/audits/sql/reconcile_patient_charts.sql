WITH charts AS (
    SELECT id, src_patient_id FROM target_record WHERE table_name = 'patients'
), items AS (
    SELECT patient_id, 'appointments' AS item, appointment_id AS key FROM appointment
    UNION ALL
    SELECT patient_id, 'patient_contact_details', patient_referrals_tie_id
    FROM patient_referrals_tie
    UNION ALL
    SELECT DISTINCT patient_id, 'letters', attached_file_id FROM {{collect_document_links}}
), traced AS (
    SELECT patient_id, item, EXISTS (
        FROM {{record_lineage}} r JOIN charts c ON c.id = r.patient_id
        WHERE replace(r.target_table, 'scan_documents', 'letters') = i.item
          AND r.src_key = i.key::VARCHAR AND c.src_patient_id = i.patient_id) AS arrived
    FROM items i
)
SELECT p.patient_id,
       (SELECT count(*) FROM charts WHERE src_patient_id = p.patient_id) AS target_copies,
       count(*) FILTER (item = 'appointments') AS source_appointments,
       count(*) FILTER (item = 'appointments' AND arrived) AS arrived_appointments,
       count(*) FILTER (item = 'patient_contact_details') AS source_links,
       count(*) FILTER (item = 'patient_contact_details' AND arrived) AS arrived_links,
       count(*) FILTER (item = 'letters') AS source_documents,
       count(*) FILTER (item = 'letters' AND arrived) AS arrived_documents,
       p.patient_id IN (SELECT src_patient_id FROM charts WHERE src_patient_id IS NOT NULL)
           AND count(*) FILTER (NOT arrived) = 0 AS complete
FROM patient p LEFT JOIN traced USING (patient_id)
GROUP BY p.patient_id
