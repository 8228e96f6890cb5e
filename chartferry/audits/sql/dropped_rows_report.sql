WITH loadable AS (
    SELECT patient_id FROM patient JOIN person USING (person_id)
), links AS {{collect_document_links}}, judged AS (
    SELECT 'office' AS table_name, o.id AS row_id,
           CASE WHEN a.address_id IS NULL THEN 'no_address'
                WHEN a.locality_id IS NULL THEN 'no_locality' END AS reason
    FROM source_lookup o LEFT JOIN {{full_addresses}} a ON a.address_id = o.address_id
    WHERE o.table_name = 'office'
    UNION ALL
    SELECT 'patient', patient_id, 'no_person' FROM patient ANTI JOIN loadable USING (patient_id)
    UNION ALL
    SELECT 'patient_referrals_tie', patient_referrals_tie_id, CASE
        WHEN NOT EXISTS (FROM loadable l WHERE l.patient_id = t.patient_id) THEN 'no_patient'
        WHEN NOT EXISTS (FROM referrals r WHERE r.referrals_id = t.referrals_id)
        THEN 'no_referrer' END
    FROM patient_referrals_tie t
    UNION ALL
    SELECT 'attached_file', attached_file_id, CASE
        WHEN attached_file_id NOT IN (SELECT attached_file_id FROM links) THEN 'no_owner'
        WHEN attached_file_id NOT IN (
            SELECT attached_file_id FROM links JOIN loadable USING (patient_id)) THEN 'no_patient'
        WHEN NOT EXISTS (FROM {{list_files}} WHERE file_hash = f.hash) THEN 'not_stored' END
    FROM attached_file f
)
FROM judged WHERE reason IS NOT NULL
