WITH records AS {{record_lineage}}, staying AS (
    FROM records
    WHERE (src_key IS NULL OR edited) AND target_table NOT IN ('patients', 'contacts')
), first_judged AS (
    SELECT r.*, CASE
        WHEN edited THEN 'kept_edited'
        WHEN target_table = 'patients' AND id IN (SELECT patient_id FROM staying)
        THEN 'kept_referenced'
        WHEN target_table = 'contacts' AND id IN (
            SELECT contact_id FROM staying WHERE target_table = 'patient_contact_details')
        THEN 'kept_referenced' END AS kept
    FROM records r WHERE src_key IS NOT NULL
)
SELECT target_table, id, CASE
    WHEN kept IS NOT NULL THEN kept
    WHEN target_table IN ('medical_histories', 'personal_histories', 'episodes')
     AND patient_id IN (
         SELECT id FROM first_judged WHERE target_table = 'patients' AND kept IS NOT NULL)
    THEN 'kept_with_patient'
    ELSE 'deleted' END AS action
FROM first_judged
