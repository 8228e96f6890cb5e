WITH patients AS (
    SELECT id, src_patient_id, lower(rtrim(first_name || '|' || dob || '|' || surname, ' ')) AS name
    FROM target_record WHERE table_name = 'patients'
)
SELECT id, coalesce(src_patient_id, (
    SELECT donor.src_patient_id FROM patients donor
    WHERE donor.name = p.name AND donor.src_patient_id IS NOT NULL ORDER BY donor.id LIMIT 1
)) AS src_patient_id
FROM patients p
