-- The loads see only the sound rows, through subqueries that shadow the source's tables.
WITH rejects AS {{find_rejects}}, source_rows AS (
    SELECT 'patient' AS table_name, patient_id AS row_id, NULL AS chart,
           coalesce(person_id IN (SELECT row_id FROM rejects WHERE table_name = 'person'), false)
               AS unsound_person
    FROM patient
    UNION ALL SELECT 'appointment', appointment_id, patient_id, false FROM appointment
    UNION ALL SELECT 'patient_referrals_tie', patient_referrals_tie_id, patient_id, false
    FROM patient_referrals_tie
), given AS MATERIALIZED (
    SELECT CASE target_table WHEN 'patients' THEN 'patient' WHEN 'appointments' THEN 'appointment'
               WHEN 'patient_contact_details' THEN 'patient_referrals_tie' END AS table_name,
           src_key, id
    FROM {{record_lineage}}
), screened AS (
    SELECT *, EXISTS (FROM given g WHERE g.table_name = s.table_name
                                     AND g.src_key = s.row_id::VARCHAR) AS present,
           unsound_person OR EXISTS (FROM rejects r WHERE r.table_name = s.table_name
                                                      AND r.row_id = s.row_id) AS rejected
    FROM source_rows s
), judged AS MATERIALIZED (
    SELECT *, EXISTS (FROM screened p WHERE p.table_name = 'patient' AND p.row_id = s.chart
                                        AND p.rejected AND NOT p.present) AS held
    FROM screened s
), sound AS (
    SELECT table_name, row_id FROM judged WHERE NOT rejected AND NOT held
), sound_patients AS MATERIALIZED (
    FROM patient SEMI JOIN sound ON table_name = 'patient' AND row_id = patient_id
), sound_visits AS MATERIALIZED (
    FROM appointment SEMI JOIN sound ON table_name = 'appointment' AND row_id = appointment_id
), sound_ties AS MATERIALIZED (
    FROM patient_referrals_tie
    SEMI JOIN sound ON table_name = 'patient_referrals_tie' AND row_id = patient_referrals_tie_id
), with_people AS MATERIALIZED (
    WITH patient AS (FROM sound_patients)
    FROM target_record
    UNION ALL BY NAME
    SELECT 'contacts' AS table_name, id, src_referral_id, contact_type_id FROM {{migrate_contacts}}
    UNION ALL BY NAME SELECT 'patients' AS table_name, id, src_patient_id FROM {{migrate_patients}}
), written AS MATERIALIZED (
    WITH target_record AS (FROM with_people), appointment AS (FROM sound_visits),
         patient_referrals_tie AS (FROM sound_ties)
    FROM given
    UNION ALL SELECT 'patient', src_patient_id::VARCHAR, id
    FROM with_people WHERE table_name = 'patients'
    UNION ALL SELECT 'appointment', src_appointment_id, id FROM {{migrate_appointments}}
    UNION ALL SELECT 'patient_referrals_tie', src_patient_contact_id::VARCHAR, id
    FROM {{migrate_patient_contacts}}
)
SELECT j.table_name, row_id,
       CASE WHEN present THEN 'present' WHEN rejected THEN 'rejected' WHEN held THEN 'held'
            WHEN min(id) IS NOT NULL THEN 'loaded' ELSE 'dropped' END AS outcome,
       min(id) AS target_id
FROM judged j LEFT JOIN written w ON w.table_name = j.table_name AND w.src_key = row_id::VARCHAR
GROUP BY j.table_name, row_id, present, rejected, held
