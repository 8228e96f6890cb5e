WITH chosen AS (
    FROM patient WHERE md5(patient_id::VARCHAR) LIKE '0%'
), people AS (
    FROM person SEMI JOIN chosen USING (person_id)
), ties AS (
    FROM patient_referrals_tie SEMI JOIN chosen USING (patient_id)
), referrers AS (
    FROM referrals SEMI JOIN ties USING (referrals_id)
)
SELECT 'patient' AS table_name, patient_id AS row_id FROM chosen
UNION SELECT 'person', person_id FROM people
UNION SELECT 'appointment', appointment_id FROM appointment JOIN chosen USING (patient_id)
UNION SELECT 'patient_referrals_tie', patient_referrals_tie_id FROM ties
UNION SELECT 'referrals', referrals_id FROM referrers
UNION SELECT 'address', address_id FROM address JOIN people USING (address_id)
UNION SELECT 'address', address_id FROM address JOIN referrers USING (address_id)
UNION
SELECT 'attached_file', attached_file_id
FROM {{collect_document_links}} JOIN chosen USING (patient_id)
