WITH pointers AS (
    SELECT table_name, id, 'patient_id' AS column_name, patient_id AS value, 'patients' AS goal
    FROM target_record
    WHERE table_name IN ('medical_histories', 'personal_histories', 'episodes',
                         'patient_contact_details', 'appointments', 'surgeries', 'letters',
                         'scan_documents')
    UNION ALL
    SELECT table_name, id, 'contact_id', contact_id, 'contacts'
    FROM target_record WHERE table_name = 'patient_contact_details'
    UNION ALL
    SELECT table_name, id, 'contact_type_id', contact_type_id, 'contact_types'
    FROM target_record WHERE table_name IN ('contacts', 'patient_contact_details')
    UNION ALL
    SELECT table_name, id, 'appointment_description_id', appointment_description_id,
           'appointment_descriptions'
    FROM target_record WHERE table_name = 'appointments'
), ids AS (
    SELECT table_name AS goal, id AS value FROM target_record
    UNION ALL SELECT table_name, id FROM target_lookup
)
SELECT table_name AS target_table, id, column_name, value AS missing_id
FROM pointers ANTI JOIN ids USING (goal, value) WHERE value IS NOT NULL
