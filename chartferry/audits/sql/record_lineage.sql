SELECT table_name AS target_table, id, patient_id, contact_id,
       NOT coalesce(created_at = updated_at, false) AS edited,
       CASE table_name
           WHEN 'contacts' THEN src_referral_id::VARCHAR
           WHEN 'patients' THEN src_patient_id::VARCHAR
           WHEN 'patient_contact_details' THEN src_patient_contact_id::VARCHAR
           WHEN 'appointments' THEN src_appointment_id
           WHEN 'surgeries' THEN src_surgery_id
           WHEN 'letters' THEN src_attached_file_id::VARCHAR
           WHEN 'scan_documents' THEN src_attached_file_id::VARCHAR
           ELSE src_id::VARCHAR END AS src_key
FROM target_record SEMI JOIN {{target_table_names}} USING (table_name)
