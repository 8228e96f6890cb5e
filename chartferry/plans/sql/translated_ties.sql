SELECT tie.patient_referrals_tie_id AS src_patient_contact_id,
       p.id AS patient_id, c.id AS contact_id, c.contact_type_id
FROM patient_referrals_tie tie
JOIN target_record c ON c.table_name = 'contacts' AND c.src_referral_id = tie.referrals_id
JOIN target_record p ON p.table_name = 'patients' AND p.src_patient_id = tie.patient_id
