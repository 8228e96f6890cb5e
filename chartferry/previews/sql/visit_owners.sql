SELECT appointment_id, patient_id FROM {{diary_in_target_terms}}
