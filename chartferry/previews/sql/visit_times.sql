SELECT appointment_id, start_time, end_time FROM {{diary_in_target_terms}}
