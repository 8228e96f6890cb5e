SELECT appointment_id, start_at::DATE AS appointment_date FROM appointment
