SELECT appointment_id, start_at
FROM appointment ANTI JOIN target_record
  ON table_name = 'appointments' AND src_appointment_id = appointment_id::VARCHAR
