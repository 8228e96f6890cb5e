SELECT appointment_id, patient_id, start_at FROM appointment
WHERE appointment_type_id = 193 AND appointmentstatus_id <> 3
  AND start_at >= TIMESTAMP '2024-01-15 12:00:00'
