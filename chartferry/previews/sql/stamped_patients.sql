SELECT patient_id, 1 AS doctor_id, 1 AS created_user_id, 1 AS updated_user_id,
       TIMESTAMP '2024-01-15 12:00:00' AS created_at, created_at AS updated_at
FROM patient
