SELECT id, if(created_at = updated_at, r.appointment_status_id, status_before)
           AS appointment_status_id
FROM target_record JOIN {{restated_statuses}} r USING (id) WHERE table_name = 'appointments'
