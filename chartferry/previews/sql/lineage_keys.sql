SELECT id, src_appointment_id,
       if(regexp_full_match(src_appointment_id, '0|-?[1-9][0-9]*'),
          try_cast(src_appointment_id AS BIGINT), NULL) AS appointment_id
FROM target_record WHERE table_name = 'appointments'
