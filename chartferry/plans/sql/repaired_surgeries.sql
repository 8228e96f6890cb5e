SELECT id, src_surgery_id, patient_id, admission_date,
       CASE WHEN surgery_date = '0000-00-00' THEN admission_date
            WHEN length(surgery_date) = 10
             AND try_cast(surgery_date AS DATE)::VARCHAR = surgery_date
            THEN try_cast(surgery_date AS DATE) END AS surgery_date,
       start_time, end_time, surgery_notes, surgery_status_id
FROM target_record WHERE table_name = 'surgeries'
