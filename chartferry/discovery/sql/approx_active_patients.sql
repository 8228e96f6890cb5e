WITH visits AS (
    SELECT patient_id, date_trunc('month', start_at)::DATE AS month, NOT EXISTS (
        FROM target_record t WHERE t.table_name = 'patients' AND t.src_patient_id = a.patient_id
    ) AS pending
    FROM appointment a WHERE patient_id IS NOT NULL AND start_at IS NOT NULL
)
SELECT cutoff, count(*) AS appointments, count(DISTINCT patient_id) AS approx_patients,
       count(DISTINCT patient_id) FILTER (pending) AS approx_pending
FROM (SELECT DISTINCT month AS cutoff FROM visits) JOIN visits ON month >= cutoff
GROUP BY cutoff
