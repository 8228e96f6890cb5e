WITH held AS (
    SELECT appointment_id, resource_id, start_at, end_at FROM appointment
    WHERE end_at > start_at AND appointmentstatus_id IS DISTINCT FROM 3
)
SELECT a.appointment_id, a.resource_id, count(*) AS clashes
FROM held a JOIN held b
  ON a.resource_id = b.resource_id AND a.start_at < b.end_at AND b.start_at < a.end_at
WHERE a.appointment_id <> b.appointment_id
GROUP BY ALL
