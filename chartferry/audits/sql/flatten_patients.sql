WITH insurances AS (
    SELECT person_id, count(*) AS n, min(insurance_id) AS insurance_id,
           first(plan_id ORDER BY insurance_id, plan_id NULLS LAST)
               FILTER (insurance_id IS NOT NULL) AS plan_id
    FROM source_tie WHERE table_name = 'person_ins_tie' GROUP BY person_id
), allergies AS (
    SELECT patient_id, count(*) AS n, string_agg(DISTINCT name, '; ' ORDER BY name) AS names
    FROM (SELECT patient_id, nullif(trim(allergy_description, ' '), '') AS name
          FROM source_tie WHERE table_name = 'patient_allergy_tie')
    GROUP BY patient_id
)
SELECT patient_id, coalesce(i.n, 0) AS insurance_rows, coalesce(a.n, 0) AS allergy_rows,
       coalesce(i.n, 1) * coalesce(a.n, 1) AS copies, insurance_id, plan_id, a.names AS allergies
FROM patient JOIN person USING (person_id)
LEFT JOIN insurances i USING (person_id) LEFT JOIN allergies a USING (patient_id)
