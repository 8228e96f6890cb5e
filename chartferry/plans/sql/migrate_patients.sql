WITH patients AS (
    SELECT * FROM target_record WHERE table_name = 'patients'
), pending AS (
    SELECT c.patient_id AS src_patient_id, p.person_id AS src_person_id, title.id AS title_id,
           trim(p.first_name || ' ' || coalesce(p.middle_name, ''), ' ') AS first_name,
           p.last_name AS surname,
           trim(p.first_name || ' ' || coalesce(p.middle_name, ''), ' ') || ' ' || p.last_name
               AS display_name,
           p.birthday AS dob, if(p.pop_sex = 1, 1, 2) AS gender,
           if(p.death_date IS NULL, 0, 1) AS rip,
           a.address1, a.town AS address4, a.postcode,
           cover.insurance_id AS primary_insurance_company_id,
           cover.plan_id AS primary_insurance_plan_id,
           allergy.allergy_description AS allergies, c.patient_notes AS notes
    FROM patient c
    JOIN person p ON p.person_id = c.person_id
    LEFT JOIN {{full_addresses}} a ON a.address_id = p.address_id
    LEFT JOIN source_tie cover
      ON cover.table_name = 'person_ins_tie' AND cover.person_id = p.person_id
    LEFT JOIN source_tie allergy
      ON allergy.table_name = 'patient_allergy_tie' AND allergy.patient_id = c.patient_id
    LEFT JOIN target_lookup title
      ON title.table_name = 'titles' AND title.name IS NOT DISTINCT FROM
         if(p.salute LIKE '%.', replace(p.salute, '.', ''), p.salute)
    WHERE NOT EXISTS (FROM patients t WHERE t.src_patient_id = c.patient_id)
)
SELECT (SELECT coalesce(max(id), 0) FROM patients) + row_number() OVER (
           ORDER BY src_patient_id, primary_insurance_company_id NULLS FIRST,
                    primary_insurance_plan_id NULLS FIRST, allergies NULLS FIRST,
                    title_id NULLS FIRST) AS id, *
FROM pending
