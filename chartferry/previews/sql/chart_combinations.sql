SELECT p.patient_id, cover.insurance_id, cover.plan_id, allergy.allergy_description
FROM patient p
LEFT JOIN source_tie cover ON cover.table_name = 'person_ins_tie' AND cover.person_id = p.person_id
LEFT JOIN source_tie allergy
  ON allergy.table_name = 'patient_allergy_tie' AND allergy.patient_id = p.patient_id
