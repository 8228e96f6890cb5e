SELECT patient_id, person_id, last_name, birthday FROM patient JOIN person USING (person_id)
