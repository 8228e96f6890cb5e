SELECT * EXCLUDE (manifest, tgt_patient_id) FROM {{copied_files}} WHERE manifest = 'letter'
