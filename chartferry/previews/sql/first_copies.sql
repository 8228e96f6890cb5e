SELECT id, src_patient_id FROM target_record WHERE table_name = 'patients'
QUALIFY src_patient_id IS NULL OR id = min(id) OVER (PARTITION BY src_patient_id)
