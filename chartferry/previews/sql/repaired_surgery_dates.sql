SELECT id, t.surgery_date AS stored, r.surgery_date AS repaired
FROM target_record t JOIN {{repaired_surgeries}} r USING (id) WHERE t.table_name = 'surgeries'
