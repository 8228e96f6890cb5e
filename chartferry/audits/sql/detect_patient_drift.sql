FROM (
    SELECT t.id, unnest(['first_name', 'surname', 'dob', 'mobile', 'emails']) AS column_name,
           t.src_patient_id,
           unnest([trim(p.first_name || ' ' || coalesce(p.middle_name, ''), ' '), p.last_name,
                   p.birthday::VARCHAR, p.phone3, p.email]) AS source_value,
           unnest([t.first_name, t.surname, t.dob::VARCHAR, t.mobile, t.emails]) AS target_value,
           NOT coalesce(t.created_at = t.updated_at, false) AS edited_in_target
    FROM target_record t
    JOIN patient c ON c.patient_id = t.src_patient_id
    JOIN person p ON p.person_id = c.person_id
    WHERE t.table_name = 'patients'
)
WHERE source_value IS DISTINCT FROM target_value
