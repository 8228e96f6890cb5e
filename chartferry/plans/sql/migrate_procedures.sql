WITH old_descriptions AS (
    SELECT id, src_description_id AS src_key, name, code
    FROM target_lookup WHERE table_name = 'appointment_descriptions'
), old_procedures AS (
    SELECT id, src_procedure_id AS src_key, name, code, rate, minutes, appointment_description_id
    FROM target_lookup WHERE table_name = 'procedures'
), old_bridge AS (
    SELECT id, minutes, appointment_description_id, procedure_id
    FROM target_lookup WHERE table_name = 'appointment_description_procedures'
), offered AS (
    SELECT *, id::VARCHAR AS src_key, row_number() OVER (PARTITION BY table_name ORDER BY id) AS n
    FROM source_lookup
), new_types AS (
    SELECT *, n + (SELECT coalesce(max(id), 0) FROM old_descriptions) AS description_id
    FROM offered ANTI JOIN old_descriptions USING (src_key) WHERE table_name = 'appointment_type'
), descriptions AS (
    SELECT * FROM old_descriptions
    UNION ALL
    SELECT description_id, src_key, appointment_desc, appointment_desc FROM new_types
), loaded_procedures AS (
    SELECT * FROM old_procedures
    UNION ALL
    SELECT n + (SELECT coalesce(max(id), 0) FROM old_procedures), src_key,
           short_description, code, unit_fee, min_per_unit_0_4, NULL
    FROM offered ANTI JOIN old_procedures USING (src_key) WHERE table_name = 'fee'
), procedures AS (
    SELECT p.* REPLACE (coalesce(
        (SELECT min(d.id) FROM descriptions d WHERE d.src_key = p.src_key),
        p.appointment_description_id) AS appointment_description_id)
    FROM loaded_procedures p
), loaded_bridge AS (
    SELECT * FROM old_bridge
    UNION ALL
    SELECT n + (SELECT coalesce(max(id), 0) FROM old_bridge), 15, description_id, NULL
    FROM new_types
), bridge AS (
    SELECT b.* REPLACE (coalesce(
        (SELECT min(p.id) FROM procedures p
         WHERE p.appointment_description_id = b.appointment_description_id),
        b.procedure_id) AS procedure_id)
    FROM loaded_bridge b
)
SELECT 'appointment_descriptions' AS target_table, * FROM descriptions
UNION ALL BY NAME
SELECT 'procedures' AS target_table, * FROM procedures
UNION ALL BY NAME
SELECT 'appointment_description_procedures' AS target_table, * FROM bridge
