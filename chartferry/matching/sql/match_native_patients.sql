-- DuckDB counts edits in bytes, so each pair's characters are first recoded to one byte each.
WITH natives AS (
    SELECT id, dob AS born, trim(lower(first_name), E' \t') AS given,
           trim(lower(surname), E' \t') AS family
    FROM target_record WHERE table_name = 'patients' AND src_patient_id IS NULL
), patients AS (
    SELECT patient_id, birthday AS born, trim(lower(first_name), E' \t') AS given,
           trim(lower(last_name), E' \t') AS family
    FROM patient JOIN person USING (person_id)
), pairs AS (
    SELECT id, patient_id, [n.given, p.given, n.family, p.family] AS texts,
           list_distinct(string_split(n.given || p.given || n.family || p.family, '')) AS letters
    FROM natives n JOIN patients p USING (born)
    WHERE born <> DATE '1900-01-01'
      AND n.given <> '' AND n.family <> '' AND p.given <> '' AND p.family <> ''
), recoded AS (
    SELECT id, patient_id, [
        array_to_string([chr(list_position(letters, c)) FOR c IN string_split(text, '')], '')
        FOR text IN texts] AS texts
    FROM pairs
), measured AS (
    SELECT id, patient_id,
           levenshtein(texts[1], texts[2]) + levenshtein(texts[3], texts[4]) AS edits
    FROM recoded
)
SELECT id, first(patient_id ORDER BY edits, patient_id) AS src_patient_id,
       min(edits)::INT AS distance, count(*) AS candidates
FROM measured WHERE edits <= 2 GROUP BY id
