WITH figures AS (
    SELECT c.table_name, c.column_name, c.position, c.data_type, count(cell) AS filled,
           count(DISTINCT cell) AS distinct_count,
           count(*) FILTER (trim(cell, ' ') = '') AS blanks, max(length(cell))::INT AS longest
    FROM {{list_columns}} c
    LEFT JOIN {{source_cells}} v ON v.file = c.table_name AND v.column_name = c.column_name
    WHERE c.table_name NOT IN ('source_tie', 'source_lookup')
    GROUP BY ALL
)
SELECT table_name, column_name,
       first(filled) OVER (PARTITION BY table_name ORDER BY position) AS row_count,
       row_count - filled AS null_count, distinct_count,
       if(data_type = 'string', blanks, NULL) AS blank_count,
       if(data_type = 'string', longest, NULL) AS max_length,
       row_count > 0 AND distinct_count = row_count AS is_candidate_key
FROM figures
