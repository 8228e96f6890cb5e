SELECT term, owner AS table_name, column_name, count(*) AS matching_rows
FROM {{source_cells}}, unnest(['penicillin', 'interpreter', 'café', '50%', 'dr.']) AS terms(term)
WHERE data_type = 'string' AND contains(lower(cell), term)
GROUP BY ALL
