SELECT DISTINCT pattern, owner AS table_name, column_name
FROM {{source_cells}}, unnest(['67017', '19_7', '90%77']) AS patterns(pattern)
WHERE data_type IN ('int', 'bigint') AND cell LIKE '%' || pattern || '%'
