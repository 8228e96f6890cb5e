SELECT DISTINCT owner AS table_name, column_name
FROM {{source_cells}} WHERE data_type IN ('int', 'bigint') AND cell = '67017'
