WITH sets AS (
    SELECT *, count(*) OVER (PARTITION BY file, column_name) AS size
    FROM (SELECT DISTINCT file, column_name, position, cell FROM {{source_cells}}
          WHERE data_type = 'bigint' AND file <> 'source_lookup')
)
SELECT c.file AS table_name, c.column_name, k.file AS key_table, c.size AS distinct_values,
       count(*) AS shared_values, count(*) / c.size AS containment, count(*) / k.size AS coverage
FROM sets c JOIN sets k USING (cell)
WHERE c.position > 1 AND k.position = 1
  AND k.file IN ('person', 'patient', 'address', 'referrals', 'attached_file')
GROUP BY c.file, c.column_name, k.file, c.size, k.size
HAVING 10 * count(*) >= 9 * c.size
