WITH ids AS (
    SELECT table_name, id, id - lag(id) OVER (PARTITION BY table_name ORDER BY id) - 1 AS gap
    FROM (SELECT table_name, id FROM target_lookup
          UNION ALL SELECT table_name, id FROM target_record)
)
SELECT table_name AS target_table, count(id) AS row_count, coalesce(max(id), 0) AS max_id,
       coalesce(max(id), 0) + 1 AS next_id, count(*) FILTER (gap > 0) AS gaps,
       coalesce(sum(gap), 0)::BIGINT AS unused_ids, coalesce(max(gap), 0) AS longest_gap
FROM {{target_table_names}} LEFT JOIN ids USING (table_name)
GROUP BY table_name
