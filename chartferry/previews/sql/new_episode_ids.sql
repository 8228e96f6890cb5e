SELECT (SELECT coalesce(max(id), 0) FROM target_record WHERE table_name = 'episodes')
       + row_number() OVER (ORDER BY chart.id) AS id, chart.id AS patient_id
FROM {{new_chart_ids}} chart
