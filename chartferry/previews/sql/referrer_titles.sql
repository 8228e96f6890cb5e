SELECT referrals_id, professional_title, coalesce(t.id, 1) AS title_id
FROM referrals LEFT JOIN target_lookup t
  ON t.table_name = 'titles' AND t.name IS NOT DISTINCT FROM
     if(professional_title LIKE '%.', replace(professional_title, '.', ''), professional_title)
