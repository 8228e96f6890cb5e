FROM {{typed_titles}} typed ANTI JOIN target_lookup listed
  ON listed.table_name = 'titles' AND trim(upper(listed.name), ' ') = trim(upper(typed.name), ' ')
