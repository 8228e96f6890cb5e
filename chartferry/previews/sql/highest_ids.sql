SELECT target_table, max_id FROM {{next_free_ids}}
