SELECT * FROM {{adopted_insurers}}
QUALIFY src_insurer_id IS NULL OR id = min(id) OVER (PARTITION BY src_insurer_id)
