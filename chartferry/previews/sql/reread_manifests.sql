SELECT * REPLACE (nullif(filename, '') AS filename) FROM {{build_manifests}}
