SELECT COLUMNS(* EXCLUDE (manifest))::VARCHAR FROM {{reread_manifests}} WHERE manifest = 'letter'
