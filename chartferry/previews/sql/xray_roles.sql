FROM {{xray_files}}
