SELECT target_table, f.id,
       patient_id || if(target_table = 'letters', '/letters/', '/scans/verified/') || target_file
           AS target_path
FROM {{document_filenames}} f JOIN target_record t ON t.table_name = target_table AND t.id = f.id
