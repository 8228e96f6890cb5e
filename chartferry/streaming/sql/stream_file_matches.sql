SELECT attached_file_id, file_path, file_name, size_bytes, in_place
FROM attached_file JOIN {{list_files}} ON file_hash = hash
