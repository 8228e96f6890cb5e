SELECT attached_file_id, left(hash, 3) || '/' || hash AS source_path FROM attached_file
