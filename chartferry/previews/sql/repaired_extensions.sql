SELECT attached_file_id, source_table,
       coalesce(lower(regexp_extract(filename, '[^./\\][^/\\]*(\.[^./\\]*)$', 1)), '')
           AS raw_extension,
       if(raw_extension = '' OR (source_table = 'image_attachment' AND raw_extension NOT IN (
              '.pdf', '.doc', '.docx', '.dcm', '.rtf', '.htm', '.html')),
          '.png', raw_extension) AS file_extension
FROM {{collect_document_links}}
