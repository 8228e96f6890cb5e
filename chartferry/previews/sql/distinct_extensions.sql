SELECT DISTINCT extension FROM {{file_extensions}}
