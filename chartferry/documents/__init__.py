"""Document migration: link attachments to patients, assign target file names and copy the files.

A manifest assigns each file its target id once. The row load and the file copy both read that
manifest, which keeps each row consistent with its file name.
"""
