"""Data discovery tools for exploring an undocumented source database."""
