"""Rule-based entity resolution and grouping of related records."""
