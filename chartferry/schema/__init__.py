"""Source and target table schemas, and row validation rules."""
