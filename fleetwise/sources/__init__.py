"""Table schemas, loading with schema checks, and atomic append/replace."""
