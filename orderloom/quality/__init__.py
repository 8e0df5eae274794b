"""Data quality reports: rows rejected by validation, values silently changed in staging, and orphaned foreign keys."""
