"""Writers for the five per-task result tables (Parquet or JDBC)."""
