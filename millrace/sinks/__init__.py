"""Where results go: keyed Parquet tables, per-batch folders, JDBC tables."""
