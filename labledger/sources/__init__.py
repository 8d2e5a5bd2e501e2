"""Reading and publishing tables: Parquet scans, a versioned store, JDBC."""
