"""Writers: keyed Parquet tables, topics, dead letters and JDBC targets."""
