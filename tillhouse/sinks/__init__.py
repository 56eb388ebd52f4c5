"""Data sinks: the landing zone, Parquet tables and relational databases."""
