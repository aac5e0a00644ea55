"""I/O for Parquet extracts, published tables, the lookup service and the database."""
