"""Reading and writing: dump lines and XML, Parquet layers, JDBC, archives."""
