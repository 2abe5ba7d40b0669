"""Reading the raw inputs and publishing results: Parquet, JDBC and CSV."""
