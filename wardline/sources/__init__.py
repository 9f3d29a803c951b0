"""Reading deliveries and writing tables: CSV, Parquet, scratch space and versioned storage."""
