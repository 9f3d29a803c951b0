"""Data profiling for a delivery: table sizes, types, missing values, keys and column statistics."""
