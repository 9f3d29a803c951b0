"""Incremental maintenance of stored sources and cohorts as corrections arrive."""
