"""Data quality checks for sources and cohorts. Each check returns its violations, so an empty result is a pass."""
