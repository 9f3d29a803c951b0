"""Reports and features that are derived from the cohort and its sources."""
