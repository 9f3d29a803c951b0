"""The study pipeline: normalization, cohort stages, features and export."""
