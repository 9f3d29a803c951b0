"""Statistical models of the cohort, fitted with Spark aggregations and MLlib."""
