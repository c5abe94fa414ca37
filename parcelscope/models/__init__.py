"""Statistical models fitted on delivery counts pre-aggregated in Spark."""
