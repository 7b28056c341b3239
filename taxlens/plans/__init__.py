"""End-to-end jobs. Each takes ``(spark, data_dir)`` plus documented parameters."""
