"""Ready-to-run jobs. Each takes ``(spark, source_dir)``, where ``source_dir`` holds the
warehouse's tables as Parquet files, and returns a DataFrame."""
