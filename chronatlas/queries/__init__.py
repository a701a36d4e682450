"""Query entry points over a folder of Parquet tables. Each takes ``(spark, data_dir)``."""
