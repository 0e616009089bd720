"""End-to-end queries. Each takes ``(spark, tables_dir, **parameters)`` and returns a
DataFrame; ``tables_dir`` holds the landing tables as ``<name>.parquet``."""
