"""End-to-end jobs over a folder of stored tables.  Each takes ``(spark, folder)`` and returns a
DataFrame; tables are read as ``<folder>/<name>.parquet``."""
