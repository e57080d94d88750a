"""End-to-end jobs: each takes ``(spark, base_dir)`` and returns a DataFrame.

``base_dir`` holds the landed and stored tables as ``<name>.parquet``.
Jobs that write use a fresh versioned store seeded from ``base_dir``.
"""
