"""End-to-end jobs: housing charts and regression, device telemetry, raw
reading ingest, spec reading and validation, and deployment planning.

Every query function takes ``(spark, tables)`` where ``tables`` is the folder
holding the Parquet tables, and returns a lazy DataFrame (fits and histogram
ranges first run one small aggregate). Module-level ``*_SQL`` constants state
the same results in plain SQL over the tables as views; the tests run them in
DuckDB and compare.
"""
