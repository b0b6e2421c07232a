"""End-to-end jobs. Each public job function takes ``(spark, data_dir)``.

``data_dir`` is a folder holding one Parquet file per input table; the jobs
read only the columns they need. The ``*_SQL`` constants state the same
results as SQL over those tables (registered as views under their names);
the test suite runs them on DuckDB as an independent check.
"""
