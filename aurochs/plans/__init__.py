"""Named end-to-end jobs.  Each takes ``(spark, data_dir)``, reads the tables
it needs from ``data_dir`` and returns a DataFrame; nothing is collected.

Where a job's result can be stated in plain SQL, the module keeps that SQL
beside the job as a constant (DuckDB dialect, tables as views of the same
names); the tests run both and compare.
"""
