"""End-to-end jobs.  Each job is a function of ``(spark, data_dir)`` that reads
the input tables under ``data_dir`` and returns its result as a DataFrame;
jobs that maintain stores also write them under the session's shared folder.

Modules with jobs also carry DuckDB SQL constants (``*_SQL``) that state the
same result over the same tables; the tests compare the two.
"""
