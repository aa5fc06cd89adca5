"""Predefined jobs that run on a data directory. Each is a function of ``(spark, data_dir)``.

Jobs that persist tables take a dedicated ``work_dir``. If it is omitted, they write to a scratch
directory that exists for the lifetime of the Spark application.

Jobs whose result can be expressed in SQL have a DuckDB query of the same name in their package.
"""
