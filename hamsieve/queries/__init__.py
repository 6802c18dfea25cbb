"""All jobs and reports as functions of ``(spark, data_dir)``, where ``data_dir`` holds the standard input tables.

Jobs that persist output write to a new directory under ``spark.checkpoint.dir``. The ``..._SQL``
constants are independent reference implementations in DuckDB SQL, which the tests compare with Spark.
"""
