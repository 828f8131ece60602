"""Ready-to-run jobs. Each takes ``(spark, data_dir)``, reads its feeds from that directory and returns a DataFrame.

Jobs that write tables also accept a ``warehouse``, which defaults to a temporary warehouse under
``spark.checkpoint.dir``. The ``sql`` directory contains equivalent plain SQL queries for most results.
"""
