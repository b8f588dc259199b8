"""Predefined queries over a directory containing the five sensor tables as ``<name>.parquet``.

Each query is a function of ``(spark, tables)`` that runs a job or an operator with standard settings.
Any files it writes go to a new directory under ``spark.checkpoint.dir``. If the result can be expressed in
plain SQL, a ``<NAME>_SQL`` constant next to the query holds the DuckDB equivalent, and the tests compare the two.
"""
