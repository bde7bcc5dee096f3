"""Named jobs over a folder of tables.

Each job is a function ``(spark, root, **parameters) -> DataFrame`` that
reads the tables it needs from ``root`` with their declared schemas and
runs one operator chain. Jobs that write tables put them in fresh folders
under the session's ``spark.checkpoint.dir`` and return what they wrote,
read back.

Where a job's result can be stated in SQL, the module defines it beside the
job as a constant (``<JOB>_SQL``), written for DuckDB over views named after
the tables; the tests compare each job with its SQL.
"""
