"""Schedule and task-run analytics on Spark.

The package turns scheduler tables (calendar rules, cron rules, planned runs,
status changes, API requests and host monitoring samples) into the results a
scheduler and its dashboards need: expanded launch times, maintained rule and
run tables, searches, hourly status boards and fleet resource reports.

Layout:

* ``functions``  Column expressions (status codes, rule and cron parsing, text formats).
* ``operators``  DataFrame-to-DataFrame operators, free of storage.
* ``sources``    Typed reads and writes (Parquet, JDBC, JSON, CSV).
* ``plans``      Named jobs that read a folder of tables and run one operator chain.
* ``streaming``  Structured Streaming versions of the live views.
"""

__version__ = "0.1.0"
