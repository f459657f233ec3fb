"""tillroll: a Spark-native retail sales warehouse.

The package stages retail order extracts (CSV landings, or tables holding
their rows), keeps item, customer and city dimensions, builds a sales fact in
which refunds are negative, maintains a weekly customer-retention mart, and
guards loads with data-quality checks recorded in an audit table.

Layout:

* ``functions``  column expressions (date keys, ISO weeks, signed amounts).
* ``sources``    extract readers: Parquet extract tables, CSV landings and
  landing-folder listings.
* ``sinks``      warehouse tables: creation, appends, partition replacement,
  column migrations and JDBC export.
* ``operators``  DataFrame transforms (dedup, surrogate ids, segments,
  dimensions).
* ``quality``    data-quality checks and the audit log.
* ``plans``      jobs that read, transform and write, plus report entry points.
* ``streaming``  Structured Streaming ingestion of arriving files.
"""
