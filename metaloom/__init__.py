"""metaloom: metadata cataloging and governance on Apache Spark.

The package reads a relational source's information schema and a planning
tool's paged REST listing, scopes and enriches them, maps them to nested
catalog entities with stable qualified names, and checks written results
against declared contracts. It also audits a catalog for stale tables and
undocumented assets and archives finished workflow runs, in batch or with
Structured Streaming.

Layout:

* ``sources``    readers: Parquet tables with declared schemas, JDBC, paged REST
* ``functions``  column expressions (qualified names, text cleaning, time parsing)
* ``operators``  DataFrame -> DataFrame steps (filters, joins, aggregates, mappings)
* ``sinks``      raw, transformed, archive and findings zones, with write statistics
* ``plans``      end-to-end jobs that take a SparkSession and a folder of tables
* ``streaming``  Structured Streaming forms of the run archive and staleness watch
"""

__version__ = "0.1.0"
