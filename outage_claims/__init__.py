"""Service-level penalty analytics over outage-ticket tables, on Apache Spark.

The package turns raw compensation records (one row per service request,
incident and circuit) into the views a claims team works with: record
searches with a product label, date-range reports, claim statements,
correction merges and operational aggregates.

Layout:

* ``sources``   -- declared schemas, table readers, versioned table store, sinks
* ``functions`` -- column expressions (time texts, labels, money texts, id lists)
* ``operators`` -- DataFrame -> DataFrame building blocks (matching, filters,
  corrections, requests, graph clusters)
* ``plans``     -- user-level queries composed from the operators
* ``streaming`` -- Structured Streaming versions of the arriving-data jobs
* ``jobs``      -- every query as a function of (spark, tables_dir)
"""

__version__ = "0.1.0"
