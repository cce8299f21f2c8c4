"""contrail: flight data cleaning, loading and reporting on Apache Spark.

The package turns raw, untyped flight records into a validated star schema
(an airport dimension and a typed flight fact table) and derives reporting
tables from it: airport traffic, late-departure flags, carrier delay averages
and rankings, integrity checks, route-network metrics and streaming variants
of the ingest.

Layout:

- ``contrail.functions``  column expressions (parsing, casting, labels)
- ``contrail.operators``  reusable DataFrame operators that know nothing about
  flights: cleaning, relational steps, integrity checks, graph iterations
- ``contrail.sources``    readers and writers: CSV, Parquet tables, JDBC
- ``contrail.plans``      the flight data products built from the operators
- ``contrail.streaming``  Structured Streaming versions of the ingest
"""

__version__ = "0.2.1"
