"""boxoffice: a Spark-native cinema ticket-sales warehouse.

The package builds the star schema (calendar, clock, customer, promotion,
channel and showing dimensions plus a ticket-level fact), checks its keys
and required columns, moves it through Parquet, delimited text and JDBC,
streams new tickets into it and answers the ranking, top-n, moving-average
and summary reports over it.  Every job is a DataFrame plan: Catalyst picks
the physical strategy and the work runs on the executors.

Sub-packages:

- ``functions``  column expressions (calendar parts, ages, seeded draws)
- ``operators``  schema-independent building blocks (ranks, top-n, moving
  averages, dense ids, size-checked broadcasts, sketches)
- ``sources``    readers and writers (warehouse tables, TSV, CSV, JDBC,
  the raw ticket feed)
- ``plans``      the jobs: table builders, integrity checks, loads, reports
- ``streaming``  Structured Streaming ingestion and live aggregates
"""

from boxoffice.warehouse import Warehouse

__all__ = ["Warehouse"]
