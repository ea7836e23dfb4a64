"""shoplens: retail sales analytics on Spark.

The library answers the same sales questions over two shapes of one shop's data:

* normalised tables (categories, products, tickets and ticket lines), and
* a nested catalogue document (categories holding products holding their sales).

It also validates and loads raw shop data, converts it between the relational, flat JSON
and hierarchical forms, generates stand-in data at any size, summarises benchmark timings,
and runs incremental and streaming loads.  Every job is a DataFrame plan built from Spark's
built-in operators so that Catalyst and the adaptive executor choose the physical strategy.

Subpackages:

``functions``  column expressions (money, dates, seeded draws, JSON shapes)
``operators``  reusable DataFrame operators (deduplication, numbering, checks, nesting)
``sources``    readers and writers (Parquet tables, JSON collections, catalogue export)
``plans``      the reports and jobs, one function per question
``streaming``  Structured Streaming versions of the incremental jobs
``jobs``       one ``(spark, root)`` entry point per job, reading the tables under ``root``
"""

__version__ = "0.1.0"
