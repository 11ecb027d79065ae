"""mercato: a Spark-native warehouse and analytics toolkit for an online marketplace.

The package ingests the raw marketplace extracts (customers, orders, order lines,
payments, reviews, products, sellers, geolocation and category names), checks them
against declarative table contracts, cleans them through Bronze, Silver and Gold
layers, publishes a star schema in the Spark catalog, and answers sales, delivery,
satisfaction and payment questions.  Everything is expressed with DataFrame and SQL
operations so that Catalyst plans it and the same code runs on a laptop or a cluster.

Sub-packages:

* ``functions`` - column expressions shared by every job (money, dates, text, casts).
* ``sources``   - readers and writers: Parquet extracts, CSV files, catalog tables.
* ``operators`` - reusable DataFrame operators: contracts, deduplication, cleaning,
  the star schema, keyed upserts and profiling.
* ``plans``     - the marketplace jobs and reports built from those operators.
* ``streaming`` - the order change feed applied as a Structured Streaming query.
"""

__version__ = "0.1.0"
