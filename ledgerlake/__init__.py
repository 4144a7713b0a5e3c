"""ledgerlake: a retail sales warehouse and its reports, built on Spark DataFrames.

Raw shop exports (customers, stores, products, orders, order lines; every
column text, values as typed) are staged into a bronze layer, cleaned and
resolved into a typed silver layer, and published as a gold star schema
(one sales fact at order-line grain and four dimensions).  Reports, audits,
approximate summaries and streaming variants are plain DataFrame functions
over those layers, so Catalyst plans and distributes every step.

Packages:

* ``sources``   - reading the raw exports (Parquet or CSV) and storing layers.
* ``functions`` - column-level cleaning and date helpers.
* ``operators`` - reusable table operators (dedup, lookups, ranking, pairs,
  anchors, connected groups).
* ``plans``     - the warehouse jobs, reports and audits.
* ``streaming`` - Structured Streaming versions of the incremental jobs.
* ``jobs``      - one function per published query, taking ``(spark, source_dir)``.
"""

__version__ = "0.1.0"
