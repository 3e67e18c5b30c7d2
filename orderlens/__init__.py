"""orderlens: Spark-native analytics for retail order data.

The package cleans dirty order exports (whole-row deduplication, number and
currency parsing, label normalisation, median imputation), flags unusually
large orders as possible fraud, ranks products for restocking and builds the
summary, chart, map and report tables of a sales dashboard.  Every operator is
a ``DataFrame -> DataFrame`` function made of built-in Spark expressions, so
the same code runs on a laptop and on a cluster.

Layout:

* ``functions``  - column expressions (number parsing, rounding, title case,
  stable hashing, hour bins).
* ``sources``    - reading, validating, generating and corrupting order tables;
  versioned writers and readers for job outputs.
* ``operators``  - cleaning steps, statistics, summaries, rankings,
  distributions, map layers and rule-based insights.
* ``plans``      - the batch jobs (cleaning, chart, map, report, end-to-end run)
  and one entry function per named query.
* ``streaming``  - Structured Streaming jobs over the order feed.
"""

__version__ = "0.1.0"
