"""Seasonal travel analytics on Spark.

The package turns landed flight, hotel, fare-insight and weather API responses
into typed raw tables, rolls them up by month, fills price gaps, scores and
ranks every destination and month, tracks fare trends, and checks the results
with data-quality rules.  Every operator is a ``DataFrame -> DataFrame`` or
``Column -> Column`` function that handles all destinations in one Spark job.

Layout:

* ``sojourn.functions`` -- column expressions (rounding, money, months, text).
* ``sojourn.sources``   -- table schemas and readers, response-body parsing.
* ``sojourn.operators`` -- reusable building blocks (ordered scans, gap filling,
  scaling, fare trends, quality checks).
* ``sojourn.plans``     -- the models and jobs built from those blocks.
* ``sojourn.streaming`` -- Structured Streaming versions of the recurring jobs.
"""

__version__ = "0.1.0"
