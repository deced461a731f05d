"""graftline: donor-recipient matching on Apache Spark.

The library cleans and validates registrations, pairs donors with recipients on
organ, city and a replaceable blood-compatibility table, scores and ranks the
candidates, upserts the chosen matches and reports on the registries. Every
operation is a DataFrame transformation that Spark plans and distributes.

Layout:

* ``functions``  column expressions (text cleaning, key folding, integer parsing, scores)
* ``sources``    typed table reading and writing, seed generators, stand-in registries
* ``operators``  reusable relational building blocks (canonical keys, pairs, ranking,
                 ordered positions, validation, upsert, reports)
* ``plans``      end-to-end matching, registration, audit and insight pipelines
* ``streaming``  Structured Streaming intake jobs
* ``jobs``       one callable per named job, taking ``(spark, root)``
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
