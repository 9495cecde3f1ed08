"""Seller-financing analytics on Spark.

Sellers take short credits, receive leads, are invoiced weekly and paid out
through a wallet.  The package turns those tables into portfolio metrics,
seller health scores, data-quality issue ledgers, idempotent batch and
streaming loads, a verified currency migration and multi-currency reports.

Layout:

* ``sources``   – reading tables, schemas and conformance of drifting inputs.
* ``functions`` – reusable column expressions (text normalisation, rounding,
  issue rows, rate lookup).
* ``operators`` – ``DataFrame -> DataFrame`` building blocks per domain.
* ``plans``     – whole jobs over a data folder, ``(spark, folder) -> DataFrame``.
* ``streaming`` – Structured Streaming forms of the loader and monitors.
"""

__version__ = "0.1.0"
