"""Purchasing, production, stock and sales analytics on Apache Spark.

Every query is a function of ``(spark, source)`` that returns a DataFrame, where ``source`` is a
directory of Parquet tables or a store written by earlier jobs. Jobs that modify tables also take a
``target``, the store they write to.
"""

__version__ = "0.1.0"
