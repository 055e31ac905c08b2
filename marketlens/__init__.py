"""marketlens: marketplace revenue, margin, delivery and seller-risk analytics on Spark.

Every analysis is a lazy ``DataFrame -> DataFrame`` function built from Spark's own
operators. ``marketlens.jobs`` wraps them as runnable jobs taking ``(spark, location)``.
"""

__version__ = "0.1.0"
