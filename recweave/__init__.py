"""recweave: rating analytics, recommendation and recommender evaluation on Spark.

Every operator takes and returns Spark DataFrames. Heavy work runs as Spark
joins, aggregations, windows and Arrow batches; nothing whole passes through
the driver.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
