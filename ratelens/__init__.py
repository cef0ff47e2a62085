"""ratelens: exploratory statistics and hypothesis tests for disease-rate tables on Spark.

Every operator is a function from DataFrames to a DataFrame built from Spark SQL
expressions, so the work stays distributed and lazy until the caller acts.
"""

__version__ = "0.1.0"
