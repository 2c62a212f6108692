"""alertcast: hourly alert-count forecasting and service monitoring on Apache Spark.

Every operator is a lazy ``DataFrame -> DataFrame`` function with the series key
as a column, so one plan covers one global series or millions of keyed series.
"""

__version__ = "0.1.0"
