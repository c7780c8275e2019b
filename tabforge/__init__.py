"""tabforge: feature engineering, profiling and regression validation for listing tables on Spark.

The package rebuilds a house-price regression workflow as Spark jobs:

* ``sources``    reading listing tables, missing-value normalisation, CSV line parsing, sinks
* ``functions``  column expressions (missing tokens, row-wise sums and products, buckets)
* ``operators``  exact ordering, group statistics, encoders, scalers, profiling, validation, models
* ``streaming``  Structured Streaming jobs over the listing revision feed
* ``plans``      ready-made queries of ``(spark, data_dir)`` composed from the above
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
