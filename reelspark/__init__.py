"""reelspark: feature engineering, model training and film recommendation on Spark.

The package is organised by what a data team touches:

* ``sources``   - readers for the raw feeds (delimited text, LIBSVM, CSV) and the stored tables.
* ``functions`` - column expressions and small vectorised helpers (cleaning, hashing, vectors).
* ``operators`` - DataFrame -> DataFrame building blocks (ratings hygiene, TF-IDF, similarity
  joins, ranking, encoding, scaling, selection, models).
* ``plans``     - the batch jobs, each a function of ``(spark, data_dir)`` returning a DataFrame.
* ``streaming`` - Structured Streaming jobs over landing folders.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
