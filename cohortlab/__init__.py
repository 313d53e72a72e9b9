"""cohortlab: statistics and predictive modelling on large tables, on Spark.

Sub-packages:

* ``sources``: reading the input tables and writing result tables.
* ``functions``: column expressions (missing values, densities, hashes).
* ``operators``: DataFrame operators (versions, splits, statistics, feature
  preparation, Naive Bayes, ridge regression, a small neural network,
  metrics, row validation).
* ``plans``: the end-to-end jobs over the draft-prospect tables.
* ``streaming``: the same work kept up to date from a stream of loads.
"""

__version__ = "0.1.0"
