"""Random forests and gradient boosting as Spark jobs over binned, sparse rows.

The same algorithm runs at every data size: tasks build histograms from their own partitions,
Spark sums the histograms, and each aggregation determines one level of splits. MLlib's trees
work similarly, but they densify sparse rows and fit one model at a time. Cross-validating a
stacked model takes 72 ensembles, and text rows are 98% zeros. Here rows stay sparse, and models
fitted on folds of the same training set share each pass over the data.

All random draws are hashes of the row key, and sums are exact up to many millions of rows, so a
fitted model does not depend on partitioning or task retries. Beyond that size, only tie-breaking
between equally good splits can vary.
"""
