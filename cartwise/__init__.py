"""cartwise: customer segmentation and product-class recommendation on Spark.

The package turns point-of-sale export files into clean sales lines, builds
per-card behaviour features, segments customers with k-means, mines
association rules within each segment, derives ratings from purchase counts,
compares rating models by cross-validation and recommends unseen product
classes.  Every step is a DataFrame -> DataFrame function; whole jobs that
read and write tables live in ``cartwise.plans``.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
