"""Placing customers in existing segments by their nearest centroid.

The centroids are a small model: the mean feature vector of each segment's members.
Once computed they stay fixed, so where a customer is placed depends on that
customer alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cartwise.operators import features as feat
from cartwise.operators.segmentation import feature_vectors

TIE = 1e-9  # distances this close to the smallest, relative to it, are equal


def segment_centroids(labelled: DataFrame) -> DataFrame:
    """(segment, centre): the mean vector of each segment's labelled feature rows."""
    members = feature_vectors(labelled).join(labelled.select("customer_id", "segment"), "customer_id")
    return (members.select("segment", F.posexplode("x")).groupBy("segment", "pos").agg(F.avg("col").alias("mean"))
            .groupBy("segment").agg(F.transform(F.array_sort(F.collect_list(F.struct("pos", "mean"))),
                                                lambda s: s["mean"]).alias("centre")))


def place_customers(features: DataFrame, centroids: DataFrame) -> DataFrame:
    """(customer_id, segment): the segment with the nearest centroid, the smallest number
    among equally near ones.  Without centroids there are no rows."""
    def distance(centre):
        return F.sqrt(F.aggregate(F.zip_with("x", centre, lambda a, b: (a - b) * (a - b)),
                                  F.lit(0.0), lambda total, v: total + v))

    # One row with a vector for each segment
    model = centroids.agg(F.collect_list(F.struct("segment", "centre")).alias("model")).filter(F.size("model") > 0)
    near = F.transform("model", lambda s: F.struct(distance(s["centre"]).alias("d"), s["segment"].alias("segment")))
    least = F.array_min(F.col("near")["d"])
    return (feature_vectors(features).crossJoin(F.broadcast(model)).select("customer_id", near.alias("near"))
            .withColumn("least", least)
            .select("customer_id", F.array_min(F.filter(
                "near", lambda s: s["d"] <= F.col("least") * (1 + TIE))["segment"]).alias("segment")))


def complete_segments(features: DataFrame, card_clusters: DataFrame) -> DataFrame:
    """The segment file with a row for every customer: existing assignments as they are, and
    customers without one placed by nearest centroid (``is_new``)."""
    known = card_clusters.select(F.col("smart_card").alias("customer_id"), F.col("cluster").alias("segment"))
    centroids = segment_centroids(feat.label_features(features, card_clusters))
    placed = place_customers(features.join(known, "customer_id", "left_anti"), centroids)
    return known.withColumn("is_new", F.lit(False)).unionByName(placed.withColumn("is_new", F.lit(True)))


def segment_movements(sales: DataFrame, centroids: DataFrame) -> DataFrame:
    """Each customer's segment by the lines of each calendar year alone, and the segment of the
    year before (null without lines then).

    All years are worked out at once: a customer's year takes the place of the customer.
    """
    dated = sales.filter(F.col("customer_id").isNotNull() & F.col("billing_date").isNotNull())
    yearly = dated.withColumn("customer_id", F.struct("customer_id", F.year("billing_date").alias("year")))
    bricks = feat.catalogue(dated, "brick")
    placed = place_customers(feat.customer_features(yearly, bricks), centroids).select("customer_id.*", "segment")
    order = Window.partitionBy("customer_id").orderBy("year")
    before = F.when(F.lag("year").over(order) == F.col("year") - 1, F.lag("segment").over(order))
    return placed.withColumn("previous_segment", before)
