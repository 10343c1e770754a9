"""Ratings derived from purchase counts, and repeatable splits of them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cartwise.functions.columns import hash_unit, key_text, rating_band
from cartwise.operators.features import catalogue

RATING_COLUMNS = ["customer_id", "item", "segment", "freq", "rating"]


def customer_mean_frequency(active: DataFrame) -> DataFrame:
    """Each pair with its customer's mean count (a customer has at most one
    row per catalogue class, so the window group is bounded)."""
    w = Window.partitionBy("customer_id")
    return active.withColumn("mean_freq", F.avg("freq").over(w).cast("double"))


def frequency_quartiles(active: DataFrame, by=("customer_id",)) -> DataFrame:
    """Min, truncated interpolated quartiles and max of counts per group."""
    f = F.col("freq")
    qs = F.percentile(f.cast("double"), F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))
    return (active.groupBy(*by)
            .agg(F.min(f).alias("lo"), qs.alias("_q"), F.max(f).alias("hi"))
            .select(*by, "lo",
                    F.col("_q")[0].cast("int").alias("q25"),
                    F.col("_q")[1].cast("int").alias("q50"),
                    F.col("_q")[2].cast("int").alias("q75"), "hi"))


def quartile_ratings(active: DataFrame) -> DataFrame:
    """Rate each count 1-5 by where it falls among its customer's quartiles."""
    q = frequency_quartiles(active)
    j = active.join(q, "customer_id")
    return j.select("customer_id", "item", "segment", "freq",
                    rating_band(F.col("freq"), F.col("lo"), F.col("q25"), F.col("q50"),
                                F.col("q75"), F.col("hi")).cast("int").alias("rating"))


def literal_ratings(with_mean: DataFrame) -> DataFrame:
    """The original ladder with every cut point equal to the pair's own count,
    applied to the customer's mean: 1 (equal), 6 (mean below), 7 (above)."""
    m, f = F.col("mean_freq"), F.col("freq")
    return with_mean.select("customer_id", "item", "segment", "freq",
                            F.when(m == f, 1).when(m < f, 6).when(m > f, 7)
                            .cast("int").alias("rating"))


def unrated_counts(ratings: DataFrame) -> DataFrame:
    return (ratings.groupBy("segment")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_if(F.col("rating").isNull()).alias("unrated")))


def rated(ratings: DataFrame) -> DataFrame:
    return ratings.filter(F.col("rating").isNotNull())


def train_test_split(ratings: DataFrame, test_size: float = 0.25, seed: int = 0) -> DataFrame:
    """Repeatable hold-out flag from an MD5 hash of the seed and the pair."""
    threshold = int(test_size * (1 << 32))
    h = hash_unit(key_text(str(seed), F.col("customer_id"), F.col("item")))
    return rated(ratings).withColumn("is_test", h < F.lit(threshold))


def fold_assignment(ratings: DataFrame, folds: int = 3) -> DataFrame:
    """Repeatable fold 0..folds-1 from an MD5 hash of the pair."""
    h = hash_unit(key_text("cv", F.col("customer_id"), F.col("item")))
    return rated(ratings).withColumn("fold", (h % F.lit(folds)).cast("int"))


def unseen_candidates(ratings: DataFrame, keys=("segment",)) -> DataFrame:
    """Every catalogue class each rated customer has no rating row for.

    The catalogue (distinct classes of the ratings) is one broadcast row, so each
    customer's candidates are an ``array_except`` and an explode.
    """
    per_customer = (ratings.groupBy("customer_id", *keys)
                    .agg(F.collect_set("item").alias("_seen")))
    return per_customer.crossJoin(F.broadcast(catalogue(ratings, "item"))).select(
        "customer_id", *keys, F.explode(F.array_except("catalogue", "_seen")).alias("item"))
