"""Per-card behaviour features used for segmentation.

All aggregations group by card first, so the hot house card is reduced by
partial aggregation on each partition before any shuffle.  Exact medians use
``percentile``, whose buffer keeps one entry per distinct value rather than
one per row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cartwise.functions.quantiles import exact_percentiles

# Upper bound on the distinct values that size dense item x item tables.
MAX_CATEGORY_VALUES = 100_000


SCALARS = ["freq", "gross_mean", "gross_median"]


def _month_cols():
    return [F.year("billing_date").alias("year"), F.month("billing_date").alias("month")]


def monthly_card_frequency(sales: DataFrame) -> DataFrame:
    """Sales lines (not bills) per card and calendar month."""
    rows = sales.filter(F.col("customer_id").isNotNull() & F.col("billing_date").isNotNull())
    return (rows.groupBy("customer_id", *_month_cols())
            .agg(F.count(F.lit(1)).alias("freq")))


def mean_monthly_frequency(monthly: DataFrame) -> DataFrame:
    """Mean lines per active month; months without lines do not count."""
    return monthly.groupBy("customer_id").agg(F.avg("freq").cast("double").alias("freq"))


def card_spend_stats(sales: DataFrame) -> DataFrame:
    """Mean and exact median line amount per card, returns included.

    The median goes through ``exact_percentiles`` because one card (the
    walk-in house card) holds a large share of all lines.
    """
    rows = sales.filter(F.col("customer_id").isNotNull())
    g = F.col("gross").cast("double")
    means = rows.groupBy("customer_id").agg(F.avg(g).alias("gross_mean"))
    medians = exact_percentiles(rows, ["customer_id"], "gross", [0.5])
    return means.join(medians.select("customer_id", F.col("p0").alias("gross_median")),
                      "customer_id")


def monthly_brick_totals(sales: DataFrame) -> DataFrame:
    """Quantity and amount per card, month and main category."""
    rows = sales.filter(F.col("customer_id").isNotNull() & F.col("billing_date").isNotNull()
                        & F.col("brick").isNotNull())
    return (rows.groupBy("customer_id", *_month_cols(), "brick")
            .agg(F.coalesce(F.sum("qty"), F.lit(0).cast("decimal(28,3)")).alias("qty"),
                 F.coalesce(F.sum("gross"), F.lit(0).cast("decimal(28,2)")).alias("gross")))


def brick_medians(totals: DataFrame) -> DataFrame:
    """Median monthly totals per card and brick over the months present."""
    return (totals.groupBy("customer_id", "brick")
            .agg(F.median(F.col("qty").cast("double")).alias("qty"),
                 F.median(F.col("gross").cast("double")).alias("gross")))


def category_values(df: DataFrame, column: str, limit: int = MAX_CATEGORY_VALUES) -> list:
    """Sorted distinct values of a column, gathered on the driver.

    Only for tables with a cell for every two values, which can't be larger
    anyway; everything else uses ``catalogue``.
    """
    values = [r[0] for r in df.select(column).distinct().limit(limit + 1).collect()]
    if len(values) > limit:
        raise ValueError(f"{column} has more than {limit} distinct values")
    return sorted(v for v in values if v is not None)


def catalogue(df: DataFrame, column: str) -> DataFrame:
    """One row with ``catalogue``, the sorted distinct values of a column.  It meets other
    tables as a broadcast row, so plans stay the same size however many values there are."""
    return df.select(F.col(column)).distinct().agg(
        F.array_sort(F.collect_set(column)).alias("catalogue"))


def _pairs(column: str) -> F.Column:
    found = F.collect_list(F.struct("brick", F.coalesce(F.col(column), F.lit(0.0)).alias("value")))
    return found.alias(f"{column}_by_brick")


def _with_zeros(column: str) -> F.Column:
    """A map of the collected pairs, with 0 for the rest of the catalogue."""
    missing = F.array_except("catalogue", F.col(column)["brick"])
    return F.map_from_entries(F.concat(column, F.transform(
        missing, lambda k: F.struct(k.alias("brick"), F.lit(0.0).alias("value"))))).alias(column)


def brick_pivot(medians: DataFrame, bricks: DataFrame | None = None) -> DataFrame:
    """One row per card with every brick's median gross and quantity (0 if none).

    The bricks are those of ``medians`` unless a ``catalogue`` is given.
    """
    grouped = medians.groupBy("customer_id").agg(_pairs("gross"), _pairs("qty"))
    return grouped.crossJoin(F.broadcast(bricks or catalogue(medians, "brick"))).select(
        "customer_id", _with_zeros("gross_by_brick"), _with_zeros("qty_by_brick"))


def customer_features(sales: DataFrame, bricks: DataFrame | None = None) -> DataFrame:
    """Unscaled behaviour features: brick medians, monthly frequency, spend.

    The three inputs are each aggregated by ``customer_id``; the joins reuse
    that hash partitioning, so they add no shuffle of their own.
    """
    pivot = brick_pivot(brick_medians(monthly_brick_totals(sales)), bricks)
    freq = mean_monthly_frequency(monthly_card_frequency(sales))
    spend = card_spend_stats(sales)
    return (pivot.join(freq, "customer_id").join(spend, "customer_id")
            .select("customer_id", "gross_by_brick", "qty_by_brick", "freq",
                    F.coalesce("gross_mean", F.lit(0.0)).alias("gross_mean"),
                    F.coalesce("gross_median", F.lit(0.0)).alias("gross_median")))


def feature_vector() -> F.Column:
    """One array per card: gross per brick, qty per brick (bricks in sorted
    order, the same for all cards), freq, gross_mean, gross_median."""
    def values(column: str) -> F.Column:
        return F.transform(F.array_sort(F.map_entries(column)), lambda e: e["value"])

    scalars = F.array(*[F.col(c).cast("double") for c in SCALARS])
    return F.concat(values("gross_by_brick"), values("qty_by_brick"), scalars)


def label_encode_categories(sales: DataFrame,
                            columns=("brick", "item", "family", "material", "plant")) -> DataFrame:
    """Integer codes 0..n-1 per column, in code-point order of the values.

    Distinct values come from the fixed product and store catalogue, so each
    column's window holds only that catalogue, not the sales rows.
    """
    parts = []
    for c in columns:
        parts.append(sales.select(F.lit(c).alias("column"), F.col(c).alias("value"))
                     .filter(F.col("value").isNotNull()).distinct())
    values = parts[0]
    for p in parts[1:]:
        values = values.unionByName(p)
    w = Window.partitionBy("column").orderBy("value")
    return values.withColumn("code", (F.row_number().over(w) - 1).cast("int"))


def minmax_scaled_features(features: DataFrame) -> DataFrame:
    """Scale every feature to [0, 1] over all rows; a constant feature gives 0.

    The minima and maxima make one row, with arrays over the sorted bricks for
    the two maps, which is broadcast to all cards.
    """
    maps = ["gross_by_brick", "qty_by_brick"]
    limits = features.agg(*[F.struct(F.min(F.col(c).cast("double")).alias("lo"),
                                     F.max(F.col(c).cast("double")).alias("hi")).alias(f"{c}_limits")
                            for c in SCALARS])
    for m in maps:
        per_brick = (features.select(F.explode(m)).groupBy("key")
                     .agg(F.min("value").alias("lo"), F.max("value").alias("hi")))
        limits = limits.crossJoin(F.broadcast(per_brick.agg(F.array_sort(
            F.collect_list(F.struct("key", "lo", "hi"))).alias(f"{m}_limits"))))

    def scale(value, limit):
        return F.when(limit["hi"] > limit["lo"],
                      (value - limit["lo"]) / (limit["hi"] - limit["lo"])).otherwise(0.0)

    def scale_map(m: str) -> F.Column:
        return F.map_from_entries(F.zip_with(
            F.array_sort(F.map_entries(m)), f"{m}_limits",
            lambda e, limit: F.struct(e["key"], scale(e["value"], limit)))).alias(m)

    return features.crossJoin(F.broadcast(limits)).select(
        "customer_id", *map(scale_map, maps),
        *[scale(F.col(c), F.col(f"{c}_limits")).alias(c) for c in SCALARS])


def label_features(features: DataFrame, card_clusters: DataFrame) -> DataFrame:
    """Attach the hand-off segment to each feature row; unknown cards drop."""
    clusters = card_clusters.select(F.col("smart_card").alias("customer_id"),
                                    F.col("cluster").alias("segment"))
    return features.join(clusters, "customer_id")


def segment_profile(labelled: DataFrame) -> DataFrame:
    """Size and mean behaviour features per segment."""
    return (labelled.groupBy("segment")
            .agg(F.count(F.lit(1)).alias("customers"),
                 F.avg("freq").alias("freq"), F.avg("gross_mean").alias("gross_mean"),
                 F.avg("gross_median").alias("gross_median")))
