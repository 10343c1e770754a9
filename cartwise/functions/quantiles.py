"""Exact percentiles for groups of any size, without gathering a group.

``percentile`` keeps every distinct value of a group in one aggregation
buffer, which is fine for bounded groups but not for a hot key (a house card
with a tenth of all lines) or a whole column.  Here values are first counted
per (group, value) with partial aggregation.  Each group's range is then cut
into ranges of equal width, as many as its distinct values need, so that a
large group spreads over several tasks.  Values are ranked within their range
and shifted by the counts of the lower ones.  Each wanted rank p*(n-1) is then a
lookup, and linear interpolation between the two neighbouring ranks gives the
percentile.  A value's range depends on the data alone, never on how Spark
deals out rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


RANGE_VALUES = 50_000  # distinct values that one range holds on average


def exact_percentiles(df: DataFrame, group_cols: list, value_col: str, probs: list,
                      range_values: int = RANGE_VALUES) -> DataFrame:
    """One row per group: ``p0``, ``p1``... the interpolated percentiles of
    the non-null values (null for a group without values)."""
    g = list(group_cols)
    if not g:
        out = exact_percentiles(df.withColumn("_all", F.lit(0)), ["_all"], value_col, probs,
                                range_values)
        return out.drop("_all")
    x = F.col(value_col).cast("double")
    counts = (df.select(*g, x.alias("_v")).filter(F.col("_v").isNotNull())
              .groupBy(*g, "_v").agg(F.count(F.lit(1)).alias("_c")))
    limits = counts.groupBy(*g).agg(
        F.min("_v").alias("_least"), (F.max("_v") - F.min("_v")).alias("_width"),
        F.sum("_c").alias("_n"), F.ceil(F.count(F.lit(1)) / range_values).alias("_ranges"))
    part = F.when((F.col("_ranges") > 1) & (F.col("_width") < float("inf")), F.floor(
        (F.col("_v") - F.col("_least")) / F.col("_width") * F.col("_ranges"))).otherwise(0)
    ranged = counts.join(limits, g).withColumn("_part", part)
    local = Window.partitionBy(*g, "_part").orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
    per_part = ranged.groupBy(*g, "_part").agg(F.sum("_c").alias("_t"))
    before = Window.partitionBy(*g).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_part.select(*g, "_part", F.coalesce(F.sum("_t").over(before), F.lit(0)).alias("_off"))
    located = (ranged.withColumn("_cum", F.sum("_c").over(local)).join(offsets, [*g, "_part"])
               .withColumn("_hi", F.col("_off") + F.col("_cum"))           # ranks [lo, hi)
               .withColumn("_lo", F.col("_hi") - F.col("_c")))
    wanted = []
    for i, p in enumerate(probs):
        pos = F.lit(float(p)) * (F.col("_n") - 1)
        wanted += [F.struct(F.lit(i).alias("q"), F.floor(pos).cast("long").alias("r"),
                            (pos - F.floor(pos)).alias("w"), F.lit(0).alias("side")),
                   F.struct(F.lit(i).alias("q"), F.ceil(pos).cast("long").alias("r"),
                            (pos - F.floor(pos)).alias("w"), F.lit(1).alias("side"))]
    hits = (located.withColumn("t", F.explode(F.filter(F.array(*wanted), lambda t: (
                t["r"] >= F.col("_lo")) & (t["r"] < F.col("_hi")))))
            .select(*g, "t.*", "_v"))
    lo = F.max(F.when(F.col("side") == 0, F.col("_v")))
    hi = F.max(F.when(F.col("side") == 1, F.col("_v")))
    per_q = (hits.groupBy(*g, "q").agg(lo.alias("a"), hi.alias("b"), F.max("w").alias("w"))
             .withColumn("val", F.col("a") + (F.col("b") - F.col("a")) * F.col("w")))
    wide = per_q.groupBy(*g).agg(*[F.max(F.when(F.col("q") == i, F.col("val"))).alias(f"p{i}")
                                   for i in range(len(probs))])
    return df.select(*g).distinct().join(wide, g, "left")
