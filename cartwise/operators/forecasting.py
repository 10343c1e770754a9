"""Monthly demand for every item of every customer segment.

A forecast is the mean monthly quantity of the last twelve months times the season of
the month: the share that the month had in the sales of all items over the last two years.
The mean evens out chance in thinly sold items, and the season is taken from all items
together, where chance hardly counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwise.session import cut_lineage

LEVEL_MONTHS, SEASON_MONTHS = 12, 24


def _month_number(year, month):
    return year * 12 + month - 1


def forecast_demand(lines: DataFrame, card_clusters: DataFrame, starts: dict[str, bool],
                    months: int = 3) -> DataFrame:
    """Forecast the ``months`` months from each start (the first day of a month) by the lines
    billed before it.

    ``starts`` says for each start whether it is a test, whose rows also get the quantity
    really sold.  Lines of customers without a segment count as segment -1.  A null quantity
    counts as 0; returns lower a month's sum.
    """
    segments = card_clusters.select(F.col("smart_card").alias("customer_id"), F.col("cluster").alias("segment"))
    dated = lines.filter("item is not null and billing_date is not null")
    per_customer = dated.groupBy(
        "customer_id", "item", _month_number(F.year("billing_date"), F.month("billing_date")).alias("month")
    ).agg(F.sum("qty").alias("qty"))
    sold = cut_lineage(per_customer.join(segments, "customer_id", "left")
                       .groupBy(F.coalesce("segment", F.lit(-1)).alias("segment"), "item", "month")
                       .agg(F.coalesce(F.sum("qty"), F.lit(0)).cast("decimal(28,3)").alias("qty")))
    origins = F.explode(F.array(*[
        F.struct(_month_number(F.year(F.lit(s).cast("date")), F.month(F.lit(s).cast("date"))).alias("start"),
                 F.lit(test).alias("is_test")) for s, test in starts.items()]))
    past = sold.withColumn("origin", origins).select("*", "origin.*").drop("origin").filter("month < start")
    recent = F.when(F.col("month") >= F.col("start") - LEVEL_MONTHS, F.col("qty").cast("double")).otherwise(0.0)
    ahead = F.explode(F.sequence(F.col("start"), F.col("start") + months - 1)).alias("month")
    level = (past.groupBy("segment", "item", "start", "is_test").agg((F.sum(recent) / LEVEL_MONTHS).alias("level"))
             .select("*", ahead))
    two_years = past.filter(F.col("month") >= F.col("start") - SEASON_MONTHS)
    of_month = (two_years.groupBy("start", F.col("month") % 12).agg(F.sum("qty").cast("double").alias("part"))
                .withColumnRenamed("(month % 12)", "season"))
    season = of_month.join(of_month.groupBy("start").agg(F.sum("part").alias("whole")), "start").select(
        "start", "season", F.when((F.col("whole") > 0) & (F.col("part") > 0),
                                  F.col("part") * 12 / F.col("whole")).alias("factor"))
    actual = sold.withColumnRenamed("qty", "actual")
    return (level.withColumn("season", F.col("month") % 12).join(season, ["start", "season"], "left")
            .join(actual, ["segment", "item", "month"], "left")
            .select("segment", "item", F.floor(F.col("month") / 12).cast("int").alias("year"),
                    (F.col("month") % 12 + 1).cast("int").alias("month"), "is_test",
                    F.when(F.col("is_test"), F.coalesce("actual", F.lit(0))).cast("decimal(28,3)").alias("actual"),
                    (F.col("level") * F.coalesce("factor", F.lit(1.0))).alias("forecast")))
