"""Card x product-class purchase counts and the tables derived from them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F



def card_item_frequency(sales: DataFrame) -> DataFrame:
    """Lines per card and product class that carry a bill number (can be 0)."""
    rows = sales.filter(F.col("customer_id").isNotNull() & F.col("item").isNotNull())
    return rows.groupBy("customer_id", "item").agg(F.count("bill_id").alias("freq"))


def attach_segments(df: DataFrame, card_clusters: DataFrame) -> DataFrame:
    """Inner join with the segment hand-off file; cards without a row drop."""
    clusters = card_clusters.select(F.col("smart_card").alias("customer_id"),
                                    F.col("cluster").alias("segment"))
    return df.join(clusters, "customer_id")


def segment_interactions(frequency: DataFrame, card_clusters: DataFrame) -> DataFrame:
    return attach_segments(frequency, card_clusters).select("customer_id", "item", "segment", "freq")


def purchase_flags(interactions: DataFrame) -> DataFrame:
    """1 for a bought class (freq >= 1), 0 for freq <= 0."""
    f = F.col("freq")
    return interactions.select("customer_id", "item", "segment",
                               F.when(f >= 1, 1).when(f <= 0, 0).cast("int").alias("bought"))


def basket_matrix(interactions: DataFrame) -> DataFrame:
    """Per segment and card, a map over every class of the segment (0 filled).

    The per-segment class lists are bounded by the product catalogue; they are
    attached by a join on ``segment`` that the optimizer can broadcast.
    """
    seg_items = (interactions.groupBy("segment")
                 .agg(F.array_sort(F.collect_set("item")).alias("_items")))
    per_card = (interactions.groupBy("segment", "customer_id")
                .agg(F.map_from_entries(F.collect_list(F.struct("item", "freq"))).alias("_m")))
    joined = per_card.join(seg_items, "segment")
    return joined.select(
        "segment", "customer_id",
        F.map_from_arrays(F.col("_items"),
                          F.transform("_items", lambda k: F.coalesce(F.col("_m")[k], F.lit(0).cast("bigint"))))
        .alias("counts"))


def purchased_sets(interactions: DataFrame) -> DataFrame:
    """Each card's basket: the sorted set of classes with freq > 0."""
    return (interactions.groupBy("segment", "customer_id")
            .agg(F.array_sort(F.collect_set(F.when(F.col("freq") > 0, F.col("item"))))
                 .alias("items")))


def segment_sizes(interactions: DataFrame) -> DataFrame:
    return interactions.groupBy("segment").agg(F.count(F.lit(1)).alias("rows"))


def card_activity_counts(frequency: DataFrame) -> DataFrame:
    return frequency.groupBy("customer_id").agg(F.count(F.lit(1)).alias("n_items"))


def item_reach_counts(frequency: DataFrame) -> DataFrame:
    return frequency.groupBy("item").agg(F.count(F.lit(1)).alias("n_customers"))


def active_interactions(frequency: DataFrame, card_clusters: DataFrame,
                        min_items: int = 50, min_customers: int = 200) -> DataFrame:
    """Pairs of active cards (> min_items classes) on popular classes
    (> min_customers cards), with their segment.

    Both counts come from the unfiltered table.  The popular-class list is
    bounded by the catalogue; the active-card list grows with cards and is
    joined by shuffle unless adaptive execution finds it small.
    """
    active_cards = (card_activity_counts(frequency)
                    .filter(F.col("n_items") > min_items).select("customer_id"))
    popular = (item_reach_counts(frequency)
               .filter(F.col("n_customers") > min_customers).select("item"))
    kept = (frequency.join(popular, "item", "left_semi")
            .join(active_cards, "customer_id", "left_semi"))
    return attach_segments(kept, card_clusters).select("customer_id", "item", "segment", "freq")
