"""Mix sources by target weights with Sainte-Lague apportionment.

A source's target is a number of words.  The mix is dealt out word by word:
first to sources by highest quotients, then, within a source, to its shards.  So
no shard gets more than it can give, however small it is.  Each shard takes its quota from its documents in an
order set by a seed.  The number of shards grows with the corpus, so that
a source larger than others has no more work in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartwise.llm import tables

WORD = r"[^\x20\x09-\x0D]+"
SHARD_WORDS = 1 << 20  # words of all sources that share a shard number
SEED = 11


def apportion(parties: DataFrame, within: list[str], votes: str, seats: str) -> DataFrame:
    """Add ``won``: the seats each party gets by highest quotients votes / 1, 3,
    5 ...  ``seats`` is the number to deal out among rows alike in ``within``.

    A party's result is near its exact share; rounding of the other parties moves
    it by at most half a seat for each of them, times its share.  Seats below
    that range are certain, and only those inside it compete.
    """
    group = Window.partitionBy(*within)
    share = F.when(F.sum(votes).over(group) > 0, F.col(votes) / F.sum(votes).over(group)).otherwise(0.0)
    reach = F.col("share") * F.count("*").over(group) / 2 + 1
    ranged = (parties.withColumn("share", share)
              .withColumn("low", F.greatest(F.lit(0), F.floor(F.col("share") * F.col(seats) - reach)))
              .withColumn("high", F.ceil(F.col("share") * F.col(seats) + reach))
              .withColumn("open", F.col(seats) - F.sum("low").over(group)).drop("share"))
    names = parties.columns
    seat = F.explode(F.sequence(F.col("low") + 1, F.greatest("high", F.col("low") + 1)))
    best = Window.partitionBy(*within).orderBy(
        F.desc("quotient"), *[c for c in names if c not in within])
    won = (ranged.withColumn("seat", seat)
           .withColumn("quotient", F.col(votes) / (2 * F.col("seat") - 1))
           .withColumn("taken", ((F.row_number().over(best) <= F.col("open"))
                                 & (F.col("quotient") > 0)).cast("long")))
    return won.groupBy(*names).agg((F.first("low") + F.sum("taken")).alias("won"))


def source_targets(sources: DataFrame, share: float, most: float) -> DataFrame:
    """Add ``target`` to sources with ``source_size`` and ``weight``: ``share`` of all
    words by weight, where no source gives more than ``most`` times its size and
    what is above goes to the others by weight."""
    every, before = Window.partitionBy(), Window.orderBy("full", "source") \
        .rowsBetween(Window.unboundedPreceding, -1)
    limit = most * F.col("source_size")
    level = ((share * F.sum("source_size").over(every)
              - F.coalesce(F.sum(limit).over(before), F.lit(0.0)))
             / (F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(before), F.lit(0))))
    # ``full`` is the level of words for each unit of weight at which a source is
    # used up.  Sources fill up in that order, until the level holds for the rest.
    return (sources.withColumn("full", limit / F.col("weight")).withColumn("level", level)
            .withColumn("level", F.min(F.when(F.col("level") <= F.col("full"),
                                              F.struct("full", "level"))).over(every)["level"])
            .withColumn("target", F.least(F.coalesce("level", "full") * F.col("weight"), limit))
            .drop("full", "level"))


def cyclic_weights(sources: DataFrame, weights: tuple[int, ...] = (3, 1, 2)) -> DataFrame:
    """Give the sources, in order of their names with null last, repeating weights."""
    number = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return sources.withColumn("weight", F.element_at(
        F.array(*map(F.lit, weights)), (number % len(weights) + 1).cast("int")))


def mix_sources(sized: DataFrame, share: float = 1.5, most: float = 2.0) -> DataFrame:
    """How many words of each document the mix takes.

    ``sized`` has ``doc_id``, ``source`` and ``size`` (words); other columns stay.
    Adds ``source_size``, ``target`` (of the source) and ``taken``: 0 to ``most``
    times the size; above the size, the document repeats.  Documents without
    words give nothing.  A null source is a source of its own.  The result
    depends on the rows alone, so that runs agree.
    """
    names = [c for c in sized.columns if c not in ("source_size", "target", "taken")]
    sized = tables.set_aside(sized.select(*(f"`{c}`" for c in names)), "doc_id", "source", "size")
    shards = 1 + (sized.agg(F.sum("size")).first()[0] or 0) // SHARD_WORDS
    shard = F.pmod(F.xxhash64(F.lit(SEED), "doc_id"), F.lit(shards))
    cells = tables.stored(sized.groupBy("source", shard.alias("shard"))
                          .agg(F.sum("size").alias("shard_size")), "shards")
    sources = source_targets(cyclic_weights(
        cells.groupBy("source").agg(F.sum("shard_size").alias("source_size"))), share, most)
    sources = sources.withColumn(
        "seats", F.round(F.sum("target").over(Window.partitionBy())).cast("long"))
    won = apportion(sources, [], "target", "seats").select(
        "source", "source_size", "target", F.col("won").alias("words"))
    won = won.withColumnRenamed("source", "name")
    quotas = apportion(
        cells.join(won, F.col("source").eqNullSafe(F.col("name"))).drop("name"),
        ["source"], "shard_size", "words")
    quotas = tables.stored(quotas.select(
        F.col("source").alias("name"), F.col("shard").alias("cell"), "shard_size", "source_size",
        "target", F.col("won").alias("quota")), "quotas")

    order = Window.partitionBy("source", "shard").orderBy(
        F.xxhash64(F.lit(SEED + 1), "doc_id"), "doc_id", "size").rowsBetween(
        Window.unboundedPreceding, 0)
    end = F.sum("size").over(order)
    size = F.greatest("shard_size", F.lit(1))
    rounds = F.least(F.floor(F.col("quota") / size), F.lit(int(most)))
    rest = F.when(rounds < int(most), F.col("quota") - rounds * size).otherwise(0)
    part = F.greatest(F.lit(0), F.least(F.col("size"), rest - (F.col("end") - F.col("size"))))
    return (sized.withColumn("shard", shard).withColumn("end", end)
            .join(quotas, F.col("source").eqNullSafe(F.col("name")) & (F.col("shard") == F.col("cell")))
            .select(*tables.put_back(names, "doc_id", "source", "size"), "source_size", "target",
                    (rounds * F.col("size") + part).cast("long").alias("taken")))


def with_size(documents: DataFrame) -> DataFrame:
    """Add ``size``, the number of words between white space; 0 for null."""
    return documents.withColumn("size", F.coalesce(
        F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that each document gives to a mix of 150 % of all words."""
    documents = tables.read(spark, tables_dir, "documents").select("doc_id", "source", "text")
    sized = tables.stored(with_size(documents).drop("text"), "sizes")
    return mix_sources(sized).select("doc_id", "size", "source_size", "target", "taken")
