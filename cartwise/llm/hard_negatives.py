"""Mine hard negatives: vectors of other labels nearly as close to an anchor as its own.

Vectors are searched in blocks of similar length.  A score of at least t leaves the angle
between an anchor and a vector of known greatest length little room, and so every
coordinate of the vector's direction only a range around the anchor's.  Each block
holds its directions sorted by every coordinate; the ranges of the anchor's
largest (focus) coordinates are looked up there, and only vectors within all of
them are scored.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartwise.llm import tables

BLOCK = 4096         # vectors of a block
ANCHORS = 512        # anchors that are searched together
FOCUS = 4            # coordinates that are looked up
SAMPLE = 2048        # vectors that give a first idea of each anchor's best scores
LENGTH_STEP = 1.1    # greatest ratio of lengths within a block
SLACK = 1e-6
EXACT = 2.0 ** 53    # up to here, doubles hold sums of integers exactly


@dataclass
class Block:
    """Vectors of similar length with sorted lists of their directions' coordinates."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    longest: float
    values: np.ndarray   # coordinate x rank
    rows: np.ndarray     # the vector at each of those ranks

    @classmethod
    def of(cls, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> Block:
        length = np.sqrt((vectors.astype(float) ** 2).sum(axis=1))
        directions = (vectors / np.maximum(length, 1)[:, None]).T
        rows = np.argsort(directions, axis=1)
        return cls(ids, labels, vectors, float(length.max()), np.take_along_axis(directions, rows, 1), rows)

    def reaching(self, anchor: np.ndarray, least: float, focus: int = FOCUS) -> np.ndarray:
        """Rows that may score at least ``least``: all that do, and few others."""
        length = float(np.sqrt((anchor.astype(float) ** 2).sum()))
        reach = length * self.longest
        if least > reach * (1 + SLACK):
            return np.empty(0, np.int64)
        if least <= 0 or not reach:  # shorter vectors may score better here
            return np.arange(len(self.ids))
        direction, angle = anchor / length, np.arccos(min(least / reach, 1))
        held = np.zeros(len(self.ids), np.int8)
        chosen = np.argsort(-np.abs(direction), kind="stable")[:focus]
        for at in chosen:
            own = np.arccos(np.clip(direction[at], -1, 1))
            low, high = np.cos(min(own + angle, np.pi)) - SLACK, np.cos(max(own - angle, 0)) + SLACK
            first, last = np.searchsorted(self.values[at], [low, high])
            held[self.rows[at, first:last]] += 1
        return np.flatnonzero(held == len(chosen))

    def scores(self, anchor: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Exact inner products, as long as they fit 64 bits."""
        whole = len(rows) * 2 > len(self.ids)
        vectors = self.vectors if whole else self.vectors[rows]
        if self.longest * float(np.sqrt((anchor.astype(float) ** 2).sum())) < EXACT / 2:
            found = (vectors.astype(float) @ anchor.astype(float)).astype(np.int64)
        else:
            found = vectors @ anchor
        return found[rows] if whole else found


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores; smaller ids first among equal ones."""
    if len(scores) > 4 * k:
        near = np.flatnonzero(scores >= np.partition(scores, -k)[-k])
        return near[np.lexsort((ids[near], -scores[near]))[:k]]
    return np.lexsort((ids, -scores))[:k]


def _meetings(batches):
    """(anchors of one group, block) for every row of two joined tables."""
    for batch in batches:
        for row in range(batch.num_rows):
            members = batch["members"][row].values
            block = Block.of(members.field("vec_id").to_numpy(), members.field("label").to_numpy(),
                             _matrix(members.field("vector")))
            yield block, batch["anchors"][row].values


def _first_scores(sample, k: int):
    """Task function: add ``least``, a score that ``k`` others of its label reach."""
    def run(batches):
        ids, labels, vectors = sample.value
        for batch in batches:
            least = []
            for own, label, anchor in zip(batch["vec_id"].to_numpy(), batch["label"].to_numpy(),
                                          _matrix(batch["vector"]), strict=True):
                others = vectors[(labels == label) & (ids != own)]
                scores = np.sort((others.astype(float) * anchor).sum(axis=1))
                # Rounded down, for sums that doubles don't hold exactly
                least.append(scores[-k] - abs(scores[-k]) * SLACK if len(scores) >= k else -np.inf)
            yield batch.append_column("least", pa.array(least, pa.float64()))
    return run


def _find_positives(k: int):
    """Task function: up to ``k`` best vectors of the anchor's label in each block."""
    def run(batches):
        for block, anchors in _meetings(batches):
            out = [(np.empty(0, np.int64),) * 3]
            for own, label, anchor, least in zip(*(anchors.field(c).to_numpy() for c in ("vec_id", "label")),
                                                 _matrix(anchors.field("vector")),
                                                 anchors.field("least").to_numpy(), strict=True):
                rows = block.reaching(anchor, least)
                rows = rows[(block.labels[rows] == label) & (block.ids[rows] != own)]
                scores = block.scores(anchor, rows)
                best = _best(scores, block.ids[rows], k)
                out.append((np.full(len(best), own), block.ids[rows[best]], scores[best]))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(column)) for column in zip(*out, strict=True)],
                ["anchor_id", "positive_id", "positive_score"])
    return run


def _find_negatives(k: int, percent: int):
    """Task function: up to ``k`` best vectors of other labels for each positive."""
    names = ["anchor_id", "positive_id", "negative_id", "positive_score", "negative_score"]

    def run(batches):
        for block, anchors in _meetings(batches):
            out = []
            for own, label, anchor, positives in zip(
                    *(anchors.field(c).to_numpy() for c in ("vec_id", "label")),
                    _matrix(anchors.field("vector")), anchors.field("positives").to_pylist(), strict=True):
                # Below 0, nothing lies between a share of a score and the score itself
                wanted = [(p["positive_id"], p["positive_score"]) for p in positives if p["positive_score"] >= 0]
                if not wanted:
                    continue
                rows = block.reaching(anchor, min(score for _, score in wanted) * percent / 100)
                rows = rows[block.labels[rows] != label]
                scores = block.scores(anchor, rows)
                order = np.lexsort((block.ids[rows], -scores))
                ids, scores = block.ids[rows[order]], scores[order]
                for positive, score in wanted:
                    first = np.searchsorted(-scores, -score)
                    last = np.searchsorted(-scores, -(-(-score * percent // 100)), "right")
                    out += [(own, positive, ids[i], score, scores[i]) for i in range(first, min(last, first + k))]
            columns = zip(*out, strict=True) if out else [()] * len(names)
            yield pa.RecordBatch.from_arrays([pa.array(column, pa.int64()) for column in columns], names)
    return run


def _in_blocks(vectors: DataFrame) -> DataFrame:
    """``members`` of similar length, at most about BLOCK in each row."""
    square = F.aggregate("vector", F.lit(0.0), lambda all_, x: all_ + x.cast("double") * x)
    length = F.floor(F.log(F.greatest(square, F.lit(1.0))) / (2 * np.log(LENGTH_STEP)))
    vectors = vectors.withColumn("length", length)
    parts = vectors.groupBy("length").agg(F.ceil(F.count("*") / BLOCK).alias("parts"))
    return (vectors.join(F.broadcast(parts), "length")  # lengths of doubles have few orders of magnitude
            .groupBy("length", F.pmod(F.xxhash64("vec_id"), "parts").alias("part"))
            .agg(F.collect_list(F.struct("vec_id", "label", "vector")).alias("members")))


def _meet(blocks: DataFrame, anchors: DataFrame, columns: list[str]) -> DataFrame:
    """Every block with every group of anchors."""
    groups = max(1, -(-anchors.count() // ANCHORS))
    grouped = anchors.groupBy(F.pmod(F.xxhash64("vec_id"), F.lit(groups)).alias("group")).agg(
        F.collect_list(F.struct("vec_id", "label", "vector", *columns)).alias("anchors"))
    numbers = F.sequence(F.lit(0).cast("long"), F.lit(groups - 1).cast("long"))
    return blocks.select("members", F.explode(numbers).alias("group")).join(grouped, "group") \
        .select("members", "anchors")


def mine_hard_negatives(vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 5,
                        percent: int = 80) -> DataFrame:
    """For each of an anchor's positives, the best vectors of other labels that don't beat it.

    ``vectors`` has ``vec_id``, ``label`` and ``vector`` (integers, all of one length); the ids in
    ``anchors`` (``vec_id``) are the anchors.  A score is the inner product with the anchor,
    smaller ids come first among equal ones.  Positives are the ``positives`` best other
    vectors of the anchor's label.  For each, up to ``negatives`` vectors of other labels follow
    that score at most as much and at least ``percent`` % of it.  Returns ``anchor_id``,
    ``positive_id``, ``rank``, ``negative_id``, ``positive_score`` and ``negative_score``.  Rows without
    id, label or vector take no part; of rows that repeat an id, one does.
    """
    spark = vectors.sparkSession
    usable = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"),
                            F.col("vector").cast("array<long>").alias("vector")) \
        .filter("vec_id is not null and label is not null and vector is not null")
    usable = tables.stored(usable.groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("v"))
                           .select("vec_id", "v.*"), "labelled-vectors")
    chosen = usable.join(anchors.select("vec_id").distinct(), "vec_id", "left_semi")
    # A fixed number of rows, whatever the size of the table
    rows = usable.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).collect()
    if not rows:
        return spark.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, "
                                         "positive_score long, negative_score long")
    sample = spark.sparkContext.broadcast(tuple(np.array(c) for c in zip(*rows, strict=True)))
    first = chosen.mapInArrow(_first_scores(sample, positives),
                              "vec_id long, label long, vector array<long>, least double")
    blocks = tables.stored(_in_blocks(usable), "vector-blocks").select("members")

    found = _meet(blocks, tables.stored(first, "anchors"), ["least"]).mapInArrow(
        _find_positives(positives), "anchor_id long, positive_id long, positive_score long")
    best = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    found = (found.withColumn("place", F.row_number().over(best)).filter(F.col("place") <= positives)
             .groupBy("anchor_id").agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives")))
    asked = tables.stored(chosen.join(found.withColumnRenamed("anchor_id", "vec_id"), "vec_id"), "positives")

    found = _meet(blocks, asked, ["positives"]).mapInArrow(
        _find_negatives(negatives, percent),
        "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long")
    best = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")


def with_whole_components(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """``vec_id``, ``label`` and ``vector``: components times ``scale``, rounded down.  Vectors that are
    null or hold null or non-finite components are left out."""
    whole = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return embeddings.filter(F.col("embedding").isNotNull() & whole).select(
        "vec_id", "label", F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("vector"))
