"""Exact top-k search by inner product with a distributed M-tree.

An added coordinate gives all vectors the same length, and turns the largest inner
product into the smallest distance, for which the triangle inequality holds.
Vectors hang on the nearest of some pivots; a node holds pages with a centre,
its distance from the pivot and a covering radius.  A search visits the pages
of a node best first and skips those that these bounds rule out, often without
computing the distance to the page's centre.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartwise.llm import tables

PIVOTS = 64          # vectors that choose nodes, also a first set of answers
NODE = 4096          # vectors of a node; a larger group is split
PAGE = 64
QUERIES = 512        # queries that are searched together
SLACK = 1e-6


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy().reshape(-1, width).astype(float)


def _lift(vectors: np.ndarray, square: float) -> np.ndarray:
    rest = np.sqrt(np.maximum(square - (vectors ** 2).sum(axis=1), 0))
    return np.column_stack([vectors, rest])


def _distance(one: np.ndarray, two: np.ndarray) -> np.ndarray:
    square = (one ** 2).sum(1)[:, None] + (two ** 2).sum(1)[None] - 2 * one @ two.T
    return np.sqrt(np.maximum(square, 0))


def search_node(queries, query_ids, vectors, ids, pivot, square, known, k):
    """(query, vector, score) of up to ``k`` best per query among a node's vectors.
    ``known`` holds, for each query, a score that k vectors are known to reach."""
    lifted, asked = _lift(vectors, square), np.column_stack([queries, np.zeros(len(queries))])
    from_pivot = _distance(lifted, pivot[None])[:, 0]
    order = np.argsort(from_pivot, kind="stable")
    length = (queries ** 2).sum(axis=1)
    # The distance that a vector must keep to score at least as well as known
    reach = lambda worst: np.sqrt(np.maximum(length + square - 2 * worst, 0)) * (1 + SLACK) \
        + SLACK * (1 + np.sqrt(square))
    to_pivot = _distance(asked, pivot[None])[:, 0]
    pages = []
    for at in range(0, len(order), PAGE):
        rows = order[at:at + PAGE]
        centre = lifted[rows].mean(axis=0)
        pages.append((rows, centre, float(_distance(lifted[rows], centre[None]).max()),
                      float(np.linalg.norm(centre - pivot))))
    nearest = np.array([np.maximum(np.abs(to_pivot - far) - radius, 0).mean()
                        for _, _, radius, far in pages])
    worst = known.copy()
    best_score = np.full((len(queries), k), -np.inf)
    best_id = np.full((len(queries), k), np.iinfo(np.int64).max)
    for page in np.argsort(nearest, kind="stable"):
        rows, centre, radius, far = pages[page]
        limit = reach(worst)
        live = np.flatnonzero(np.abs(to_pivot - far) - radius <= limit)
        live = live[_distance(asked[live], centre[None])[:, 0] - radius <= limit[live]]
        if not len(live):
            continue
        score = queries[live] @ vectors[rows].T
        score[query_ids[live][:, None] == ids[rows][None]] = -np.inf
        scores = np.concatenate([best_score[live], score], axis=1)
        names = np.concatenate([best_id[live], np.broadcast_to(ids[rows], score.shape)], axis=1)
        first = np.lexsort((names, -scores), axis=1)[:, :k]
        best_score[live] = np.take_along_axis(scores, first, 1)
        best_id[live] = np.take_along_axis(names, first, 1)
        worst[live] = np.maximum(worst[live], best_score[live, -1])
    query, rank = np.nonzero(np.isfinite(best_score))
    return query_ids[query], best_id[query, rank], best_score[query, rank]


def top_inner_products(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` vectors with the highest inner product for every query.

    Both tables have ``vec_id`` (long) and ``vector`` (array of integers, all of one
    length).  Returns ``query_id``, ``rank``, ``vec_id`` and ``score``; ties go to the
    smaller id (exactly, for scores below 2^53), and a vector never answers a query of its own id.  Rows without
    an id or vector take no part, rows that repeat an id count once.
    """
    known_rows = "vec_id is not null and vector is not null"
    whole = F.col("vector").cast("array<long>").alias("vector")
    vectors = tables.stored(vectors.select("vec_id", whole).filter(known_rows)
                            .dropDuplicates(["vec_id"]), "vectors")
    queries = queries.select("vec_id", whole).filter(known_rows).dropDuplicates(["vec_id"])
    square = F.aggregate("vector", F.lit(0.0), lambda a, x: a + x.cast("double") * x)
    size = vectors.agg(F.max(square).alias("square"), F.max(F.size("vector")).alias("width")).first()
    result = "query_id long, vec_id long, score long"
    if size.width is None:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    top, width = float(size.square), size.width
    # A fixed number of pivots, chosen by hash
    chosen = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(PIVOTS).collect()
    pivot_ids = np.array([r.vec_id for r in chosen])
    pivots = np.array([r.vector for r in chosen], float)
    lifted = _lift(pivots, top)

    def assign(batches):
        for batch in batches:
            near = _distance(_lift(_matrix(batch["vector"], width), top), lifted).argmin(axis=1)
            yield batch.append_column("pivot", pa.array(near.astype(np.int32)))

    placed = tables.stored(vectors.mapInArrow(assign, "vec_id long, vector array<long>, pivot int"),
                           "placed-vectors")
    parts = placed.groupBy("pivot").agg(F.ceil(F.count("*") / NODE).alias("parts"))
    member = F.struct("vec_id", "vector").alias("member")
    nodes = (placed.join(parts, "pivot")
             .groupBy("pivot", F.pmod(F.xxhash64("vec_id"), "parts").alias("part"))
             .agg(F.collect_list(member).alias("members")))
    count = queries.count()
    blocks = max(1, -(-count // QUERIES))
    asked = (queries.groupBy(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).alias("block"))
             .agg(F.collect_list(member).alias("queries")))
    meetings = nodes.withColumn("block", F.explode(F.sequence(
        F.lit(0).cast("long"), F.lit(blocks - 1).cast("long")))).join(asked, "block")

    def search(batches):
        for batch in batches:
            for row in range(batch.num_rows):
                own, other = batch["queries"][row].values, batch["members"][row].values
                query, ids = _matrix(own.field("vector"), width), own.field("vec_id").to_numpy()
                first = query @ pivots.T
                first[ids[:, None] == pivot_ids[None]] = -np.inf
                reached = (np.sort(first, axis=1)[:, -k] if len(pivots) >= k
                           else np.full(len(query), -np.inf))
                # Without k known answers any distance will do
                reached = np.maximum(reached, -np.sqrt((query ** 2).sum(axis=1) * top) - 1)
                found = search_node(query, ids, _matrix(other.field("vector"), width),
                                    other.field("vec_id").to_numpy(),
                                    lifted[batch["pivot"][row].as_py()], top, reached, k)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x.astype(np.int64)) for x in found], ["query_id", "vec_id", "score"])

    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (meetings.select("pivot", "members", "queries").mapInArrow(search, result)
            .withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every fiftieth embedding, the five others with the highest inner product
    of components scaled to integers."""
    rows = tables.read(spark, tables_dir, "embeddings").select("vec_id", "embedding")
    whole = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    scaled = rows.filter(F.col("embedding").isNotNull() & whole).select("vec_id", F.transform(
        "embedding", lambda x: F.floor(x.cast("double") * 256)).alias("vector"))
    return top_inner_products(scaled, scaled.filter("vec_id % 50 = 0"))
