"""Similarities between customers and between items, computed in blocks.

Customer-customer similarity is a product of the customer x item rating
matrix with itself.  Rather than joining ratings on the item (which emits
every pair of raters of a popular item as a row), a task takes one block of
customers and lets all others of their segment pass by, a slice at a time.  It
multiplies small dense matrices with NumPy and keeps only what the result needs,
so its memory depends on the sizes of a block and a slice, not on the segment.
Item-item statistics are bounded by the product catalogue:
each partition accumulates dense item x item sums, which are then added up
per segment, so no row per co-rating pair is ever produced.
"""

from __future__ import annotations

from itertools import chain, groupby
from typing import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (DoubleType, IntegerType, LongType, StringType,
                               StructField, StructType)

from cartwise.operators.features import category_values

DEFAULT_BLOCK = 1024
SLICE = 2048          # customers that pass by a block at once
SEARCH_SLICE = 8192   # the same in a neighbour search, which has a fixed cost for every slice
SEARCH_PAIRS = 2_000_000  # similarities that a neighbour search holds at once
STEP = 192            # neighbours looked at before asking whether more are needed
PAIR_ROWS = 100_000   # pairs compared before their rows are handed on


def _key_fields(df: DataFrame, keys) -> list:
    return [df.schema[k] for k in keys]


def _rated_items(ratings: DataFrame, keys, codes: DataFrame) -> DataFrame:
    """One row per customer with ``codes`` and ``ratings``, arrays in the same order."""
    rated = F.collect_list(F.struct("code", F.col("rating").cast("double").alias("rating")))
    return (ratings.dropna(subset=[*keys, "customer_id"]).join(F.broadcast(codes), "item")
            .groupBy(*keys, "customer_id").agg(rated.alias("rated"))
            .select(*keys, "customer_id", F.col("rated.code").alias("codes"),
                    F.col("rated.rating").alias("ratings")))


def _item_codes(ratings: DataFrame) -> tuple[DataFrame, list]:
    items = category_values(ratings, "item")
    return ratings.sparkSession.createDataFrame(list(enumerate(items)), "code int, item string"), items


def _dense(customers: pd.DataFrame, items: int) -> tuple[np.ndarray, np.ndarray]:
    """Dense rating and indicator matrices, a row for each customer."""
    R, M = np.zeros((2, len(customers), items))
    given = customers[customers["codes"].notna()]
    if len(given):
        rows = np.repeat(np.flatnonzero(customers["codes"].notna()), given["codes"].map(len))
        cols = np.concatenate(given["codes"].to_list())
        R[rows, cols], M[rows, cols] = np.concatenate(given["ratings"].to_list()), 1.0
    return R, M


def _msd(RA, MA, RB, MB):
    """Co-rated counts, mean squared differences and MSD similarity."""
    n = MA @ MB.T
    sq = (RA * RA) @ MB.T + MA @ (RB * RB).T - 2.0 * (RA @ RB.T)
    msd = np.divide(np.maximum(sq, 0.0), n, out=np.zeros_like(n), where=n > 0)
    return n, msd, np.where(n > 0, 1.0 / (1.0 + msd), 0.0)


def meet_all(customers: DataFrame, others: DataFrame, keys, schema: StructType, block_size: int,
              work: Callable[[pd.DataFrame, Iterator[pd.DataFrame]], Iterator[pd.DataFrame]],
              slice_size: int = SLICE) -> DataFrame:
    """Let every block of ``customers`` meet all ``others`` of its group.

    ``work`` gets a block and an iterator over slices of the others, in order of
    customer_id, and yields results without the ``keys``.
    """
    groups = customers.groupBy(*keys).count().agg(F.count("count").alias("n"), F.max("count").alias("most")).first()
    blocks = (groups["most"] or 0) // block_size + 1
    block = F.pmod(F.xxhash64("customer_id"), F.lit(blocks)).cast("int")
    rows = customers.withColumn("_block", block).withColumn("_other", F.lit(False)).unionByName(
        others.withColumn("_block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
        .withColumn("_other", F.lit(True)), allowMissingColumns=True)
    by = [*keys, "_block"]

    def run(batches):
        pieces = (piece for pdf in batches for piece in pdf.groupby([*by, "_other"], sort=False))
        for key, group in groupby(pieces, lambda piece: piece[0][:-1]):
            mine, first = [], []
            for (*_, is_other), piece in group:
                if is_other:
                    first = [piece]
                    break
                mine.append(piece)
            if not mine:
                continue
            passing = chain(first, (piece for _, piece in group))
            slices = (piece[at:at + slice_size] for piece in passing for at in range(0, len(piece), slice_size))
            for out in work(pd.concat(mine, ignore_index=True), slices):
                yield out.assign(**dict(zip(keys, key)))[schema.names]

    return (rows.repartition(max(1, groups["n"] * blocks), *by)
            .sortWithinPartitions(*by, "_other", "customer_id").mapInPandas(run, schema))


def customer_msd_similarity(ratings: DataFrame, keys=("segment",),
                            block_size: int = DEFAULT_BLOCK) -> DataFrame:
    """MSD similarity of every two customers of a group who co-rated an item.

    ``ratings`` holds ``keys``, customer_id, item and a numeric rating.
    """
    keys = list(keys)
    codes, items = _item_codes(ratings)
    size = len(items)
    customers = _rated_items(ratings, keys, codes)
    schema = StructType(_key_fields(ratings, keys) + [
        StructField("customer_a", LongType()), StructField("customer_b", LongType()),
        StructField("n_common", LongType()), StructField("msd", DoubleType()),
        StructField("similarity", DoubleType())])

    def pairs(mine: pd.DataFrame, slices):
        RA, MA = _dense(mine, size)
        a = mine["customer_id"].to_numpy()
        for others in slices:
            RB, MB = _dense(others, size)
            b = others["customer_id"].to_numpy()
            step = max(1, PAIR_ROWS // len(b))
            for at in range(0, len(a), step):
                part = slice(at, at + step)
                n, msd, sim = _msd(RA[part], MA[part], RB, MB)
                ia, ib = np.nonzero((n > 0) & (a[part, None] < b))
                yield pd.DataFrame({"customer_a": a[part][ia], "customer_b": b[ib],
                                    "n_common": n[ia, ib].astype("int64"),
                                    "msd": msd[ia, ib], "similarity": sim[ia, ib]})

    return meet_all(customers, customers, keys, schema, block_size, pairs)


def _nearest_first(s: np.ndarray, near: np.ndarray) -> Iterator[np.ndarray]:
    """The customers ``near`` by falling similarity ``s``, equal ones in the order given.

    They come in growing groups, each sorted when it is asked for: most searches end
    within the first, however many customers there are."""
    size = STEP
    while len(near) > size:
        found = s[near]
        top = found >= np.partition(found, len(near) - size)[len(near) - size]
        yield near[top][np.argsort(-found[top], kind="stable")]
        near, size = near[~top], 4 * size
    if len(near):
        yield near[np.argsort(-s[near], kind="stable")]


def _add_nearest(sims: np.ndarray, values: np.ndarray, s: np.ndarray, rated: np.ndarray,
                 value: np.ndarray, want: np.ndarray) -> None:
    """Update one customer's nearest raters of the wanted items, in place.

    ``sims`` and ``values`` hold the best so far for each item, highest similarity first;
    ``s`` has the similarities to the next customers, ``rated`` and ``value`` (items x
    customers) what they rated.  Earlier customers win ties.
    """
    k = sims.shape[1]
    least = sims[:, -1].copy()
    new_sims, new_values = np.zeros((2, *sims.shape))
    count = np.zeros(len(want), np.int64)
    for step in _nearest_first(s, np.flatnonzero(s > least.min())):
        # An item is done with k raters, or when no one left is nearer than those it has.
        short = np.flatnonzero((count < k) & (least < s[step[0]]))
        if not len(short):
            break
        has = rated.T.take(step, axis=0).take(want[short], axis=1)
        place = np.cumsum(has, axis=0, dtype=np.int32) + count[short]
        row, col = np.nonzero(has & (place <= k))
        to = short[col], place[row, col] - 1
        new_sims[to], new_values[to] = s[step[row]], value[want[short[col]], step[row]]
        count[short] = place[-1]
    if not sims[:, 0].any():
        sims[:], values[:] = new_sims, new_values
        return
    new = np.flatnonzero(new_sims[:, 0] > least)
    both = np.concatenate([sims[new], new_sims[new]], axis=1)
    best = np.argsort(-both, axis=1, kind="stable")[:, :k]
    sims[new] = np.take_along_axis(both, best, axis=1)
    values[new] = np.take_along_axis(np.concatenate([values[new], new_values[new]], axis=1), best, axis=1)


def neighbour_means(train: DataFrame, pairs: DataFrame, levels: DataFrame, keys=("segment",), k: int = 40,
                    block_size: int = DEFAULT_BLOCK) -> DataFrame:
    """For every pair (u, i) to score, the mean over the ``k`` customers most similar to u
    (MSD similarity > 0, ties to the smaller id) among those who rated i, weighted by similarity.

    A neighbour v counts with (rating - shift) / scale; ``levels`` has both for every
    customer, and a scale of 0 counts as 0.  Returns ``keys``, customer_id, item and
    ``neighbours``, without pairs that have no neighbour.
    """
    keys = list(keys)
    codes, items = _item_codes(train)
    size = len(items)
    rated = _rated_items(train, keys, codes)
    wanted = (pairs.join(F.broadcast(codes), "item").groupBy(*keys, "customer_id")
              .agg(F.collect_set("code").alias("wanted")))
    schema = StructType(_key_fields(train, keys) + [
        StructField("customer_id", LongType()), StructField("code", IntegerType()),
        StructField("neighbours", DoubleType())])

    def nearest(mine: pd.DataFrame, slices):
        RA, MA = _dense(mine, size)
        want = mine["wanted"].to_list()
        ends = np.cumsum([0, *map(len, want)])
        sims, values = np.zeros((2, ends[-1], k))
        ids = mine["customer_id"].to_numpy()
        for others in slices:
            RB, MB = _dense(others, size)
            scale = others["scale"].to_numpy()[:, None]
            value = np.divide(RB - others["shift"].to_numpy()[:, None], scale, out=np.zeros_like(RB), where=scale > 0)
            rated = MB > 0  # a customer's ratings lie together, which makes taking customers fast
            rows = max(1, SEARCH_PAIRS // len(others))
            for at in range(0, len(mine), rows):
                part = slice(at, at + rows)
                sim = _msd(RA[part], MA[part], RB, MB)[2]
                sim[ids[part, None] == others["customer_id"].to_numpy()] = 0.0
                for u, s in enumerate(sim, at):
                    own = slice(ends[u], ends[u + 1])
                    _add_nearest(sims[own], values[own], s, rated.T, value.T, want[u])
        weight = sims.sum(axis=1)
        found = weight > 0
        yield pd.DataFrame({"customer_id": np.repeat(ids, np.diff(ends))[found],
                            "code": np.concatenate(want)[found],
                            "neighbours": (sims * values).sum(axis=1)[found] / weight[found]})

    found = meet_all(wanted.join(rated, [*keys, "customer_id"]), rated.join(levels, [*keys, "customer_id"]),
                      keys, schema, block_size, nearest, SEARCH_SLICE)
    return found.join(F.broadcast(codes), "code").select(*keys, "customer_id", "item", "neighbours")


def item_pair_moments(ratings: DataFrame, keys=("segment",)) -> DataFrame:
    """Co-rating statistics of every ordered pair of distinct items of a group.

    For items a and b over the customers who rated both: n, the sums of r_a,
    r_b, r_a*r_b, r_a^2 and r_b^2.  Ratings are co-located by customer, each
    partition adds dense item x item matrices (catalogue-bounded), and the
    per-partition sums are added per group and pair.
    """
    keys = list(keys)
    catalogue = category_values(ratings, "item")
    index = {it: n for n, it in enumerate(catalogue)}
    r = (ratings.select(*keys, "customer_id", "item", F.col("rating").cast("double"))
         .repartition(*keys, "customer_id"))
    schema = StructType(_key_fields(ratings, keys) + [
        StructField("a", IntegerType()), StructField("b", IntegerType()),
        StructField("n", DoubleType()), StructField("sum_a", DoubleType()),
        StructField("sum_b", DoubleType()), StructField("sum_ab", DoubleType()),
        StructField("sum_aa", DoubleType()), StructField("sum_bb", DoubleType())])
    size = len(catalogue)

    def accumulate(batches):
        frames = [b for b in batches if len(b)]
        if not frames:
            return
        pdf = pd.concat(frames, ignore_index=True)
        for key_vals, grp in pdf.groupby(keys, sort=False, dropna=False):
            key_vals = key_vals if isinstance(key_vals, tuple) else (key_vals,)
            users = pd.unique(grp["customer_id"])
            u_pos = {u: n for n, u in enumerate(users)}
            R = np.zeros((len(users), size))
            M = np.zeros_like(R)
            rows = grp["customer_id"].map(u_pos).to_numpy()
            cols = grp["item"].map(index).to_numpy()
            R[rows, cols] = grp["rating"].to_numpy(dtype=float)
            M[rows, cols] = 1.0
            C = M.T @ M
            P = R.T @ M          # P[a, b] = sum of r_a over customers who rated b
            G = R.T @ R
            Q = (R * R).T @ M    # Q[a, b] = sum of r_a^2 over customers who rated b
            ia, ib = np.nonzero(C > 0)
            keep = ia != ib
            ia, ib = ia[keep], ib[keep]
            out = pd.DataFrame({"a": ia.astype("int32"), "b": ib.astype("int32"),
                                "n": C[ia, ib], "sum_a": P[ia, ib], "sum_b": P[ib, ia],
                                "sum_ab": G[ia, ib], "sum_aa": Q[ia, ib], "sum_bb": Q[ib, ia]})
            for kk, v in zip(keys, key_vals):
                out[kk] = v
            yield out[[f.name for f in schema.fields]]

    partial = r.mapInPandas(accumulate, schema)
    sums = (partial.groupBy(*keys, "a", "b")
            .agg(*[F.sum(c).alias(c) for c in ("n", "sum_a", "sum_b", "sum_ab", "sum_aa", "sum_bb")]))
    names = F.array(*[F.lit(c) for c in catalogue]) if catalogue else F.array().cast("array<string>")
    return sums.select(*keys, F.element_at(names, F.col("a") + 1).alias("item_a"),
                       F.element_at(names, F.col("b") + 1).alias("item_b"),
                       F.col("n").cast("long").alias("n"),
                       "sum_a", "sum_b", "sum_ab", "sum_aa", "sum_bb")


def item_cosine_similarity(ratings: DataFrame, keys=("segment",)) -> DataFrame:
    """Cosine similarity of item pairs (item_a < item_b) over common raters."""
    m = item_pair_moments(ratings, keys).filter(F.col("item_a") < F.col("item_b"))
    denom = F.sqrt(F.col("sum_aa") * F.col("sum_bb"))
    return m.select(*keys, "item_a", "item_b", F.col("n").alias("n_common"),
                    F.when(denom > 0, F.col("sum_ab") / denom).otherwise(F.lit(0.0))
                    .alias("similarity"))
