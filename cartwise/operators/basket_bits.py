"""Itemset support counting over baskets held as bitsets.

The baskets of a segment are split into blocks of at most ``BLOCK``
customers.  Inside a task, each item of a block is a bitset over the block's
baskets, so the number of baskets holding an itemset is the popcount of the
AND of its items' bitsets.  Candidate itemsets are grouped into chunks; every
chunk meets every block of its segment (the blocks are replicated per chunk
and joined on segment and chunk, so the work spreads over chunks) and only
(itemset, count) rows leave a task, to be summed across blocks.

The work grows with candidates x baskets / 64 and not with the number of
subsets a basket holds, so a basket of nearly every class (the walk-in house
card) costs no more than any other, and no basket is ever expanded into rows.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

BLOCK = 4096   # baskets per block: one bitset word holds 64 baskets
CHUNK = 4096   # candidate itemsets per chunk

COUNT_SCHEMA = "segment int, codes array<int>, n long"
ADVICE_SCHEMA = "segment int, customer_id long, code int, place long"
HIT_SCHEMA = "segment int, customer_id long, codes array<int>"


def item_codes(frequent_items: DataFrame) -> DataFrame:
    """(segment, item, code): frequent items numbered from 0 per segment in
    code-point order, so ascending codes spell ascending items."""
    w = Window.partitionBy("segment").orderBy("item")
    return frequent_items.select("segment", "item",
                                 (F.row_number().over(w) - 1).cast("int").alias("code"))


def coded_blocks(baskets: DataFrame, codes: DataFrame, block: int = BLOCK) -> DataFrame:
    """(segment, block, members): each member a customer and the sorted codes
    of the frequent items in its basket.  ``codes`` is bounded by segments x
    catalogue classes and is broadcast."""
    n = baskets.groupBy("segment").agg(F.count(F.lit(1)).alias("_nb"))
    blocks_per_segment = n.select(
        "segment", F.greatest(F.lit(1), F.ceil(F.col("_nb") / block)).cast("int").alias("_nblk"))
    coded = (baskets.select("segment", "customer_id", F.explode("items").alias("item"))
             .join(F.broadcast(codes), ["segment", "item"])
             .groupBy("segment", "customer_id")
             .agg(F.array_sort(F.collect_list("code")).alias("codes")))
    return (coded.join(F.broadcast(blocks_per_segment), "segment")
            .withColumn("block", F.pmod(F.xxhash64("customer_id"), F.col("_nblk")).cast("int"))
            .groupBy("segment", "block")
            .agg(F.collect_list(F.struct("customer_id", "codes")).alias("members")))


def _chunked(candidates: DataFrame, chunk: int) -> DataFrame:
    n = candidates.groupBy("segment").agg(F.count(F.lit(1)).alias("_nc"))
    chunks = n.select("segment",
                      F.greatest(F.lit(1), F.ceil(F.col("_nc") / chunk)).cast("int").alias("_nch"))
    grouped = (candidates.join(F.broadcast(chunks), "segment")
               .withColumn("chunk", F.pmod(F.xxhash64("codes"), F.col("_nch")).cast("int"))
               .groupBy("segment", "chunk")
               .agg(F.collect_list("codes").alias("cands")))
    return grouped, chunks


def _pairs(blocks: DataFrame, candidates: DataFrame, chunk: int) -> DataFrame:
    """Every candidate chunk with every block of its segment, keyed by
    (segment, chunk) so the pairs spread over as many tasks as chunks."""
    grouped, chunks = _chunked(candidates, chunk)
    replicated = (blocks.join(F.broadcast(chunks), "segment")
                  .select("segment", "members",
                          F.explode(F.sequence(F.lit(0), F.col("_nch") - 1)).alias("chunk")))
    return grouped.join(replicated, ["segment", "chunk"]).select("segment", "cands", "members")


def _bitsets(baskets: list, width: int) -> np.ndarray:
    """(width + 1) x words bitsets; row ``width`` has every basket's bit set
    and pads shorter itemsets."""
    nb = len(baskets)
    words = max(1, (nb + 63) // 64)
    bits = np.zeros((width + 1, words), dtype=np.uint64)
    lens = np.fromiter((len(b) for b in baskets), dtype=np.int64, count=nb)
    if lens.sum():
        cols = np.concatenate([np.asarray(b, dtype=np.int64) for b in baskets if len(b)])
        rows = np.repeat(np.arange(nb, dtype=np.int64), lens)
        np.bitwise_or.at(bits, (cols, rows // 64),
                         np.left_shift(np.uint64(1), (rows % 64).astype(np.uint64)))
    everyone = np.zeros(words * 64, dtype=np.uint8)
    everyone[:nb] = 1
    bits[width] = np.packbits(everyone, bitorder="little").view(np.uint64)
    return bits


def _block_matrices(cands, members, top_code: int = 0):
    """The items' bitsets over the block, the AND of those of each candidate, and
    the number of baskets."""
    baskets = [m["codes"] for m in members]
    lens = np.fromiter((len(c) for c in cands), dtype=np.int64, count=len(cands))
    top = [int(np.max(b)) for b in baskets if len(b)] + [int(np.max(c)) for c in cands if len(c)]
    width = 1 + max(top + [top_code])
    k = int(lens.max())
    if (lens == k).all():
        idx = np.stack([np.asarray(c, dtype=np.int64) for c in cands])
    else:
        idx = np.full((len(cands), k), width, dtype=np.int64)
        for i, c in enumerate(cands):
            idx[i, :len(c)] = c
    bits = _bitsets(baskets, width)
    acc = bits[idx[:, 0]].copy()
    for t in range(1, k):
        acc &= bits[idx[:, t]]
    return bits, acc, len(baskets)


def _as_lists(cands) -> np.ndarray:
    lists = np.empty(len(cands), dtype=object)
    lists[:] = list(cands)
    return lists


def _count_task(batches):
    for pdf in batches:
        parts = []
        for seg, cands, members in zip(pdf["segment"], pdf["cands"], pdf["members"]):
            _, acc, _ = _block_matrices(cands, members)
            lists = _as_lists(cands)
            n = np.bitwise_count(acc).sum(axis=1, dtype=np.int64)
            keep = np.nonzero(n)[0]
            parts.append(pd.DataFrame({"segment": np.full(len(keep), seg, dtype=np.int32),
                                       "codes": lists[keep], "n": n[keep]}))
        if parts:
            yield pd.concat(parts, ignore_index=True)


def _hit_task(batches):
    for pdf in batches:
        parts = []
        for seg, cands, members in zip(pdf["segment"], pdf["cands"], pdf["members"]):
            _, acc, nb = _block_matrices(cands, members)
            lists = _as_lists(cands)
            hits = np.unpackbits(acc.view(np.uint8), axis=1, bitorder="little")[:, :nb]
            ci, bi = np.nonzero(hits)
            ids = np.fromiter((m["customer_id"] for m in members), dtype=np.int64,
                              count=len(members))
            parts.append(pd.DataFrame({"segment": np.full(len(ci), seg, dtype=np.int32),
                                       "customer_id": ids[bi], "codes": lists[ci]}))
        if parts:
            yield pd.concat(parts, ignore_index=True)


def _advise(rules: list, members, exclude_purchased: bool):
    """(basket, item code, place) of the first rule of each item that fires in a basket.

    ``rules`` are (item code, place, antecedent codes).  The baskets that hold an
    antecedent are the AND of its items' bitsets; of these, a rule reaches the ones
    that no better rule of its item has, less those that bought the item.
    """
    rules = sorted(rules, key=lambda r: (r["code"], r["place"]))
    item = np.array([r["code"] for r in rules])
    bits, held, nb = _block_matrices([r["antecedent"] for r in rules], members, int(item.max()))
    first = np.flatnonzero(np.r_[True, item[1:] != item[:-1]])
    found = []
    for low, high in zip(first, [*first[1:], len(rules)]):
        reached = np.bitwise_or.accumulate(held[low:high], axis=0)
        new = held[low:high].copy()
        new[1:] &= ~reached[:-1]
        if exclude_purchased:
            new &= ~bits[item[low]]
        fires = np.flatnonzero(new.any(axis=1))
        if len(fires):
            rule, basket = np.nonzero(np.unpackbits(new[fires].view(np.uint8), axis=1,
                                                    bitorder="little")[:, :nb])
            place = np.array([rules[low + r]["place"] for r in fires])
            found.append((basket, np.full(len(basket), item[low]), place[rule]))
    return found


def recommend(blocks: DataFrame, rules: DataFrame, exclude_purchased: bool,
              chunk: int = CHUNK) -> DataFrame:
    """(segment, customer_id, code, place): for every basket the items that ``rules``
    (segment, code, place, antecedent) recommend, with the smallest place among those
    that fire.  Only such rows leave a task, never one per rule and basket."""
    sizes = rules.groupBy("segment").agg(
        F.greatest(F.lit(1), F.ceil(F.count(F.lit(1)) / chunk)).cast("int").alias("_nch"))
    # Rules of one item stay together as far as a chunk holds them
    part = F.pmod(F.xxhash64("code", (F.col("_row") / chunk).cast("int")), F.col("_nch")).cast("int")
    order = Window.partitionBy("segment", "code").orderBy("place")
    chunks = (rules.withColumn("_row", F.row_number().over(order)).join(F.broadcast(sizes), "segment")
              .groupBy("segment", part.alias("chunk"))
              .agg(F.collect_list(F.struct("code", "place", "antecedent")).alias("rules")))
    replicated = (blocks.join(F.broadcast(sizes), "segment")
                  .select("segment", "members",
                          F.explode(F.sequence(F.lit(0), F.col("_nch") - 1)).alias("chunk")))

    def task(batches):
        for pdf in batches:
            for segment, own, members in zip(pdf["segment"], pdf["rules"], pdf["members"]):
                ids = np.array([m["customer_id"] for m in members], dtype=np.int64)
                for basket, code, place in _advise(own, members, exclude_purchased):
                    yield pd.DataFrame({"segment": np.int32(segment), "customer_id": ids[basket],
                                        "code": code.astype(np.int32), "place": place})

    return (chunks.join(replicated, ["segment", "chunk"]).select("segment", "rules", "members")
            .mapInPandas(task, ADVICE_SCHEMA)
            .groupBy("segment", "customer_id", "code").agg(F.min("place").alias("place")))


def count_support(blocks: DataFrame, candidates: DataFrame, chunk: int = CHUNK) -> DataFrame:
    """(segment, codes, n): baskets holding each candidate, for candidates held
    by at least one basket."""
    return (_pairs(blocks, candidates, chunk).mapInPandas(_count_task, COUNT_SCHEMA)
            .groupBy("segment", "codes").agg(F.sum("n").alias("n")))


def holders(blocks: DataFrame, itemsets: DataFrame, chunk: int = CHUNK) -> DataFrame:
    """(segment, customer_id, codes): every basket holding each itemset."""
    return _pairs(blocks, itemsets, chunk).mapInPandas(_hit_task, HIT_SCHEMA)


def extend(frequent: DataFrame) -> DataFrame:
    """Candidates one item longer: two frequent itemsets of a segment that
    share all but their last item, joined on that prefix."""
    a = frequent.select("segment", F.slice("codes", 1, F.size("codes") - 1).alias("_p"),
                        F.element_at("codes", -1).alias("_x"))
    b = a.select("segment", "_p", F.col("_x").alias("_y"))
    return (a.join(b, ["segment", "_p"]).filter(F.col("_x") < F.col("_y"))
            .select("segment", F.concat("_p", F.array("_x", "_y")).alias("codes")))
