"""Rank documents for queries by the terms they share (lexical search).

Only the queries' own terms count, so a document is reduced to its bag: how often
it holds each of them.  Documents with the same bag and the same length norm
score alike for every query.  They form one class, which is scored once; a class
then stands in the ranking for its members, smallest ids first.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from cartwise.llm import tables
from cartwise.llm.words import ALPHANUMERIC, find_words, word_blocks

BEST = 50
# Queries are ranked in groups of about this many bytes of text, one pass over the
# documents each, so that what every task holds stays bounded.
QUERY_BYTES = 8 << 20
NO_ID = np.iinfo(np.int64).max  # stands for a null id, which ranks last
DOCUMENTS, TERMS = -1, -2       # corpus totals, counted along with the terms
BAG = np.dtype([("term", "<u4"), ("times", "<u4")])


def _query_terms(texts: list[list[str | None]]) -> tuple[np.ndarray, list[np.ndarray]]:
    """The sorted hashes of all terms, and the places of each query's terms there."""
    own = [np.unique(find_words(pa.array(rows, pa.string()), ALPHANUMERIC, lower=True).hash)
           for rows in texts]
    vocabulary = np.unique(np.concatenate([np.empty(0, np.uint64), *own]))
    return vocabulary, [np.searchsorted(vocabulary, terms) for terms in own]


def _reduce_to_bags(vocabulary, best: int):
    """Task function: documents to bags.  Equal ones of a batch become one row with
    their number and smallest ids; all without a query term become one row too."""
    def run(batches):
        terms = vocabulary.value
        for batch in batches:
            ids = batch["doc_id"].fill_null(NO_ID).to_numpy()
            members, others = {}, [0, 0]
            for begin, end, words in word_blocks(batch["text"], ALPHANUMERIC, lower=True):
                at = np.minimum(np.searchsorted(terms, words.hash), len(terms) - 1)
                known = np.flatnonzero(terms[at] == words.hash)
                row = np.searchsorted(words.first, known, "right") - 1
                place, times = np.unique(row << 32 | at[known], return_counts=True)
                bags = np.empty(len(place), BAG)
                bags["term"], bags["times"] = place & 0xFFFFFFFF, times
                edge = np.searchsorted(place >> 32, np.arange(end - begin + 1))
                for r, length in enumerate(np.diff(words.first).tolist()):
                    if edge[r] < edge[r + 1]:
                        bag = bags[edge[r]:edge[r + 1]].tobytes()
                        members.setdefault((length, bag), []).append(ids[begin + r])
                    elif length:
                        others[0] += 1
                        others[1] += length
            lengths, bags = zip(*members) if members else ((), ())
            yield pa.RecordBatch.from_arrays(
                [pa.array([0, *lengths], pa.int64()), pa.array([b"", *bags], pa.binary()),
                 pa.array([[], *(np.sort(m)[:best] for m in members.values())], pa.list_(pa.int64())),
                 pa.array([others[0], *map(len, members.values())], pa.int64()),
                 pa.array([others[1], *(n * len(m) for (n, _), m in members.items())], pa.int64())],
                ["length", "bag", "ids", "documents", "terms"])
    return run


def _read_bags(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All entries of some bags and the row that each belongs to."""
    bags = column.to_pylist()
    return (np.frombuffer(b"".join(bags), BAG),
            np.repeat(np.arange(len(bags)), [len(bag) // BAG.itemsize for bag in bags]))


def _count(size: int):
    """Task function: how many documents hold each term, and the corpus totals."""
    def run(batches):
        held, documents, terms = np.zeros(size, np.int64), 0, 0
        for batch in batches:
            entries, row = _read_bags(batch["bag"])
            copies = batch["documents"].to_numpy()
            np.add.at(held, entries["term"], copies[row])
            documents += int(copies.sum())
            terms += int(batch["terms"].to_numpy().sum())
        found = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.r_[DOCUMENTS, TERMS, found]), pa.array(np.r_[documents, terms, held[found]])],
            ["term", "n"])
    return run


def _score(queries, best: int, id_type):
    """Task function: the best documents of a task's classes for every query."""
    def run(batches):
        ids, terms, weight = queries.value
        top = [(np.empty(0, np.int64), np.empty(0, np.int64))] * len(ids)
        for batch in batches:
            entries, row = _read_bags(batch["bag"])
            times, norm = entries["times"].astype(np.int64), batch["norm"].to_numpy()
            value = weight[entries["term"]] * (1_000_000_000 * times // (1000 * times + 20 * norm[row]))
            order = np.argsort(entries["term"], kind="stable")
            row, value = row[order], value[order]
            edge = np.searchsorted(entries["term"][order], np.arange(len(weight) + 1))
            members = batch["ids"].flatten().to_numpy()
            first = np.r_[0, np.cumsum(batch["ids"].value_lengths().to_numpy())]
            for query, own in enumerate(terms):
                score = np.zeros(batch.num_rows, np.int64)
                for term in own:  # a class has a term once
                    held = slice(edge[term], edge[term + 1])
                    score[row[held]] += value[held]
                known, names = top[query]
                least = known[-1] if len(known) == best else 1
                if len(score) > best:
                    least = max(least, np.partition(score, -best)[-best])
                classes = np.flatnonzero(score >= max(least, 1))
                if len(classes):
                    count = first[classes + 1] - first[classes]
                    inside = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
                    known = np.r_[known, np.repeat(score[classes], count)]
                    names = np.r_[names, members[np.repeat(first[classes], count) + inside]]
                    order = np.lexsort((names, -known))[:best]
                    top[query] = known[order], names[order]
        for query, (score, names) in enumerate(top):
            if len(score):
                yield pa.RecordBatch.from_arrays(
                    [pa.array([ids[query]] * len(score), id_type),
                     pa.array(names, mask=names == NO_ID), pa.array(score)],
                    ["item_id", "doc_id", "score"])
    return run


def _rank_group(documents: DataFrame, rows: list, result: StructType, best: int) -> DataFrame:
    spark = documents.sparkSession
    vocabulary, terms = _query_terms([row.texts for row in rows])
    if not len(vocabulary):
        return spark.createDataFrame([], result)
    known = spark.sparkContext.broadcast(vocabulary)
    bags = tables.stored(documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        _reduce_to_bags(known, best),
        "length long, bag binary, ids array<long>, documents long, terms long"), "term-bags")
    counts = dict(bags.select("bag", "documents", "terms").mapInArrow(
        _count(len(vocabulary)), "term long, n long").groupBy("term").agg(F.sum("n")).collect())
    total, all_terms = counts.get(DOCUMENTS, 0), counts.get(TERMS, 0)
    weight = np.array([math.floor(1000 * math.log((2 * total + 2) / (2 * counts.get(term, 0) + 1)))
                       for term in range(len(vocabulary))])

    # Decimals, because the product may outgrow 64 bits
    norm = F.expr(f"50 + cast(50 * length as decimal(19)) * {total}BD div {max(all_terms, 1)}BD")
    one = Window.partitionBy("norm", "bag").orderBy("doc_id")
    classes = (bags.filter("length > 0").select(norm.alias("norm"), "bag", F.explode("ids").alias("doc_id"))
               .withColumn("place", F.row_number().over(one)).filter(F.col("place") <= best)
               .groupBy("norm", "bag").agg(F.sort_array(F.collect_list("doc_id")).alias("ids")))
    asked = spark.sparkContext.broadcast(([row.item_id for row in rows], terms, weight))
    found = tables.stored(classes.mapInArrow(
        _score(asked, best, to_arrow_type(result["item_id"].dataType)),
        StructType([f for f in result if f.name != "rank"])), "best-documents")
    known.destroy()
    asked.destroy()
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= best) \
        .select(*result.names)


def rank_documents(documents: DataFrame, queries: DataFrame, best: int = BEST) -> DataFrame:
    """The ``best`` documents (doc_id, text) for every query (item_id, text).

    Terms are runs of letters, digits and non-ASCII characters, lower-cased (A-Z).  A
    term weighs floor(1000 ln((2N + 2) / (2 df + 1))), N being the documents with
    any term and df those with this one; it adds that times (10^9 tf) div (1000 tf +
    20 m), where m is 50 plus half the document's length in per cent of the mean.
    Returns ``item_id``, ``rank``, ``doc_id`` and ``score`` above 0; equal scores rank by
    doc_id, a null id last.  Null and empty texts have no terms.  Rows that repeat a
    document's id rank each for itself; queries that share an id are one query.
    """
    result = StructType([queries.schema["item_id"], StructField("rank", IntegerType()),
                         StructField("doc_id", LongType()), StructField("score", LongType())])
    size = queries.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    groups = 1 + size // QUERY_BYTES
    out = None
    for number in range(groups):
        rows = (queries.filter(F.pmod(F.xxhash64("item_id"), F.lit(groups)) == number)
                .groupBy("item_id").agg(F.collect_set("text").alias("texts")).collect())
        ranked = _rank_group(documents, rows, result, best)
        out = ranked if out is None else out.unionByName(ranked)
    return out


def ranked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 highest-scoring documents for every benchmark item."""
    return rank_documents(tables.read(spark, tables_dir, "documents"),
                          tables.read(spark, tables_dir, "benchmark"))
