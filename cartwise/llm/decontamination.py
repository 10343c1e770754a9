"""Find passages of benchmark items in documents (Wu-Manber search).

The search runs on words.  All test strings of one length are looked for at
once: a table over two-word blocks tells how far the search may jump ahead
without missing any of them.  Where the jump is zero, the block is the end of
some test strings; those are compared with the text word by word.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartwise.llm import tables
from cartwise.llm.words import ALPHANUMERIC, Words, sequences, word_blocks

WINDOW = 13
# Items are searched for in groups of about this many bytes of text, one pass
# over the documents each, so that what a task holds stays bounded.
ITEM_BYTES = 16 << 20
STRETCH = 1024  # words that one of the parallel searches of a block covers


@dataclass
class Patterns:
    """Test strings of one length, sorted by their last block of words."""

    length: int
    words: np.ndarray     # hashes of all items' words
    start: np.ndarray     # index of each string's first word
    item: np.ndarray
    ending: np.ndarray    # hash of the last block
    blocks: np.ndarray    # all blocks, sorted
    shift: np.ndarray     # jump allowed at each of them


def _ranges(begin: np.ndarray, count: np.ndarray) -> np.ndarray:
    """``count[i]`` consecutive numbers from ``begin[i]`` on, for every i."""
    return np.arange(count.sum()) + np.repeat(begin - np.cumsum(count) + count, count)


def compile_patterns(texts: list[str | None], window: int) -> list[Patterns]:
    """Windows of all items; an item of fewer words is one window.

    Windows are places in one list of words, so memory grows with the words of the
    items, not with the words of all their windows.
    """
    found = [(w.hash, np.diff(w.first))
             for _, _, w in word_blocks(pa.array(texts, pa.string()), ALPHANUMERIC, lower=True)]
    if not found:
        return []
    words, count = (np.concatenate(x) for x in zip(*found, strict=True))
    first, lengths = np.cumsum(count) - count, np.minimum(count, window)
    out = []
    for length in np.unique(lengths[lengths > 0]).tolist():
        items = np.flatnonzero(lengths == length)
        begin, n, size = first[items], count[items], min(2, length)
        blocks = sequences(words, size)
        start = _ranges(begin, n - length + 1)
        ending = blocks[start + length - size]
        order = np.argsort(ending, kind="stable")
        # How far a block is, at least, from the end of a window that holds it
        place = _ranges(begin, n - size + 1)
        distance = np.maximum(length - size - (place - np.repeat(begin, n - size + 1)), 0)
        flat = blocks[place]
        ranked = np.lexsort((distance, flat))
        new = np.r_[True, flat[ranked][1:] != flat[ranked][:-1]]
        out.append(Patterns(length, words, start[order], np.repeat(items, n - length + 1)[order],
                            ending[order], flat[ranked][new], distance[ranked][new]))
    return out


_compiled: dict[str, list[Patterns]] = {}


def _patterns_of(name: str, texts: list[str | None], window: int) -> list[Patterns]:
    """Compile a group of items once for all tasks of a worker; only the last one is held."""
    if name not in _compiled:
        _compiled.clear()
        _compiled[name] = compile_patterns(texts, window)
    return _compiled[name]


def search(words: Words, patterns: Patterns) -> tuple[np.ndarray, np.ndarray]:
    """(first word, item) of every occurrence within a row."""
    length, size = patterns.length, min(2, patterns.length)
    blocks = sequences(words.hash, size)
    # Many stretches of the text are searched side by side; a place is the
    # index of the block that would end a test string.
    place = np.arange(length - size, len(blocks), STRETCH)
    end = np.minimum(place + STRETCH, len(blocks))
    ends = []
    while len(place):
        here = blocks[place]
        at = np.minimum(np.searchsorted(patterns.blocks, here), len(patterns.blocks) - 1)
        jump = np.where(patterns.blocks[at] == here, patterns.shift[at], length - size + 1)
        ends.append(place[jump == 0])
        place = place + np.maximum(jump, 1)
        inside = place < end
        place, end = place[inside], end[inside]
    ends = np.concatenate(ends) if ends else np.empty(0, np.int64)
    low = np.searchsorted(patterns.ending, blocks[ends], "left")
    count = np.searchsorted(patterns.ending, blocks[ends], "right") - low
    start = np.repeat(ends - (length - size), count)
    tried = np.arange(len(start)) - np.repeat(np.cumsum(count) - count, count) + np.repeat(low, count)
    same = np.ones(len(start), bool)
    for i in range(length):
        same[same] = words.hash[start[same] + i] == patterns.words[patterns.start[tried[same]] + i]
    start, tried = start[same], tried[same]
    row = np.searchsorted(words.first, start, "right") - 1
    inside = start + length <= words.first[row + 1]
    return start[inside], patterns.item[tried[inside]]


HIT = pa.struct([("at", pa.int64()), ("n", pa.int32()), ("item", pa.string())])


def _scan(group, window: int):
    """Task function: add the occurrences of a group of items to ``hits``."""
    name = uuid.uuid4().hex

    def run(batches):
        ids, texts = group.value
        compiled = _patterns_of(name, texts, window)
        for batch in batches:
            hits, n_words = batch["hits"].to_pylist(), []
            for begin, _, words in word_blocks(batch["text"], ALPHANUMERIC, lower=True):
                n_words.append(np.diff(words.first))
                for patterns in compiled:
                    start, item = search(words, patterns)
                    row = np.searchsorted(words.first, start, "right") - 1
                    for r, at, i in zip(row.tolist(), (start - words.first[row]).tolist(),
                                        item.tolist(), strict=True):
                        hits[begin + r].append({"at": at, "n": patterns.length, "item": ids[i]})
            counts = pa.array(np.concatenate(n_words) if n_words else [], pa.int64())
            columns = {c: batch[c] for c in batch.schema.names}
            columns |= {"hits": pa.array(hits, pa.list_(HIT)), "n_words": counts}
            yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))
    return run


@F.pandas_udf(T.LongType())
def _covered(hits):
    """Words that at least one occurrence covers."""
    import pandas as pd

    def count(row) -> int:
        total, reached = 0, 0
        for at, end in sorted((h["at"], h["at"] + h["n"]) for h in row):
            total += max(0, end - max(at, reached))
            reached = max(reached, end)
        return total
    return pd.Series([count(row) if len(row) else 0 for row in hits], dtype="int64")


def find_benchmark_passages(documents: DataFrame, benchmark: DataFrame,
                            window: int = WINDOW) -> DataFrame:
    """Mark documents that hold passages of benchmark items.

    Words are runs of letters, digits and non-ASCII characters, lower-cased
    (A-Z).  Every run of ``window`` words of an item is looked for, and an item
    of fewer words as a whole.  Added columns: ``n_words``, ``n_hit`` (words
    inside any occurrence), ``items`` (distinct ids of the items found, as
    strings) and ``contaminated``: at least a twentieth of the words are hit.
    Null texts have no words, items without words are never found, and an item
    without an id counts for ``n_hit`` only.  Input columns of these names are
    replaced.
    """
    spark = documents.sparkSession
    items = benchmark.select(F.col("item_id").cast("string").alias("id"), "text") \
        .filter("text is not null")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    groups = 1 + size // ITEM_BYTES
    kept = [c for c in documents.columns if c not in ("n_words", "n_hit", "items", "contaminated")]
    out = documents.select(*kept, F.lit(0).cast("long").alias("n_words"), F.array().cast(
        "array<struct<at:long,n:int,item:string>>").alias("hits"))
    for number in range(groups):
        rows = items.filter(F.pmod(F.xxhash64("text"), F.lit(groups)) == number).collect()
        group = spark.sparkContext.broadcast(([r.id for r in rows], [r.text for r in rows]))
        found = out.mapInArrow(_scan(group, window), out.schema)
        if number + 1 < groups:  # one group after the other, so that tasks hold only one
            found = tables.stored(found, "benchmark-hits")
            group.destroy()
            if number:
                tables.discard(out)
        out = found
    hit = F.when(F.size("hits") > 0, _covered("hits")).otherwise(F.lit(0).cast("long"))
    return out.withColumn("n_hit", hit).select(
        *kept, "n_words", "n_hit",
        F.array_sort(F.array_distinct(F.array_compact(F.col("hits.item")))).alias("items"),
        ((F.col("n_hit") > 0) & (F.col("n_hit") * 20 >= F.col("n_words"))).alias("contaminated"))


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, how much of it comes from which benchmark items."""
    found = find_benchmark_passages(
        tables.read(spark, tables_dir, "documents").select("doc_id", "text"),
        tables.read(spark, tables_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        "contaminated")


def drop_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that aren't contaminated, with their own columns."""
    return find_benchmark_passages(tables.set_aside(documents, "text"), benchmark) \
        .filter("not contaminated").select(tables.put_back(documents.columns, "text"))
