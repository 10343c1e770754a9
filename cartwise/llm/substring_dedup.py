"""Remove long word passages that already occur earlier in the corpus.

The 20-word windows of all texts are the edges of a de Bruijn graph.  Written
out one by one they would be as many as the corpus has words, so they travel
compacted: neighbouring windows that hang on the same anchor (the smallest
8-word hash inside them, as in minimizer-based graph compaction) form one path.
Equal windows always have equal anchors, therefore

* a path whose anchor occurs once holds no repeated window (most paths);
* of equal paths, all but the first in the corpus are removed whole;
* where an anchor continues in different ways (the graph branches), the first
  path of each kind is opened and its windows are compared one by one.

Places in the source texts (document, word) decide what comes first.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartwise.llm import tables
from cartwise.llm.shared import bucket_count, pack, packed_schema, shared_rows
from cartwise.llm.words import find_words, mix, sequences, word_blocks

WINDOW = 20
ANCHOR = 8
_PLACE = np.uint64((1 << 30) - 1)
NO_ID = -(1 << 63)


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` consecutive values."""
    size = 1
    while size * 2 <= width:
        values, size = np.minimum(values[:-size], values[size:]), size * 2
    rest = width - size
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def _windows(first: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Start word and row of every window that lies within one row."""
    counts = np.maximum(np.diff(first) - window + 1, 0)
    row = np.repeat(np.arange(len(counts)), counts)
    return np.arange(len(row)) - (np.cumsum(counts) - counts)[row] + first[:-1][row], row


PATH = {"anchor": "long", "extent": "long", "doc_id": "long", "at": "long", "n": "tinyint"}


def _paths(window: int, anchor: int, buckets: int):
    """Task function: texts to their paths, packed by anchor."""
    width = window - anchor + 1

    def run(batches):
        for batch in batches:
            ids, bases = batch["doc_id"].to_numpy(), batch["base"].to_numpy()
            parts = []
            for begin, end, words in word_blocks(batch["text"]):
                at, row = _windows(words.first, window)
                if not len(at):
                    continue
                grams = sequences(words.hash, anchor)
                ranked = (grams & ~_PLACE) | np.arange(len(grams), dtype=np.uint64)
                chosen = (_smallest(ranked, width)[at] & _PLACE).astype(np.int64)
                start = np.flatnonzero(np.r_[True, chosen[1:] != chosen[:-1]])
                count = np.diff(np.r_[start, len(at)])
                step = np.arange(len(at)) - np.repeat(start, count)
                whole = mix(sequences(words.hash, window)[at] + step.astype(np.uint64))
                row = row[start]
                parts.append((grams[chosen[start]], np.add.reduceat(whole, start),
                              ids[begin:end][row],
                              bases[begin:end][row] + at[start] - words.first[row], count))
            if parts:
                key, extent, doc, at, count = map(np.concatenate, zip(*parts, strict=True))
                yield pack("anchor", {"anchor": key.view(np.int64), "extent": extent.view(np.int64),
                                      "doc_id": doc, "at": at, "n": count.astype(np.int8)}, buckets)
    return run


def _open_paths(window: int):
    """Task function: texts with chosen paths to single windows."""
    def run(batches):
        for batch in batches:
            out = []
            for doc, base, text, paths in zip(batch["doc_id"].to_pylist(), batch["base"].to_pylist(),
                                              batch["text"], batch["paths"], strict=True):
                start = paths.values.field("at").to_numpy() - base
                count = paths.values.field("n").to_numpy().astype(np.int64)
                own = (start >= 0) & (start < 1 << 32)
                start, count = start[own], count[own]
                hashes = sequences(find_words(pa.array([text.as_py()])).hash, window)
                at = (np.repeat(start - np.cumsum(count) + count, count)
                      + np.arange(count.sum()))
                out.append((hashes[at].view(np.int64), np.full(len(at), doc), at + base))
            if out:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(x)) for x in zip(*out, strict=True)],
                    ["window", "doc_id", "at"])
    return run


def _cut(window: int):
    """Task function: cut the words of the given windows out of each text."""
    def run(batches):
        for batch in batches:
            texts, n_words, n_removed = [], [], []
            spans = batch["spans"]
            bases = batch["base"].to_numpy()
            for begin, end, words in word_blocks(batch["text"]):
                n_words.append(np.diff(words.first))
                for row in range(begin, end):
                    text, low = batch["text"][row].as_py(), words.first[row - begin]
                    size, removed = words.first[row - begin + 1] - low, 0
                    if spans[row].is_valid and text:
                        start = spans[row].values.field("at").to_numpy() - bases[row]
                        count = spans[row].values.field("n").to_numpy()
                        own = (start >= 0) & (start < size)
                        change = np.zeros(size + 1, np.int64)
                        np.add.at(change, start[own], 1)
                        np.add.at(change, start[own] + count[own] + window - 1, -1)
                        gone = np.cumsum(change[:-1]) > 0
                        removed = int(gone.sum())
                        if removed:
                            text = _without(words, low, gone)
                    texts.append(text)
                    n_removed.append(removed)
            rest = [batch[c] for c in batch.schema.names if c not in ("text", "spans", "base")]
            names = [c for c in batch.schema.names if c not in ("text", "spans", "base")]
            yield pa.RecordBatch.from_arrays(
                [*rest, pa.array(texts, pa.string()),
                 pa.array(np.concatenate(n_words) if n_words else [], pa.int64()),
                 pa.array(n_removed, pa.int64())], [*names, "text", "n_words", "n_removed"])
    return run


def _without(words, low: int, gone: np.ndarray) -> str:
    """The kept words with the white space that follows each of them."""
    edge = np.flatnonzero(np.diff(np.r_[True, gone, True].astype(np.int8)))
    out = []
    for begin, end in zip(edge[::2].tolist(), edge[1::2].tolist(), strict=True):
        stop = (words.start[low + end] if end < len(gone) else words.end[low + end - 1])
        out.append(words.data[words.start[low + begin]:stop].tobytes())
    return b"".join(out).decode("utf-8", "replace")


def remove_repeated_passages(documents: DataFrame, window: int = WINDOW,
                             anchor: int = ANCHOR) -> DataFrame:
    """Cut out every word that a window of ``window`` words covers if the same
    word sequence starts earlier: in a smaller ``doc_id``, or before it in the
    same document.  Windows are judged on the input, not on what is left.

    Returns all rows with their columns, the shortened ``text``, and ``n_words``
    and ``n_removed``.  A null text stays null with 0 words, texts of fewer
    words than a window stay as they are.  Repeated rows (same id and text) get
    the same result; rows that share an id but not the text count as successive
    parts of one document, in an order that depends on their texts.  A null id
    counts as the smallest.  Input columns named like the added ones are
    replaced.
    """
    names = [c for c in documents.columns if c not in ("n_words", "n_removed")]
    documents = tables.set_aside(documents.select(*(f"`{c}`" for c in names)), "doc_id", "text")
    # Words are numbered through all texts that share an id: the upper half of
    # a word's place comes from the text, the lower half counts its words.
    keyed = documents.select(
        F.coalesce("doc_id", F.lit(NO_ID)).cast("long").alias("doc_id"), "text",
        F.shiftleft(F.xxhash64("text").bitwiseAND(F.lit(0x3FFFFFFF)), 32).alias("base"))
    paths = keyed.filter("text is not null").mapInArrow(
        _paths(window, anchor, bucket_count(documents.sparkSession)), packed_schema(PATH))
    shared = tables.stored(shared_rows(paths, "anchor", PATH), "shared-paths")

    first = shared.groupBy("anchor", "extent").agg(F.min(F.struct("doc_id", "at", "n")).alias("p"))
    branching = shared.groupBy("anchor").agg(
        (F.min("extent") != F.max("extent")).alias("branches")).filter("branches")
    first = tables.stored(first.join(branching, "anchor", "left")
                          .select("p.*", F.col("branches").isNotNull().alias("branches")),
                          "first-paths")

    opened = (first.filter("branches").groupBy("doc_id")
              .agg(F.collect_set(F.struct("at", "n")).alias("paths")))
    windows = keyed.join(opened, "doc_id").mapInArrow(
        _open_paths(window), "window long, doc_id long, at long").distinct()
    windows = tables.stored(windows, "windows")
    earliest = windows.groupBy("window").agg(F.min(F.struct("doc_id", "at")).alias("w"),
                                             F.count("*").alias("n")).filter("n > 1")
    later = (windows.join(earliest, "window")
             .filter(F.struct("doc_id", "at") != F.col("w"))
             .select("doc_id", "at", F.lit(1).cast("tinyint").alias("n")))

    # Of the shared paths all but the first of each kind go.
    repeated = (shared.select("doc_id", "at", "n").distinct()
                .join(first.select("doc_id", "at"), ["doc_id", "at"], "left_anti"))
    spans = (repeated.unionByName(later).groupBy("doc_id")
             .agg(F.collect_list(F.struct("at", "n")).alias("spans")))
    rows = (documents.withColumn("base", F.coalesce(
                F.shiftleft(F.xxhash64("text").bitwiseAND(F.lit(0x3FFFFFFF)), 32), F.lit(0)))
            .join(spans.withColumnRenamed("doc_id", "span_id"),
                  F.coalesce("doc_id", F.lit(NO_ID)) == F.col("span_id"), "left").drop("span_id"))
    schema = T.StructType([f for f in documents.schema if f.name != "text"]).add("text", "string") \
        .add("n_words", "long").add("n_removed", "long")
    return rows.mapInArrow(_cut(window), schema).select(
        *tables.put_back(names, "doc_id", "text"), "n_words", "n_removed")


def keep_new_passages(documents: DataFrame) -> DataFrame:
    """The documents with their own columns, without passages that occur earlier."""
    out = remove_repeated_passages(tables.set_aside(documents, "doc_id", "text"))
    return out.select(tables.put_back(documents.columns, "doc_id", "text"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, how many words repeat earlier passages and a digest of the
    words that stay."""
    documents = tables.read(spark, tables_dir, "documents").select("doc_id", "text")
    out = remove_repeated_passages(documents)
    words = F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " ")
    return out.select("doc_id", "n_words", "n_removed",
                      F.sha2(F.trim(words).cast("binary"), 256).alias("kept_sha256"))
