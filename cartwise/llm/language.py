"""Name the language of texts: known words first, then character n-grams.

A known word votes by its log frequency in each language.  An unseen word is
judged by its character n-grams: the longest ones of which any is known decide.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cartwise.llm import tables
from cartwise.llm.labelled import fold
from cartwise.llm.words import ALPHANUMERIC, mix, sequences, word_blocks

FOLDS, HELD_OUT = 3, 1
TRAINING_DOCUMENTS = 1_000   # of each language
PRIOR = 1_000                # words that every language is given in the proportions of all languages
GRAMS = (5, 4, 3, 2, 1)
UNKNOWN = "und"


def _grams(pieces: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray]:
    """(word, hash) of all character n-grams; a word has a space on both sides."""
    joined = b" ".join([b"", *pieces, b""]).decode("utf-8", "replace")
    letters = np.frombuffer(joined.encode("utf-32-le"), np.uint32).astype(np.uint64)
    grams = sequences(mix(letters), length)
    space = np.cumsum(letters == 32)
    first, last = space[:len(grams)] - 1, space[length - 1:length - 1 + len(grams)] - 1
    ends_in_space = letters[length - 1:length - 1 + len(grams)] == 32
    inside = (last - ends_in_space == first) & (first < len(pieces))
    if length == 1:
        inside = letters[:len(grams)] != 32
    return first[inside], grams[inside]


@dataclass
class LanguageModel:
    names: list[str]
    # by n-gram length, 0 for whole words: sorted hashes and a row of votes each
    known: dict[int, tuple[np.ndarray, np.ndarray]]

    def _votes(self, length: int, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        keys, votes = self.known[length]
        if not len(keys):
            return np.zeros(len(hashes), bool), np.zeros((len(hashes), len(self.names)), np.float32)
        at = np.minimum(np.searchsorted(keys, hashes), len(keys) - 1)
        return keys[at] == hashes, votes[at]

    def predict(self, texts: pa.Array) -> tuple[list[str], np.ndarray]:
        if not self.names:
            return [UNKNOWN] * len(texts), np.zeros(len(texts))
        names, scores = [], []
        for begin, end, words in word_blocks(texts, ALPHANUMERIC, lower=True):
            distinct, where, which = np.unique(words.hash, return_index=True, return_inverse=True)
            found, votes = self._votes(0, distinct)
            votes = np.where(found[:, None], votes, 0)
            for length in GRAMS:
                open_words = np.flatnonzero(~found)
                if not len(open_words):
                    break
                pieces = [words.data[a:b].tobytes() for a, b in
                          zip(words.start[where[open_words]].tolist(),
                              words.end[where[open_words]].tolist(), strict=True)]
                owner, grams = _grams(pieces, length)
                hit, vote = self._votes(length, grams)
                n = np.bincount(owner[hit], minlength=len(pieces))
                total = np.stack([np.bincount(owner[hit], vote[hit, i], len(pieces))
                                  for i in range(len(self.names))], axis=1)
                votes[open_words[n > 0]] = (total[n > 0] / n[n > 0, None])
                found[open_words[n > 0]] = True
            running = np.zeros((len(which) + 1, len(self.names)))
            np.cumsum(votes[which], axis=0, out=running[1:])
            total = running[words.first[1:]] - running[words.first[:-1]]
            ascii_letters = np.r_[0, np.cumsum((words.data | 32) - np.uint8(97) < 26)]
            plain = np.diff(ascii_letters[words.offset]) > 0
            for row in range(end - begin):
                text = None if plain[row] else texts[begin + row].as_py()
                if not (plain[row] or any(c.isalpha() for c in text or "")):
                    names.append(UNKNOWN)
                    scores.append(0.0)
                else:
                    share = np.exp(total[row] - total[row].max())
                    names.append(self.names[int(np.argmax(share))])
                    scores.append(float(share.max() / share.sum()))
        return names, np.array(scores, float)


def learn_languages(documents: DataFrame) -> LanguageModel:
    """Word and n-gram frequencies of the languages in a sample of the documents outside the
    held-out fold, at most ``TRAINING_DOCUMENTS`` of each language, so that a rare language
    is learned like any other.  Rows without text or ``lang`` teach nothing."""
    known = documents.filter("text is not null and lang is not null")
    rows = known.filter(fold("doc_id", FOLDS) != HELD_OUT).select(
        "doc_id", "lang", F.xxhash64("doc_id").alias("place"))
    # The first places of a language are ranked.  Those that can't be among them, by its
    # number of documents, are left out before, so that few rows of it meet in a task.
    share = F.col("place") / F.lit(2.0 ** 64) + 0.5
    near = rows.join(F.broadcast(rows.groupBy("lang").count()), "lang") \
        .filter(share * F.col("count") <= 4 * TRAINING_DOCUMENTS)
    order = Window.partitionBy("lang").orderBy("place", "doc_id")
    chosen = near.withColumn("rank", F.row_number().over(order)) \
        .filter(F.col("rank") <= TRAINING_DOCUMENTS).select("doc_id")
    sample = tables.stored(known.select("doc_id", "text", "lang").join(
        F.broadcast(chosen.distinct()), "doc_id"), "language-sample")
    sizes = {r["lang"]: r["count"] for r in sample.groupBy("lang").count().collect()}
    names = sorted(sizes)
    if not names:
        return LanguageModel([], {})

    def count(batches):
        for batch in batches:
            lang = np.array([names.index(x) for x in batch["lang"].to_pylist()], np.int64)
            for begin, _, words in word_blocks(batch["text"], ALPHANUMERIC, lower=True):
                owner = lang[begin:][np.searchsorted(words.first, np.arange(len(words.hash)), "right") - 1]
                for i in np.unique(owner).tolist():
                    mine = np.flatnonzero(owner == i)
                    hashes, where, n = np.unique(words.hash[mine], return_index=True, return_counts=True)
                    where = mine[where]
                    pieces = [words.data[a:b].tobytes() for a, b in
                              zip(words.start[where].tolist(), words.end[where].tolist(), strict=True)]
                    for length in (0, *GRAMS):
                        if length:
                            word, grams = _grams(pieces, length)
                            keys, inverse = np.unique(grams, return_inverse=True)
                            total = np.bincount(inverse, n[word], len(keys)).astype(np.int64)
                        else:
                            keys, total = hashes, n
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(np.full(len(keys), length, np.int32)), pa.array(keys.view(np.int64)),
                             pa.array(np.full(len(keys), i, np.int32)), pa.array(total)],
                            ["length", "key", "lang", "n"])

    # Chance finds are left out: up to two in a full sample, fewer in a smaller one
    telling = reduce(lambda a, b: a | b, [F.col(f"n{i}") * TRAINING_DOCUMENTS > 2 * sizes[name]
                                          for i, name in enumerate(names)])
    counts = sample.select("text", "lang").mapInArrow(count, "length int, key long, lang int, n long") \
        .groupBy("length", "key").agg(*(F.sum(F.when(F.col("lang") == i, F.col("n")).otherwise(0))
                                        .alias(f"n{i}") for i in range(len(names)))) \
        .filter(telling).toPandas()
    known_keys = {}
    for length in (0, *GRAMS):
        rows = counts[counts["length"] == length]
        keys = rows["key"].to_numpy().view(np.uint64)
        order = np.argsort(keys)
        n = rows[[f"n{i}" for i in range(len(names))]].to_numpy(float)[order]
        usual = PRIOR * n.sum(axis=1, keepdims=True) / max(n.sum(), 1)
        votes = np.log((n + usual) / (n.sum(axis=0) + PRIOR)) if len(n) else n
        if len(n):
            votes = votes - votes.max(axis=1, keepdims=True)
        known_keys[length] = (keys[order], votes.astype(np.float32))
    return LanguageModel(names, known_keys)


def name_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """All rows and columns with ``lang_pred`` and ``score``.  Texts that are null or
    have no letters get ``und`` and 0."""
    documents = documents.drop("lang_pred", "score")

    def run(batches):
        for batch in batches:
            names, scores = model.predict(batch["text"])
            yield batch.append_column("lang_pred", pa.array(names, pa.string())) \
                .append_column("score", pa.array(scores, pa.float64()))

    return documents.mapInArrow(run, documents.withColumn("lang_pred", F.lit("").cast("string"))
                                .withColumn("score", F.lit(0.0)).schema)


def predicted_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, one fold held out of training."""
    documents = tables.read(spark, tables_dir, "documents")
    model = learn_languages(documents)
    held_out = F.coalesce(fold("doc_id", FOLDS) == HELD_OUT, F.lit(False))
    return name_languages(documents.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score")
