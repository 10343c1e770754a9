"""Find toxic passages as maximum-scoring segments of word log-odds.

A word's weight is its log-odds between toxic and other documents.  Most words
are ordinary, so the odds count by how likely the word isn't: a word seen in a few
toxic documents and no other one counts, chance finds hardly do.  Every word costs
a little.  Beginnings of words have weights as well, for inflected and compound
forms, and the best weight counts.  A linear-time scan (Ruzzo and Tompa) lists every maximal segment.
Extreme-value statistics tell how surprising the segments of a text are for its
length, and a logistic curve turns that into a score.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import lgamma, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwise.llm import tables
from cartwise.llm.labelled import fold, training_rows
from cartwise.llm.words import ALPHANUMERIC, word_blocks

FOLDS, HELD_OUT = 3, 1
TOXIC = 0.7
TELLING = 0.001     # share of words expected to be more frequent in toxic documents
STEP_COST = 0.05    # cost of every word
STEMS = (6, 8)      # bytes
NOTHING = -20.0     # evidence of a text without any such word


@dataclass
class ToxicityModel:
    words: np.ndarray      # sorted hashes
    weight: np.ndarray
    decay: float           # lambda of the extreme-value distribution
    centre: float = 0.0
    slope: float = 1.0

    def segments(self, places: np.ndarray, weights: np.ndarray) -> list[tuple[int, int, float]]:
        """(first word, last word, total) of all maximal segments; ``places`` are
        the words with a positive weight."""
        found: list[tuple[int, int, float, float]] = []
        total, reached = 0.0, 0
        for place, weight in zip(places.tolist(), weights.tolist(), strict=True):
            before = total - STEP_COST * (place - reached)
            total, reached = before + weight, place + 1
            new = (place, place, before, total)
            while True:
                j = len(found) - 1
                while j >= 0 and found[j][2] >= new[2]:
                    j -= 1
                if j < 0 or found[j][3] >= new[3]:
                    found.append(new)
                    break
                new = (found[j][0], new[1], found[j][2], new[3])
                del found[j:]
        return [(a, b, high - low) for a, b, low, high in found]

    def evidence(self, segments: list[tuple[int, int, float]], n_words: int) -> float:
        """Log of how much the best segments together exceed chance."""
        best, total = NOTHING, 0.0
        for r, score in enumerate(sorted((s for *_, s in segments), reverse=True), 1):
            total += self.decay * score - log(max(n_words, 1))
            best = max(best, total + lgamma(r + 1))
        return best

    def describe(self, texts: pa.Array) -> tuple[np.ndarray, list[list[dict]]]:
        """Evidence and toxic segments of each text."""
        evidence, passages = np.full(len(texts), NOTHING), [[] for _ in range(len(texts))]
        for begin, _, words in word_blocks(texts, ALPHANUMERIC, lower=True):
            if not len(self.words):
                continue
            weight = np.zeros(len(words.hash))
            for token in (words.hash, *map(words.stems, STEMS)):
                at = np.minimum(np.searchsorted(self.words, token), len(self.words) - 1)
                weight = np.maximum(weight, np.where(self.words[at] == token, self.weight[at], 0))
            hits = np.flatnonzero(weight)
            row = np.searchsorted(words.first, hits, "right") - 1
            for r in np.unique(row).tolist():
                own = hits[row == r] if len(row) < 64 else hits[slice(*np.searchsorted(row, [r, r + 1]))]
                low, high = words.first[r], words.first[r + 1]
                found = self.segments(own - low, weight[own])
                evidence[begin + r] = self.evidence(found, int(high - low))
                passages[begin + r] = [{"first": a, "last": b, "weight": s} for a, b, s in found]
        return evidence, passages

    def score(self, evidence: np.ndarray) -> np.ndarray:
        at = self.slope * (evidence - self.centre) + log(TOXIC / (1 - TOXIC))
        return 1 / (1 + np.exp(-np.clip(at, -50, 50)))


def _distinct_words(batches):
    for batch in batches:
        label, out = batch["label"].to_numpy(), []
        for begin, end, words in word_blocks(batch["text"], ALPHANUMERIC, lower=True):
            tokens = np.stack([words.hash, *map(words.stems, STEMS)], axis=1)
            tokens[:, 1:][tokens[:, 1:] == tokens[:, :1]] = 0  # the word is no longer than that
            for row in range(begin, end):
                own, n = np.unique(tokens[words.first[row - begin]:words.first[row - begin + 1]],
                                   return_counts=True)
                out.append((own.view(np.int64), np.full(len(own), label[row]), n))
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in
                                              zip(*out, strict=True)], ["word", "label", "n"])


def word_weights(in_toxic: np.ndarray, in_other: np.ndarray, toxic: int, other: int) -> np.ndarray:
    """Log of the odds ratio to expect of words found in so many of the ``toxic`` and
    the ``other`` documents: 1 for an ordinary word, else that of the word's counts."""
    share = toxic / (toxic + other)
    factorial = np.r_[0, np.cumsum(np.log(np.arange(1, toxic + other + 2)))]
    # Likelihood of the counts if any share of toxic documents may be the word's own
    telling = factorial[in_toxic] + factorial[in_other] - factorial[in_toxic + in_other + 1]
    ordinary = in_toxic * log(share) + in_other * log(1 - share)
    odds = np.exp(np.clip(telling - ordinary, -50, 50)) * TELLING / (1 - TELLING)
    ratio = (in_toxic + 1) / (in_other + 1) * other / toxic
    return np.log((1 + odds * ratio) / (1 + odds))


def learn_toxicity(documents: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Word weights and calibration from a bounded sample of labelled documents.
    Without toxic or without other documents, nothing counts as toxic."""
    sample = tables.stored(training_rows(documents, labels, "toxic", FOLDS, HELD_OUT)
                           .select("text", "label"), "toxicity-sample")
    count = {r.label: r["count"] for r in sample.groupBy("label").count().collect()}
    toxic, other = count.get(1, 0), count.get(0, 0)
    if not toxic or not other:
        return ToxicityModel(np.empty(0, np.uint64), np.empty(0), 1.0)
    words = sample.mapInArrow(_distinct_words, "word long, label int, n long").groupBy("word").agg(
        F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("other"),
        F.sum(F.when(F.col("label") == 0, F.col("n")).otherwise(0)).alias("n"))

    def weigh(batches):
        for batch in batches:
            weight = word_weights(batch["toxic"].to_numpy(), batch["other"].to_numpy(), toxic, other)
            gain = pa.array(weight - STEP_COST)
            yield pa.RecordBatch.from_arrays([batch["word"], batch["n"], gain], ["word", "n", "weight"])

    # A word that doesn't make up for its cost is like one never seen
    kept = words.mapInArrow(weigh, "word long, n long, weight double").filter("weight > 0").toPandas()
    order = np.argsort(kept["word"].to_numpy().view(np.uint64))
    hashes, weights = kept["word"].to_numpy().view(np.uint64)[order], kept["weight"].to_numpy()[order]
    # The rate at which chance scores thin out: E[exp(decay * score)] = 1
    rate = (kept["n"].to_numpy()[order] + 0.5) / (other * 300.0)
    low, high = 0.0, 20.0
    for _ in range(60):
        decay = (low + high) / 2
        mean = (rate * np.exp(decay * weights)).sum() + (1 - rate.sum()) * np.exp(-decay * STEP_COST)
        low, high = (low, decay) if mean > 1 else (decay, high)
    model = ToxicityModel(hashes, weights, max(low, 0.1))

    def evidence(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch["label"], pa.array(model.describe(batch["text"])[0])], ["label", "x"])

    seen = sample.mapInArrow(evidence, "label int, x double").toPandas().sort_values("x")
    # The cut with the fewest errors on both sides, half-way to the next value
    x, y = seen["x"].to_numpy(), seen["label"].to_numpy()
    errors = np.cumsum(y) + ((1 - y).sum() - np.cumsum(1 - y))
    errors = np.where(np.r_[x[1:] > x[:-1], True], errors, len(x) + 1)
    best = int(np.argmin(errors))
    model.centre = float((x[best] + x[min(best + 1, len(x) - 1)]) / 2) + 1e-9
    return model


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """All rows and columns, with ``score`` (0 to 1) and ``passages``: first and last
    word and weight of every toxic segment.  Null and empty texts have none."""
    documents = documents.drop("score", "passages")
    passage = pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64()), ("weight", pa.float64())]))

    def run(batches):
        for batch in batches:
            evidence, passages = model.describe(batch["text"])
            yield batch.append_column("score", pa.array(model.score(evidence))) \
                .append_column("passages", pa.array(passages, passage))

    schema = documents.withColumn("score", F.lit(0.0)).withColumn("passages", F.array().cast(
        "array<struct<first:long,last:long,weight:double>>")).schema
    return documents.mapInArrow(run, schema)


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A toxicity score and verdict for every document, one fold held out."""
    documents = tables.read(spark, tables_dir, "documents").select("doc_id", "text")
    model = learn_toxicity(documents, tables.read(spark, tables_dir, "labels"))
    held_out = F.coalesce(fold("doc_id", FOLDS) == HELD_OUT, F.lit(False))
    return score_toxicity(documents, model).select(
        "doc_id", held_out.alias("held_out"), "score",
        (F.col("score") >= TOXIC).cast("int").alias("predicted"), F.size("passages").alias("n_passages"))
