"""Quality scores learned from pairs of documents (Bradley-Terry model).

In a pair, the document labelled good should beat the one labelled bad: the
chance of it is a logistic function of the difference of their scores, and a
score is a weighted sum of text features.  The weights come from logistic loss
on feature differences, in which every labelled document takes part.  The cut between keeping and dropping is the quantile of
the training scores that matches the share of bad documents.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwise.llm import tables
from cartwise.llm.labelled import fold
from cartwise.llm.words import word_blocks

FOLDS, HELD_OUT = 4, 2
KEEP = 0.7
GROUP = 10_000      # documents that are compared in one group
ACCURACY = 10_000   # quantiles are off by at most this part of all documents

_b = np.arange(256)
_UPPER = (_b >= 0x41) & (_b <= 0x5A)
_LETTER = _UPPER | ((_b >= 0x61) & (_b <= 0x7A)) | (_b >= 0x80)
_DIGIT = (_b >= 0x30) & (_b <= 0x39)
_USUAL = np.isin(_b, list(b" \n\r\t.,;:'-"))
_SYMBOL = ~(_LETTER | _DIGIT | _USUAL)
N_FEATURES = 22


def features(texts: pa.Array) -> np.ndarray:
    """A row of language-neutral features for each text; zeros if it is empty."""
    out = [np.zeros((0, N_FEATURES))]
    for begin, end, words in word_blocks(texts):
        data, rows = words.data, end - begin
        n_words = np.diff(words.first)
        n_bytes = np.maximum(np.diff(words.offset), 1)
        count = lambda flags, at: np.diff(np.r_[0, np.cumsum(flags, dtype=np.int64)][at])
        per_byte = [count(kind[data], words.offset) / n_bytes
                    for kind in (_UPPER, _SYMBOL, _DIGIT, _b == 0x0A, _USUAL & (_b > 0x20))]
        inside = np.r_[0, np.cumsum(_LETTER[data], dtype=np.int64)]
        letters = inside[words.end] - inside[words.start]
        capitals = np.r_[0, np.cumsum(_UPPER[data], dtype=np.int64)]
        capitals = capitals[words.end] - capitals[words.start]
        odd_end = _SYMBOL[data[words.end - 1]] if len(words.end) else np.zeros(0, bool)
        same = np.r_[False, words.hash[1:] == words.hash[:-1]][:len(words.hash)]
        size = words.end - words.start
        per_word = [count(flags, words.first) / np.maximum(n_words, 1)
                    for flags in (letters == 0, odd_end, (capitals > 1) & (capitals * 2 > letters),
                                  same)]
        length = count(size, words.first) / np.maximum(n_words, 1)
        distinct = np.array([len(np.unique(words.hash[a:b])) for a, b in
                             zip(words.first[:-1], words.first[1:], strict=True)]).reshape(rows)
        repeated = 1 - np.log1p(distinct) / np.log1p(np.maximum(n_words, 1))
        shares = np.stack([*per_byte, *per_word, np.where(n_words > 0, repeated, 0)], axis=1)
        out.append(np.column_stack([shares, np.sqrt(np.maximum(shares, 0)), np.log1p(n_words),
                                    length / 10]))
    return np.concatenate(out)


@dataclass
class QualityModel:
    centre: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    cut: float
    slope: float

    def scaled(self, rows: np.ndarray) -> np.ndarray:
        return np.clip((rows - self.centre) / self.spread, -8, 8)

    def score(self, rows: np.ndarray) -> np.ndarray:
        """0 to 1; ``KEEP`` is reached exactly at the cut."""
        raw = self.scaled(rows) @ self.weights
        at = np.clip(self.slope * (raw - self.cut) + np.log(KEEP / (1 - KEEP)), -50, 50)
        return 1 / (1 + np.exp(-at))


def _describe(batches):
    for batch in batches:
        rows = features(batch["text"])
        yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(list(rows), pa.list_(pa.float64()))],
                                         ["doc_id", "x"])


def _labelled_features(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id``, features ``x`` and ``label`` of all labelled documents outside the
    held-out fold.  A document with several labels counts as 1 if any of them is."""
    own = documents.filter(fold("doc_id", FOLDS) != HELD_OUT).select("doc_id", "text")
    marked = (labels.filter(F.col("doc_id").isNotNull() & F.col("quality").isNotNull())
              .groupBy("doc_id").agg(F.max("quality").cast("int").alias("label")))
    described = own.mapInArrow(_describe, own.select("doc_id", F.array().cast("array<double>").alias("x")).schema)
    return described.join(marked, "doc_id")


def _pairs(described: DataFrame, good: int, bad: int, scale) -> DataFrame:
    """Scaled feature differences of good and bad documents.

    Documents meet in groups of bounded size.  In a group, each document of the larger
    kind is compared with one of the other, and those of the smaller kind take turns, so
    that every document takes part.  A rare kind is copied to enough groups for that.
    """
    groups = max(good, bad) // GROUP + 1
    copies = -(-100 * groups // min(good, bad)) if groups > 1 else 1
    placed = (described.withColumn("copy", F.explode(F.sequence(
                  F.lit(1), F.when(F.col("label") == 1, copies if good < bad else 1)
                  .otherwise(copies if bad <= good else 1))))
              .withColumn("place", F.xxhash64("doc_id", "copy"))
              .select("label", "x", "place", F.pmod("place", F.lit(groups)).alias("group")))

    def compare(group: pa.Table) -> pa.Table:
        group = group.sort_by("place")
        rows = scale(_matrix(group["x"]))
        is_good = group["label"].to_numpy() == 1
        better, worse = rows[is_good], rows[~is_good]
        turn = np.arange(max(len(better), len(worse)) if len(better) and len(worse) else 0)
        apart = better[turn % max(len(better), 1)] - worse[turn % max(len(worse), 1)]
        first = turn % 2  # whether the better document is named first
        return pa.table({"first": pa.array(first.astype(float)), "apart": pa.array(
            list(apart * (2 * first - 1)[:, None]), pa.list_(pa.float64()))})

    return placed.groupBy("group").applyInArrow(compare, "first double, apart array<double>")


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy().reshape(-1, N_FEATURES)


def learn_quality(documents: DataFrame, labels: DataFrame) -> QualityModel:
    """Fit on all labelled documents outside the held-out fold.  With labels of one kind
    only there is nothing to compare: every document then scores above the cut."""
    described = tables.stored(_labelled_features(documents, labels), "quality-features")
    good, bad = described.agg(F.count_if(F.col("label") == 1), F.count_if(F.col("label") != 1)).first()
    if not good or not bad:
        tables.discard(described)
        return QualityModel(np.zeros(N_FEATURES), np.ones(N_FEATURES), np.zeros(N_FEATURES), -1.0, 1.0)
    usual = described.agg(Summarizer.metrics("mean", "std").summary(array_to_vector("x")).alias("x")).first()["x"]
    model = QualityModel(usual["mean"].toArray(), usual["std"].toArray() + 1e-6,
                         np.zeros(N_FEATURES), 0.0, 1.0)
    pairs = _pairs(described, good, bad, model.scaled).select("first", array_to_vector("apart").alias("apart"))
    model.weights = LogisticRegression(
        featuresCol="apart", labelCol="first", fitIntercept=False, standardization=False,
        regParam=1e-3).fit(pairs).coefficients.toArray()

    def sums(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch["label"], pa.array(model.scaled(_matrix(batch["x"])) @ model.weights)], ["label", "raw"])

    # Half-way between the scores on both sides of the quantile
    share = bad / (good + bad)
    levels = described.select("label", "x").mapInArrow(sums, "label int, raw double").agg(
        F.percentile_approx("raw", [share * 0.98, min(1.0, share * 1.02)], ACCURACY).alias("cut"),
        F.percentile_approx(F.when(F.col("label") == 1, F.col("raw")), 0.5, ACCURACY).alias("good")).first()
    tables.discard(described)
    model.cut = float(np.mean(levels["cut"]))
    model.slope = 4 / (levels["good"] - model.cut + 1e-6)
    return model


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """All rows and columns with ``score``, 0 to 1.  Null and empty texts have the
    features of a text without words."""
    documents = documents.drop("score")

    def run(batches):
        for batch in batches:
            yield batch.append_column("score", pa.array(model.score(features(batch["text"]))))

    return documents.mapInArrow(run, documents.withColumn("score", F.lit(0.0)).schema)


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quality score and verdict for every document, one fold held out."""
    documents = tables.read(spark, tables_dir, "documents").select("doc_id", "text")
    model = learn_quality(documents, tables.read(spark, tables_dir, "labels"))
    held_out = F.coalesce(fold("doc_id", FOLDS) == HELD_OUT, F.lit(False))
    return score_quality(documents, model).select(
        "doc_id", held_out.alias("held_out"), "score",
        (F.col("score") >= KEEP).cast("int").alias("predicted"))


def keep_good(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents whose quality score reaches the cut."""
    scored = score_quality(tables.set_aside(documents, "text"), learn_quality(documents, labels))
    return scored.filter(F.col("score") >= KEEP).select(tables.put_back(documents.columns, "text"))
