"""Score texts by a masked language model: how well both sides predict each word.

A small network looks at the three words before and after a masked one and
predicts its class; within the class, a word has its share of the corpus.  The
sum of the log-probabilities of all words is the text's pseudo-likelihood.

All distinct words are counted in a stored table.  The most frequent ones are
classes of their own, the others share classes.  Tasks know the counts of frequent
words by heart; a join looks up the others.  Every task trains on its own documents,
with each of their words masked in one of the rounds; the results are averaged after
each round.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwise.llm import tables
from cartwise.llm.words import SPACED, Words, mix, word_blocks

KNOWN = 1 << 16                 # most frequent words, whose counts every task has
GATHERED = 1 << 21              # words that a task counts at a time
UNSEEN = 0.5                    # added to all counts, for words the corpus doesn't have
FREQUENT, RARE = 64, 64         # classes of one word, and of many
CLASSES = FREQUENT + RARE
REACH = (-3, -2, -1, 1, 2, 3)   # places of the context words
HIDDEN = 32
ROUNDS, BATCH, RATE = 2, 1024, 3.2
CHUNK = 1024


@dataclass
class MaskedModel:
    """``near`` has a vector for each context place and class (the last class
    stands for the edge of the text), ``out`` turns their sum into classes."""

    frequent: np.ndarray    # sorted hashes of the words that are classes
    known: np.ndarray       # sorted hashes of the words whose counts are at hand
    count: np.ndarray       # log count of each of them
    within: np.ndarray      # log count of all words of each class
    near: np.ndarray
    out: np.ndarray
    bias: np.ndarray
    words: DataFrame | None = None  # ``word`` (hash) and ``n`` of the whole corpus

    def __getstate__(self) -> dict:
        return self.__dict__ | {"words": None}  # tasks can't use tables

    def classes(self, hashes: np.ndarray) -> np.ndarray:
        return _classes(self.frequent, hashes)

    def context(self, classes: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Classes around each word; texts don't see each other."""
        row_start = np.repeat(first[:-1], np.diff(first))
        row_end = np.repeat(first[1:], np.diff(first))
        here = np.arange(len(classes))
        around = [np.where((here + d >= row_start) & (here + d < row_end),
                           classes[np.clip(here + d, 0, len(classes) - 1)], CLASSES) for d in REACH]
        return np.stack(around, axis=1)

    def predict(self, context: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Hidden values, and probabilities of all classes."""
        total = self.near[0][context[:, 0]]
        for i in range(1, len(REACH)):
            total = total + self.near[i][context[:, i]]
        hidden = np.tanh(total)
        power = hidden @ self.out + self.bias
        power = np.exp(power - power.max(axis=1, keepdims=True))
        return hidden, power / power.sum(axis=1, keepdims=True)

    def train(self, context: np.ndarray, target: np.ndarray) -> None:
        """One pass of gradient steps over masked words."""
        for at in range(0, len(target), BATCH):
            seen, wanted = context[at:at + BATCH], target[at:at + BATCH]
            hidden, error = self.predict(seen)
            error[np.arange(len(wanted)), wanted] -= 1
            error *= RATE / BATCH
            back = (error @ self.out.T) * (1 - hidden ** 2)
            self.out -= hidden.T @ error
            self.bias -= error.sum(axis=0)
            # One flat index for all places is several times faster than an index of rows
            rows = seen + np.arange(len(REACH)) * (CLASSES + 1)
            at_value = (rows[:, :, None] * HIDDEN + np.arange(HIDDEN)).ravel()
            np.subtract.at(self.near.reshape(-1), at_value, np.repeat(back, len(REACH), axis=0).ravel())

    def flat(self) -> np.ndarray:
        return np.concatenate([self.near.ravel(), self.out.ravel(), self.bias])

    def with_weights(self, flat: np.ndarray) -> MaskedModel:
        a, b = self.near.size, self.near.size + self.out.size
        flat = flat.astype(np.float32)
        return replace(self, near=flat[:a].reshape(self.near.shape).copy(),
                       out=flat[a:b].reshape(self.out.shape).copy(), bias=flat[b:].copy())


def _find(keys: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Place of each hash among sorted keys, and whether it is there."""
    if not len(keys):
        return np.zeros(len(hashes), np.int64), np.zeros(len(hashes), bool)
    at = np.minimum(np.searchsorted(keys, hashes), len(keys) - 1)
    return at, keys[at] == hashes


def _classes(frequent: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    at, found = _find(frequent, hashes)
    return np.where(found, at, FREQUENT + (hashes % np.uint64(RARE)).astype(np.int64))


def _turns(words: Words, rounds: int) -> np.ndarray:
    """The round in which each word is masked; it depends on the word and its place in the text."""
    place = np.arange(len(words.hash)) - np.repeat(words.first[:-1], np.diff(words.first))
    return mix(words.hash + place.astype(np.uint64)) % np.uint64(rounds)


def _count(batches):
    def counted(parts):
        words, n = np.unique(np.concatenate(parts), return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(n)], ["word", "n"])

    parts, size = [], 0
    for batch in batches:
        for _, _, words in word_blocks(batch["text"], SPACED, lower=True):
            parts.append(words.hash)
            size += len(words.hash)
            if size >= GATHERED:
                yield counted(parts)
                parts, size = [], 0
    if size:
        yield counted(parts)


def _count_classes(frequent: np.ndarray):
    """Task function: words and occurrences of each class."""
    def run(batches):
        for batch in batches:
            kind = _classes(frequent, batch["word"].to_numpy().view(np.uint64))
            total = np.bincount(kind, batch["n"].to_numpy() + UNSEEN, CLASSES)
            yield pa.RecordBatch.from_arrays([pa.array(range(CLASSES)), pa.array(total)], ["class", "n"])
    return run


def train_masked_model(documents: DataFrame, rounds: int = ROUNDS) -> MaskedModel:
    """Count words and train on every word of all documents.  The driver gets the counts of the
    most frequent words and of classes, and the averaged weights, whose numbers are
    fixed."""
    texts = documents.filter("text is not null").select("text")
    words = tables.stored(texts.mapInArrow(_count, "word long, n long").groupBy("word")
                          .agg(F.sum("n").alias("n")), "words")
    top = words.orderBy(F.desc("n"), "word").limit(KNOWN).toPandas()
    known = top["word"].to_numpy(np.int64).view(np.uint64)
    frequent, order = np.sort(known[:FREQUENT]), np.argsort(known)
    within = np.zeros(CLASSES)
    for r in words.mapInArrow(_count_classes(frequent), "class long, n double").groupBy("class") \
            .agg(F.sum("n").alias("n")).collect():
        within[r["class"]] = r.n
    within[FREQUENT:] += UNSEEN
    within[len(frequent):FREQUENT] = UNSEEN  # classes without a word
    rng = np.random.default_rng(1)
    model = MaskedModel(
        frequent, known[order], np.log(top["n"].to_numpy(float)[order] + UNSEEN), np.log(within),
        rng.normal(0, 0.1, (len(REACH), CLASSES + 1, HIDDEN)).astype(np.float32),
        rng.normal(0, 0.1, (HIDDEN, CLASSES)).astype(np.float32),
        np.log(within / within.sum()).astype(np.float32), words)
    for turn in range(rounds):
        def learn(batches, start=model, turn=turn):
            own, seen = start.with_weights(start.flat()), 0
            for batch in batches:
                for _, _, words in word_blocks(batch["text"], SPACED, lower=True):
                    classes = own.classes(words.hash)
                    masked = np.flatnonzero(_turns(words, rounds) == turn)
                    if len(masked):
                        own.train(own.context(classes, words.first)[masked], classes[masked])
                        seen += len(masked)
            if seen:
                flat = own.flat().astype(float) * seen
                parts = [flat[i:i + CHUNK] for i in range(0, len(flat), CHUNK)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(range(len(parts)), pa.int32()), pa.array(parts, pa.list_(pa.float64())),
                     pa.array([float(seen)] * len(parts))], ["part", "weights", "seen"])

        rows = texts.mapInArrow(learn, "part int, weights array<double>, seen double")
        mean = rows.select("part", "seen", F.posexplode("weights").alias("at", "w")) \
            .groupBy("part", "at").agg((F.sum("w") / F.sum("seen")).alias("w")) \
            .orderBy("part", "at").toPandas()
        if len(mean):
            model = model.with_weights(mean["w"].to_numpy())
    return model


def score_likelihood(documents: DataFrame, model: MaskedModel, keep_text: bool = True) -> DataFrame:
    """All rows and columns with ``n_words``, ``log_likelihood`` (sum over all words)
    and ``perplexity``.  Texts without words have 0, 0 and null.  The text itself can
    be left out."""
    documents = documents.drop("n_words", "log_likelihood", "perplexity")
    columns = [c for c in documents.columns if keep_text or c != "text"]

    def run(batches):
        for batch in batches:
            n_words, total, looked_up = [np.empty(0, np.int64)], [np.empty(0)], []
            for _, _, words in word_blocks(batch["text"], SPACED, lower=True):
                classes = model.classes(words.hash)
                at, known = _find(model.known, words.hash)
                value = -model.within[classes]
                value[known] += model.count[at[known]]
                context = model.context(classes, words.first) if len(classes) else None
                for at in range(0, len(classes), 4096):
                    _, chance = model.predict(context[at:at + 4096])
                    own = classes[at:at + 4096]
                    value[at:at + 4096] += np.log(chance[np.arange(len(own)), own] + 1e-12)
                n_words.append(np.diff(words.first))
                total.append(np.diff(np.r_[0, np.cumsum(value)][words.first]))
                ends = np.r_[0, np.cumsum(~known)][words.first].astype(np.int32)
                looked_up.append(pa.ListArray.from_arrays(
                    pa.array(ends), pa.array(words.hash[~known].view(np.int64))))
            rare = pa.concat_arrays(looked_up) if looked_up else pa.array([], pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [*(batch[c] for c in columns), pa.array(np.concatenate(n_words)),
                 pa.array(np.concatenate(total)), rare],
                [*columns, "n_words", "log_likelihood", "rare_words"])

    schema = documents.select(*columns, F.lit(0).cast("long").alias("n_words"),
                              F.lit(0.0).alias("log_likelihood"),
                              F.array().cast("array<long>").alias("rare_words")).schema
    scored = tables.stored(documents.mapInArrow(run, schema).withColumn(
        "scored_row", F.monotonically_increasing_id()), "scored")
    rare = (scored.select("scored_row", F.explode("rare_words").alias("word"))
            .join(model.words, "word", "left").groupBy("scored_row")
            .agg(F.sum(F.log(F.coalesce("n", F.lit(0)) + UNSEEN)).alias("rare_count")))
    return (scored.drop("rare_words").join(rare, "scored_row", "left")
            .withColumn("log_likelihood", F.col("log_likelihood") + F.coalesce("rare_count", F.lit(0.0)))
            .select(*columns, "n_words", "log_likelihood", F.when(
                F.col("n_words") > 0, F.exp(-F.col("log_likelihood") / F.col("n_words"))).alias("perplexity")))


def masked_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pseudo-likelihood of every document under a model of the whole corpus."""
    documents = tables.read(spark, tables_dir, "documents").select("doc_id", "text")
    return score_likelihood(documents, train_masked_model(documents), keep_text=False)
