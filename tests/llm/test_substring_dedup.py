"""Removal of repeated passages against a direct search through all windows."""

import hashlib
import random
import re

from pyspark.sql import functions as F

from cartwise.llm.substring_dedup import remove_repeated_passages

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def brute_force(rows, window):
    """(doc_id, words, removed, kept words) by looking up every window."""
    seen, out = set(), []
    for doc_id, text in sorted(rows, key=lambda r: r[0]):
        words = WORDS.findall(text or "")
        gone = [False] * len(words)
        for i in range(len(words) - window + 1):
            key = tuple(words[i:i + window])
            if key in seen:
                gone[i:i + window] = [True] * window
            seen.add(key)
        kept = [w for w, g in zip(words, gone, strict=True) if not g]
        out.append((doc_id, len(words), sum(gone), " ".join(kept)))
    return out


def sample_rows():
    """Invented texts: copies, near copies, loops, shared passages, odd rows."""
    rng = random.Random(5)
    word = lambda: rng.choice(["a", "b", "É", "the", "x.", "of"]) * rng.randint(1, 3)
    passage = [word() for _ in range(40)]
    base = [word() for _ in range(150)]
    rows = [(0, None), (1, ""), (2, " \n "), (3, "one two"), (4, "loop " * 70),
            (5, "loop " * 30), (6, " ".join(base)), (7, "\t".join(base)), (8, "p q r " * 40)]
    for i in range(9, 60):
        words = [word() for _ in range(rng.randint(0, 90))]
        if i % 3 == 0:
            words[len(words) // 2:len(words) // 2] = passage[rng.randint(0, 9):]
        if i % 4 == 0:
            words = list(base)
            words[rng.randrange(150)] = "edit"
        rows.append((i, " ".join(words)))
    return rows


def test_equals_direct_search(spark):
    rows = sample_rows()
    shuffled = random.Random(1).sample(rows, len(rows))
    df = spark.createDataFrame([(i, t, "x") for i, t in shuffled],
                               "doc_id long, text string, n_words string")
    for window, anchor in ((20, 8), (5, 2)):
        got = {r.doc_id: r for r in remove_repeated_passages(df, window, anchor).collect()}
        for doc_id, n_words, removed, kept in brute_force(rows, window):
            row = got[doc_id]
            assert (row.n_words, row.n_removed) == (n_words, removed), doc_id
            assert " ".join(WORDS.findall(row.text or "")) == kept
            if not removed:
                assert row.text == dict(rows)[doc_id]


def test_odd_rows(spark):
    text = " ".join(f"w{i}" for i in range(30))
    df = spark.createDataFrame([(None, text), (1, text), (1, text), (2, "q " + text)],
                               "doc_id long, text string")
    got = remove_repeated_passages(df).orderBy("doc_id").collect()
    assert [(r.doc_id, r.n_removed) for r in got] == [(None, 0), (1, 30), (1, 30), (2, 30)]
    assert got[3].text == "q "
    assert remove_repeated_passages(df.filter("false")).count() == 0


def test_digest_of_kept_words(spark, tmp_path):
    from cartwise.llm.substring_dedup import repeated_passages
    rows = sample_rows()
    spark.createDataFrame(rows, "doc_id long, text string").withColumn("lang", F.lit("en")) \
        .write.parquet(str(tmp_path / "documents.parquet"))
    got = {r.doc_id: r.kept_sha256 for r in repeated_passages(spark, str(tmp_path)).collect()}
    assert got == {i: hashlib.sha256(kept.encode()).hexdigest()
                   for i, _, _, kept in brute_force(rows, 20)}
