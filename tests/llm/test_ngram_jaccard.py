"""Similar documents against a comparison of all pairs."""

import random
import re

import numpy as np
import pytest

from cartwise.llm.ngram_jaccard import _signatures, keep_one_of_each, link_similar

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def shingles(text):
    words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in WORDS.findall(text or "")]
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_force(rows):
    sets = {i: shingles(t) for i, t in rows}
    label = {i: i for i in sets}

    def root(i):
        while label[i] != i:
            i = label[i]
        return i
    for i in sets:
        for j in sets:
            if i < j and sets[i] and sets[j]:
                both = len(sets[i] & sets[j])
                if 100 * both >= 80 * len(sets[i] | sets[j]):
                    a, b = sorted((root(i), root(j)))
                    label[b] = a
    return {i: (len(sets[i]), root(i)) for i in sets}


def sample_rows():
    """Invented texts: chains of edited copies of all sizes, and odd rows."""
    rng = random.Random(3)
    word = lambda: "".join(rng.choice("abcdeÉ") for _ in range(4))
    rows = [None, "", " \t", "Two Words", "two words", "one", "a a a a a a a a a a a"]
    for size in (3, 5, 6, 8, 9, 12, 17, 25, 31, 40, 63, 70, 130, 260, 700):
        for _ in range(2):
            text = [word() for _ in range(size)]
            for _ in range(7):
                rows.append(" ".join(text))
                text = list(text)
                for _ in range(rng.randint(0, 1 + size // 45)):
                    text[rng.randrange(len(text))] = word()
                if rng.random() < 0.5:
                    text.append(word())
                if rng.random() < 0.2:
                    text.insert(0, word())
    order = rng.sample(range(len(rows)), len(rows))
    return list(zip(order, rows, strict=True))


def test_equals_comparison_of_all_pairs(spark):
    rows = sample_rows()
    df = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, size int")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in link_similar(df).collect()}
    assert got == brute_force(rows)


@pytest.mark.parametrize("size", [1, 3, 4, 5, 7, 8, 15, 16, 30, 33, 64, 100, 500, 3000])
def test_similar_sets_share_a_signature(size):
    rng = np.random.default_rng(size)
    for _ in range(300 if size < 500 else 20):
        one = rng.integers(0, 2 ** 63, size, dtype=np.uint64)
        lost = rng.integers(0, size // 5 + 1)
        # the largest change that keeps the intersection at 80 % of the union
        new = max(0, (100 * (size - lost) // 80) - size)
        two = np.r_[one[lost:], rng.integers(0, 2 ** 63, new, dtype=np.uint64)]
        signed = [dict(zip(*map(np.ndarray.tolist, _signatures(np.unique(x), 80)), strict=True))
                  for x in (one, two)]
        both = signed[0].keys() & signed[1].keys()
        # In one of the bands they share more than either may leave out
        assert any(sum(s % 2 == odd for s in both) > max(signed[0][s], signed[1][s])
                   for odd in (0, 1) for s in both if s % 2 == odd)


def test_repeated_and_null_ids(spark):
    """Invented texts: near duplicates whose ids are null, or occur with other texts."""
    one, two, three = (" ".join(f"{c}{i}" for i in range(50)) for c in "abc")
    rows = [(1, one), (5, one + " more"), (5, None), (5, " "), (5, two), (3, two + " more"),
            (None, three), (None, three + " more"), (None, "alone")]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted((r.doc_id or 0, r.n_shingles, r.component_id or 0) for r in link_similar(df).collect())
    assert got == [(0, 1, 0), (0, 46, 0), (0, 47, 0), (1, 46, 1), (3, 47, 3), (5, 0, 5), (5, 0, 5),
                   (5, 46, 3), (5, 47, 1)]
    kept = [r.text for r in keep_one_of_each(df).collect()]
    assert len(kept) == 6 and {one, None, " ", two + " more", "alone"} < set(kept)


def test_keeps_one_document_of_each_group(spark):
    text = " ".join(f"w{i}" for i in range(50))
    df = spark.createDataFrame([(4, text, "a"), (2, text + " more", "b"), (7, None, "c"), (9, "", "d"),
                                (2, text + " more", "b"), (None, "other", "e")],
                               "doc_id long, text string, component_id string")
    kept = keep_one_of_each(df)
    assert kept.columns == df.columns
    assert sorted(r.component_id for r in kept.collect()) == ["b", "c", "d", "e"]
    assert keep_one_of_each(df.filter("false")).count() == 0
