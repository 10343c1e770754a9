"""Benchmark passages against a plain search through all windows."""

import random
import re
import tracemalloc

from cartwise.llm.decontamination import compile_patterns, drop_contaminated, find_benchmark_passages

WORDS = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(text):
    return WORDS.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(text, items, window=13):
    words, hit, found = words_of(text), set(), set()
    for item, other in items:
        own = words_of(other)
        size = min(window, len(own))
        for i in range(len(own) - size + 1 if own else 0):
            for at in range(len(words) - size + 1):
                if words[at:at + size] == own[i:i + size]:
                    hit |= set(range(at, at + size))
                    found.add(str(item))
    return len(words), len(hit), sorted(found), bool(hit) and 20 * len(hit) >= len(words)


def test_equals_plain_search(spark):
    """Invented texts over a small vocabulary, so that partial matches abound."""
    rng = random.Random(2)
    text = lambda n: "".join(rng.choice(["ab", "C", "é", "x1", "ab"]) + rng.choice([" ", ", ", "-"])
                             for _ in range(n))
    items = [(i, text(rng.randint(13, 30))) for i in range(12)]
    items += [(12, "One two three"), (13, "solo"), (14, None), (15, "?!"), (2, items[3][1])]
    docs = [(0, None), (1, ""), (2, "one TWO, three"), (3, "a solo act " + text(80)), (4, "..")]
    for i in range(5, 60):
        body = text(rng.randint(0, 120))
        if i % 2:
            body += rng.choice(items[:12])[1][rng.randint(0, 9):] + text(rng.randint(0, 400))
        docs.append((i, body))
    df = spark.createDataFrame([(i, t, "x") for i, t in docs], "doc_id long, text string, items string")
    bench = spark.createDataFrame(items, "item_id long, text string")
    got = {r.doc_id: (r.n_words, r.n_hit, r["items"], r.contaminated)
           for r in find_benchmark_passages(df, bench).collect()}
    assert got == {i: brute_force(t, items) for i, t in docs}
    kept = drop_contaminated(df, bench)
    assert kept.columns == df.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, t in docs if not brute_force(t, items)[3]}
    assert find_benchmark_passages(df, bench.filter("false")).filter("n_hit > 0").count() == 0


def test_groups_of_items_find_the_same(spark, monkeypatch):
    items = [(i, " ".join(f"w{i}x{j}" for j in range(20))) for i in range(30)]
    df = spark.createDataFrame([(1, items[3][1] + " and " + items[20][1])], "doc_id long, text string")
    bench = spark.createDataFrame(items, "item_id long, text string")
    monkeypatch.setattr("cartwise.llm.decontamination.ITEM_BYTES", 1000)
    row = find_benchmark_passages(df, bench).first()
    assert (row["items"], row.n_hit) == (["20", "3"], 40)


def test_memory_grows_with_the_words_of_the_items():
    texts = [" ".join(f"w{i * j % 9973}" for j in range(1000)) for i in range(400)]
    tracemalloc.start()
    compile_patterns(texts, 13)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 250 * 400_000  # bytes for each word; a copy of every window would take more
