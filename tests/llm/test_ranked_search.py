"""Ranked lexical search against a plain evaluation of its formula."""

import math
import re

from cartwise.llm.ranked_search import rank_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {code: code + 32 for code in range(65, 91)}


def plain_ranking(documents, queries, best):
    bags = [(doc, TERM.findall((text or "").translate(LOWER))) for doc, text in documents]
    filled = [(doc, bag) for doc, bag in bags if bag]
    total, terms = len(filled), sum(len(bag) for _, bag in filled)
    out = []
    for item in {item for item, _ in queries}:
        wanted = {t for i, text in queries if i == item for t in TERM.findall((text or "").translate(LOWER))}
        scored = []
        for doc, bag in filled:
            norm, score = 50 + 50 * len(bag) * total // terms, 0
            for term in wanted & set(bag):
                held = sum(term in other for _, other in filled)
                weight = math.floor(1000 * math.log((2 * total + 2) / (2 * held + 1)))
                score += weight * (10 ** 9 * bag.count(term) // (1000 * bag.count(term) + 20 * norm))
            if score > 0:
                scored.append((-score, doc is None, doc or 0, doc))
        out += [(item, rank, doc, -score) for rank, (score, _, _, doc) in enumerate(sorted(scored)[:best], 1)]
    return sorted(out, key=str)


def test_equals_the_formula(spark):
    # Made up for the test: copies, near copies, odd characters, no terms, nulls, one long text
    words = ["Oak", "ash", "ELM", "fir-tree", "élan", "ÉLAN", "x9", "birch", "-", " yew"]
    documents = [(i, " ".join(words[(i * j + j) % (3 + i % 8)] for j in range(1 + i % 13))) for i in range(150)]
    documents += [(i, "oak ash oak") for i in range(300, 240, -1)]
    documents += [(500, None), (501, ""), (502, " .,! "), (None, "oak ash oak"), (7, "oak"), (7, "oak"),
                  (503, "elm birch " * 90_000)]
    queries = [(1, "Oak, ash!"), (2, "élan x9 x9 missing"), (3, None), (4, "..."), (5, "yew"), (5, "birch"),
               (None, "fir tree elm")]
    got = rank_documents(spark.createDataFrame(documents, "doc_id long, text string").repartition(5),
                         spark.createDataFrame(queries, "item_id long, text string"), best=20)
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, got.collect()), key=str) == plain_ranking(documents, queries, 20)


def test_without_documents_or_queries(spark):
    documents = spark.createDataFrame([(1, "oak")], "doc_id long, text string")
    queries = spark.createDataFrame([("a", "oak")], "item_id string, text string")
    assert [tuple(r)[:3] for r in rank_documents(documents, queries).collect()] == [("a", 1, 1)]
    assert rank_documents(documents.limit(0), queries).isEmpty()
    assert rank_documents(documents, queries.limit(0)).isEmpty()
