"""Top-k search against the scores of all pairs."""

import numpy as np
import pytest

from cartwise.llm.nearest import top_inner_products


@pytest.mark.parametrize("size", [3, 40, 1500])
def test_equals_all_pairs(spark, size, monkeypatch):
    monkeypatch.setattr("cartwise.llm.nearest.NODE", 200)
    rng = np.random.default_rng(size)
    vectors = rng.integers(-3, 4, (size, 6)) * rng.integers(1, 5, (size, 1))
    vectors[size // 2:size // 2 + size // 3] = vectors[0]  # many ties
    vectors[1] *= 10_000_000
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    df = spark.createDataFrame([*rows, rows[0], (None, [1] * 6), (size + 1, None)],
                               "vec_id long, vector array<long>")
    got = top_inner_products(df, df.filter("vec_id % 7 = 0")).orderBy("query_id", "rank").collect()
    want = []
    for q in range(0, size, 7):
        score = vectors @ vectors[q]
        order = [i for i in np.lexsort((np.arange(size), -score)) if i != q][:5]
        want += [(q, n, i, score[i]) for n, i in enumerate(order, 1)]
    assert [tuple(r) for r in got] == want
    assert top_inner_products(df.filter("false"), df).count() == 0
