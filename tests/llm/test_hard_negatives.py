"""Hard negatives against comparing every anchor with every vector."""

import numpy as np
import pytest

from cartwise.llm import hard_negatives
from cartwise.llm.hard_negatives import Block, mine_hard_negatives, with_whole_components

SCHEMA = "vec_id long, label int, vector array<long>"


def plain(rows, anchors, k=5, percent=80):
    out = []
    for own, label, anchor in (r for r in rows if r[0] in anchors):
        scored = sorted((-sum(int(a) * int(b) for a, b in zip(anchor, v)), i, other)
                        for i, other, v in rows if i != own)
        for ps, positive, _ in [s for s in scored if s[2] == label][:k]:
            near = [s for s in scored if s[2] != label and -80 * ps <= -100 * s[0] <= -100 * ps][:k]
            out += [(own, positive, rank, i, -ps, -score) for rank, (score, i, _) in enumerate(near, 1)]
    return sorted(out)


@pytest.mark.parametrize("scale", [1, 3_000_001])
def test_equals_all_comparisons(spark, monkeypatch, scale):
    monkeypatch.setattr(hard_negatives, "BLOCK", 60)
    monkeypatch.setattr(hard_negatives, "ANCHORS", 10)
    monkeypatch.setattr(hard_negatives, "SAMPLE", 50)
    draw = np.random.default_rng(3)
    centres = draw.normal(size=(6, 8))
    rows = [(i, int(draw.integers(0, 4)), [int(x) * scale for x in
             (centres[i % 6] + draw.normal(size=8) * 0.3) * 20 * (1 + i % 5)]) for i in range(400)]
    rows += [(1000 + i, i % 3, rows[5][2]) for i in range(30)] + [(2000, 1, [0] * 8)]
    anchors = set(range(0, 400, 11)) | {1000, 2000}
    table = spark.createDataFrame(rows + [rows[3], (3000, None, [1] * 8), (3001, 1, None), (None, 1, [1] * 8)],
                                  SCHEMA)
    got = mine_hard_negatives(table, spark.createDataFrame([(i,) for i in anchors], "vec_id long"))
    want = plain(rows, anchors)
    assert len(want) > 200
    assert sorted(map(tuple, got.collect())) == want


def test_focus_coordinates_leave_out_no_answer():
    draw = np.random.default_rng(4)
    vectors = (draw.normal(size=(500, 6)) * [90, 60, 9, 9, 9, 9]).astype(np.int64)
    block, saved = Block.of(np.arange(500), np.zeros(500), vectors), 0
    for anchor in vectors[:50]:
        scores = vectors @ anchor
        for least in (int(scores.max()), int(scores.max() * 0.7), 1, -5):
            rows = block.reaching(anchor, least)
            assert set(np.flatnonzero(scores >= least)) <= set(rows)
            saved += 500 - len(rows)
    assert saved > 0.5 * 50 * 2 * 500


def test_empty_tables_and_odd_vectors(spark):
    # Made up for the test: vectors that can't be scored
    rows = [(1, 1, [0.5, -0.3]), (2, 1, None), (3, 1, [float("nan"), 0.1]), (4, 1, [None, 0.1]),
            (5, 2, [float("inf"), 0.1]), (6, None, [1.0, 3e7])]
    whole = with_whole_components(spark.createDataFrame(rows, "vec_id long, label int, embedding array<float>"))
    assert sorted(map(tuple, whole.collect())) == [(1, 1, [128, -77]), (6, None, [256, 256 * 30_000_000])]
    assert mine_hard_negatives(whole, whole).isEmpty()
    assert mine_hard_negatives(whole.limit(0), whole).isEmpty()
