"""Rating models, ratings and top-N on hand-sized inputs."""

import numpy as np
import pytest
from cartwise.operators import predictors as pr
from cartwise.operators import ratings as rt
from cartwise.operators import similarity as sim

# One segment: customer 1 rates a=5, b=3, c=2; 2 rates a=3, b=4; 3 rates b=2, c=5.
RATINGS = [(0, 1, "a", 5.0), (0, 1, "b", 3.0), (0, 1, "c", 2.0), (0, 2, "a", 3.0),
           (0, 2, "b", 4.0), (0, 3, "b", 2.0), (0, 3, "c", 5.0)]


@pytest.fixture(scope="module")
def train(spark):
    return spark.createDataFrame(RATINGS, "segment int, customer_id long, item string, rating double")


@pytest.fixture(scope="module")
def pair(spark):
    return spark.createDataFrame([(0, 3, "a")], "segment int, customer_id long, item string")


@pytest.mark.parametrize("model,expected", [
    (pr.baseline_predictor, 3.537988), (pr.knn_basic, 3.909091), (pr.knn_means, 3.984848),
    (pr.knn_zscore, 3.592936), (pr.knn_baseline, 3.925363), (pr.slope_one, 5.25)])
def test_estimates_for_customer_3_item_a(train, pair, model, expected):
    row = model(train, pair).collect()[0]
    assert row["estimate"] == pytest.approx(expected, abs=1e-6)
    assert row["was_impossible"] is False


def test_item_similarity_score(train, pair):
    row = pr.item_similarity_scores(train, pair).collect()[0]
    assert row["score"] == pytest.approx(3.557558, abs=1e-6)


def test_msd_similarity(train):
    got = {(r["customer_a"], r["customer_b"]): r["similarity"]
           for r in sim.customer_msd_similarity(train).collect()}
    assert got[(1, 3)] == pytest.approx(1 / 6)
    assert got[(2, 3)] == pytest.approx(1 / 5)


def test_msd_similarity_blocks_agree(train):
    one = sorted(tuple(r) for r in sim.customer_msd_similarity(train).collect())
    many = sorted(tuple(r) for r in sim.customer_msd_similarity(train, block_size=1).collect())
    assert one == many


def test_neighbour_means_give_one_row_per_pair_in_any_blocks(spark):
    # Made-up ratings; whole numbers give many equal similarities.
    rng = np.random.default_rng(5)
    ratings = np.where(rng.random((60, 12)) < 0.6, rng.integers(1, 4, (60, 12)), 0)
    train = spark.createDataFrame([(0, c, f"i{i:02d}", float(ratings[c, i])) for c, i in np.argwhere(ratings).tolist()],
                                  "segment int, customer_id long, item string, rating double")
    pairs = spark.createDataFrame([(0, c, f"i{i:02d}") for c, i in np.argwhere(ratings == 0).tolist()],
                                  "segment int, customer_id long, item string")
    levels = spark.createDataFrame([(0, c, 0.5, 2.0) for c in range(60)],
                                   "segment int, customer_id long, shift double, scale double")
    expected = {}
    for u, i in np.argwhere(ratings == 0).tolist():
        near = []
        for v in np.flatnonzero(ratings[:, i]).tolist():
            both = (ratings[u] > 0) & (ratings[v] > 0)
            if both.any():
                near.append((-1 / (1 + np.mean((ratings[u] - ratings[v])[both] ** 2)), v))
        sims, raters = zip(*sorted(near)[:5], strict=True)
        expected[u, f"i{i:02d}"] = np.average([(ratings[v, i] - 0.5) / 2 for v in raters], weights=np.negative(sims))
    for block_size in (7, 1000):
        rows = sim.neighbour_means(train, pairs, levels, k=5, block_size=block_size).collect()
        assert len(rows) == len(expected)
        assert {(r["customer_id"], r["item"]): r["neighbours"] for r in rows} == pytest.approx(expected)


def test_nearest_raters_do_not_depend_on_slices():
    rng = np.random.default_rng(6)
    s = rng.integers(0, 8, 3000) / 8
    rated, value, want = rng.random((6, 3000)) < 0.3, rng.random((6, 3000)), np.array([1, 4, 5])
    found = []
    for size in (3000, 700):
        sims, values = np.zeros((2, 3, 40))
        for at in range(0, 3000, size):
            part = slice(at, at + size)
            sim._add_nearest(sims, values, s[part], rated[:, part], value[:, part], want)
        found.append((sims, values))
    assert np.array_equal(found[0], found[1])
    best = [j for j in np.argsort(-s, kind="stable") if rated[4, j]][:40]
    assert np.array_equal(found[0][1][1], value[4, best])


def test_nearest_customers_come_in_groups():
    s = np.random.default_rng(7).integers(0, 50, 5000) / 50
    near = np.flatnonzero(s > 0.1)
    groups = list(sim._nearest_first(s, near))
    assert len(groups[0]) < 400  # a search that ends here has sorted no others
    assert np.array_equal(np.concatenate(groups), near[np.argsort(-s[near], kind="stable")])


def test_unknown_item_falls_back_to_mean(spark, train):
    p = spark.createDataFrame([(0, 3, "zz")], "segment int, customer_id long, item string")
    for model in (pr.knn_basic, pr.slope_one):
        row = model(train, p).collect()[0]
        assert row["estimate"] == pytest.approx(24 / 7)
        assert row["was_impossible"] is True


COUNTS = [(1, f) for f in (1, 2, 4, 9, 20)] + [(2, f) for f in (1, 2, 4, 9)]


@pytest.fixture(scope="module")
def counts(spark):
    rows = [(c, f"i{n}", 0, f) for n, (c, f) in enumerate(COUNTS)]
    return spark.createDataFrame(rows, "customer_id long, item string, segment int, freq long")


def test_quartiles_and_ratings(counts):
    q = {r["customer_id"]: (r["lo"], r["q25"], r["q50"], r["q75"], r["hi"])
         for r in rt.frequency_quartiles(counts).collect()}
    assert q[1] == (1, 2, 4, 9, 20) and q[2] == (1, 1, 3, 5, 9)
    got = {}
    for r in rt.quartile_ratings(counts).collect():
        got.setdefault(r["customer_id"], []).append((r["freq"], r["rating"]))
    assert [x for _, x in sorted(got[1])] == [1, 2, 3, 4, 5]
    assert [x for _, x in sorted(got[2])] == [1, 3, 4, 5]


def test_literal_ratings(counts):
    rows = rt.literal_ratings(rt.customer_mean_frequency(counts)).collect()
    got = {}
    for r in rows:
        got.setdefault(r["customer_id"], []).append((r["freq"], r["rating"]))
    assert [x for _, x in sorted(got[1])] == [7, 7, 7, 6, 6]
    assert [x for _, x in sorted(got[2])] == [7, 7, 1, 6]


@pytest.mark.parametrize("scores,strict,expected", [
    (list(range(12)), False, 10), (list(range(12)), True, 9), ([1.0] * 12, False, 10),
    ([1.0] * 12, True, 0), ([1.0, 2.0, 3.0], False, 3)])
def test_top_n(spark, scores, strict, expected):
    rows = [(1, f"item{n:02d}", float(s)) for n, s in enumerate(scores)]
    df = spark.createDataFrame(rows, "customer_id long, item string, score double")
    out = pr.top_n(df, 10, strict_cutoff=strict).collect()
    assert len(out) == expected
    if scores == [1.0] * 12 and not strict:
        assert sorted(r["item"] for r in out) == [f"item{n:02d}" for n in range(10)]


def test_split_is_repeatable_and_near_quarter(spark):
    rows = [(c, f"i{i}", 0, 1, 3) for c in range(200) for i in range(20)]
    df = spark.createDataFrame(rows, "customer_id long, item string, segment int, freq long, rating int")
    a = {(r["customer_id"], r["item"]) for r in rt.train_test_split(df).filter("is_test").collect()}
    b = {(r["customer_id"], r["item"]) for r in
         rt.train_test_split(df.repartition(7)).filter("is_test").collect()}
    assert a == b
    assert abs(len(a) / 4000 - 0.25) < 0.03
    folds = np.bincount([r["fold"] for r in rt.fold_assignment(df).collect()])
    assert len(folds) == 3 and folds.min() > 1100


@pytest.fixture(scope="module")
def planted(spark):
    """Made-up ratings by two tastes: customers like the items of their own taste.  A fifth
    of the pairs is held out."""
    rng = np.random.default_rng(8)
    rows = [(s, 100 * s + c, f"i{i:02d}", 4.5 if (c + s) % 2 == i % 2 else 1.5, bool(rng.random() < 0.2))
            for s in range(2) for c in range(40) for i in range(20)]
    df = spark.createDataFrame(rows, "segment int, customer_id long, item string, rating double, held boolean")
    return df.filter("not held").drop("held").cache(), df.filter("held").drop("held").cache()


def test_baseline_biases_of_repeated_and_incomplete_ratings(spark):
    """Made-up ratings, some given twice or without a customer or item."""
    rows = [(1 + u % 2, u, f"i{(u * 3 + j) % 7}", float((u + j * j) % 5 + 1)) for u in range(12) for j in range(4)]
    rows += rows[:5]
    train = spark.createDataFrame(rows + [(1, None, "i1", 5.0), (1, 3, None, 2.0)],
                                  "segment int, customer_id long, item string, rating double")
    model = pr.fit_baseline(train, epochs=3)
    mu = {r.segment: r.mu for r in model.mu.collect()}
    b_u, b_i = {}, {}
    for _ in range(3):
        for bias, other, own, theirs, reg in ((b_i, b_u, 2, 1, 10.0), (b_u, b_i, 1, 2, 15.0)):
            left = {}
            for row in rows:
                left.setdefault((row[0], row[own]), []).append(
                    row[3] - mu[row[0]] - other.get((row[0], row[theirs]), 0.0))
            bias.update({k: sum(v) / (reg + len(v)) for k, v in left.items()})
    got_u = {(r.segment, r.customer_id): r.b_u for r in model.b_u.collect()}
    got_i = {(r.segment, r.item): r.b_i for r in model.b_i.collect()}
    for got, want in ((got_u, b_u), (got_i, b_i)):
        assert got.keys() == want.keys() and all(abs(got[k] - want[k]) < 1e-9 for k in want)
