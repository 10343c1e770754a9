"""Exact percentiles over skewed groups agree with NumPy."""

import numpy as np
import pytest

from cartwise.functions.quantiles import exact_percentiles


def test_percentiles_of_hot_and_small_groups(spark):
    rng = np.random.default_rng(3)
    rows = [(1, float(v)) for v in rng.integers(0, 500, 5000)]          # a hot group
    rows += [(g, float(v)) for g in range(2, 40) for v in rng.normal(0, 10, g)]
    rows += [(99, None)]
    df = spark.createDataFrame(rows, "g long, v double")
    probs = [0.25, 0.5, 0.75]
    got = {r["g"]: (r["p0"], r["p1"], r["p2"])
           for r in exact_percentiles(df, ["g"], "v", probs, range_values=30).collect()}
    for g in {r[0] for r in rows}:
        vals = [v for k, v in rows if k == g and v is not None]
        if not vals:
            assert got[g] == (None, None, None)
            continue
        assert got[g] == pytest.approx(tuple(np.quantile(vals, probs)), abs=1e-9)


def test_global_percentiles(spark):
    df = spark.createDataFrame([(float(v),) for v in (1, 2, 4, 9)], "v double")
    row = exact_percentiles(df, [], "v", [0.25, 0.5, 0.75]).first()
    assert (row["p0"], row["p1"], row["p2"]) == pytest.approx((1.75, 3.0, 5.25))


@pytest.mark.parametrize("reuse", ["true", "false"])
def test_many_values_with_and_without_reused_shuffles(spark, reuse):
    spark.conf.set("spark.sql.exchange.reuse", reuse)
    try:
        df = spark.range(200_000).selectExpr("cast(id as double) as v").repartition(7)
        row = exact_percentiles(df, [], "v", [0.25, 0.5], range_values=5000).first()
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
    assert (row["p0"], row["p1"]) == (49_999.75, 99_999.5)
