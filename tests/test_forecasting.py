"""Forecasts use the past alone and even out chance."""

import datetime as dt

import numpy as np

from cartwise.operators.forecasting import forecast_demand

LINES = "customer_id long, item string, billing_date timestamp_ntz, qty decimal(18,3)"


def sales(spark, seed=3):
    """Two customers, each with a steady demand for twenty items that varies by chance."""
    draw = np.random.default_rng(seed).poisson(6, (2, 20, 36))
    rows = [(c, f"item {i}", dt.datetime(2017 + m // 12, m % 12 + 1, 3), int(draw[c, i, m]))
            for c in range(2) for i in range(20) for m in range(36)]
    return spark.createDataFrame(rows, "customer_id long, item string, billing_date timestamp_ntz, qty int").selectExpr(
        "customer_id", "item", "billing_date", "cast(qty as decimal(18,3)) as qty"), draw


def test_steady_demand_is_forecast_better_than_by_last_year(spark):
    lines, draw = sales(spark)
    clusters = spark.createDataFrame([(1, 4)], "smart_card long, cluster int")
    starts = {"2019-10-01": True, "2020-01-01": False}
    got = forecast_demand(lines, clusters, starts).collect()
    assert len({(r.segment, r.item, r.year, r.month) for r in got}) == len(got) == 2 * 20 * 6
    assert {(r.year, r.month, r.is_test, r.actual is None) for r in got} == {
        (2019, 10, True, False), (2019, 11, True, False), (2019, 12, True, False),
        (2020, 1, False, True), (2020, 2, False, True), (2020, 3, False, True)}
    tests = [r for r in got if r.is_test]
    customer = {-1: 0, 4: 1}
    assert all(float(r.actual) == draw[customer[r.segment], int(r.item[5:]), 23 + r.month] for r in tests)
    repeated = sum((draw[c, i, 21 + m] - draw[c, i, 33 + m]) ** 2 for c in range(2) for i in range(20) for m in range(3))
    assert sum((r.forecast - float(r.actual)) ** 2 for r in tests) < repeated

    # Later lines change no forecast made before them
    more = lines.unionByName(spark.createDataFrame([(1, "item 1", dt.datetime(2019, 11, 5), None),
                                                    (1, "new", dt.datetime(2019, 12, 5), None)], LINES))
    later = {(r.segment, r.item, r.month): r.forecast for r in forecast_demand(more, clusters, starts).collect()
             if r.is_test}
    assert later == {(r.segment, r.item, r.month): r.forecast for r in tests}


def test_returns_nulls_and_no_lines(spark):
    rows = [(1, "a", dt.datetime(2019, 9, 1), None), (1, "b", dt.datetime(2017, 1, 1), None),
            (None, None, dt.datetime(2019, 9, 1), None), (None, "c", None, None)]
    lines = spark.createDataFrame(rows, LINES)
    clusters = spark.createDataFrame([], "smart_card long, cluster int")
    got = forecast_demand(lines, clusters, {"2019-10-01": True}).collect()
    assert sorted((r.item, r.month, r.forecast, float(r.actual)) for r in got) == [
        (i, m, 0.0, 0.0) for i in "ab" for m in (10, 11, 12)]
    assert forecast_demand(lines.limit(0), clusters, {"2019-10-01": True}).isEmpty()
