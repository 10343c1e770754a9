"""Product names get one spelling, and recommended items become products of the usual store."""

import datetime as dt

from cartwise.operators import products

LINES = "customer_id long, plant string, brick string, item string, family string, material string, material_code long"


def test_names_take_the_most_frequent_spelling_and_gaps_are_filled(spark):
    rows = [(1, "P", "Food", "Tea", None, "a", 7), (1, "P", "Food", "Tea ", "F", "A ", 7),
            (1, "P", "food", "TEA", "F", "A", 7), (1, "P", None, "TEA", "G", None, 7),
            (2, "P", " 　", None, None, "B  b", 8), (2, "P", None, "tea", None, None, None),
            (2, "P", None, "Été", None, "B b", 9), (2, "P", None, None, None, "b B", 9)]
    lines = spark.createDataFrame([(*r, n) for n, r in enumerate(rows)], LINES + ", row_no int")
    got = products.conform_names(lines)
    names = ["brick", "item", "family", "material"]
    # "TEA" and "Tea" occur twice each; the smaller by code point wins. Spaces inside a name count.
    assert [tuple(r) for r in got.orderBy("row_no").select(*names).collect()] == [
        ("Food", "TEA", "F", "A"), ("Food", "TEA", "F", "A"), ("Food", "TEA", "F", "A"), ("Food", "TEA", "G", "A"),
        (None, None, None, "B  b"), (None, "TEA", None, None), (None, "Été", None, "B b"),
        (None, "Été", None, "B b")]
    assert got.columns == lines.columns
    again = products.conform_names(got)
    assert sorted(map(str, again.collect())) == sorted(map(str, got.collect()))
    assert products.conform_names(lines.limit(0)).isEmpty()


def test_lines_are_not_shuffled_to_meet_few_changed_names(spark):
    rows = [(1, "P", "Food", "Tea", "F", "A", 7), (1, "P", "Food", "Tea", "F", "A", 7), (1, "P", "food", "Tea", "F", "A", 7)]
    got = products.conform_names(spark.createDataFrame(rows, LINES))
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan
    assert [r["brick"] for r in got.collect()] == ["Food"] * 3


def test_products_come_from_the_usual_store_if_it_sells_the_item(spark):
    lines = spark.createDataFrame(
        [(1, "P2", None, "tea", None, "Green", 5), (1, "P2", None, "tea", None, "Green", 5),
         (1, "P1", None, "rice", None, "Long", 3), (2, "P1", None, "tea", None, "Black", 4),
         (2, "P1", None, "tea", None, "Black", 4), (2, "P1", None, "tea", None, "Black", 4),
         (3, None, None, "salt", None, None, None)], LINES)
    day = dt.datetime(2019, 1, 1)
    bills = spark.createDataFrame(
        [(5, day, 10.0), (5, day + dt.timedelta(1), 8.0), (5, day + dt.timedelta(1), 9.0),
         (5, day + dt.timedelta(2), None), (3, None, 4.0)],
        "material_code long, billing_date timestamp_ntz, mrp double")
    wanted = spark.createDataFrame([(1, 1, "tea"), (1, 2, "rice"), (2, 1, "rice"), (3, 1, "tea"), (3, 2, "salt")],
                                   "customer_id long, rank int, item string")
    got = products.choose_products(wanted, lines, products.latest_prices(bills))
    assert sorted(map(tuple, got.collect())) == [
        (1, 1, "tea", "P2", 5, "Green", True, 9.0), (1, 2, "rice", "P2", 3, "Long", False, None),
        (2, 1, "rice", "P1", 3, "Long", True, None), (3, 1, "tea", None, 4, "Black", False, None),
        (3, 2, "salt", None, None, None, False, None)]
