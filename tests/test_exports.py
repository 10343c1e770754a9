"""Loading sales lines: which copies are one line, and what a rerun writes."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from cartwise.plans import inputs
from cartwise.session import fresh_work_path
from cartwise.sources import exports
from cartwise.sources.schemas import BILL_LINES


def bill_lines(spark, rows):
    """Rows of (export_file, row_no, bill_number, line_seq, month loaded)."""
    known = {"calendar_month": "01.2018", "billing_date": dt.datetime(2018, 1, 5), "billing_time": "10:00:00",
             "smart_card": 1, "class_name": "DAIRY", "brick": "FOOD", "sales_qty": Decimal("1.000"),
             "gross_sales": Decimal("2.00")}
    return spark.createDataFrame([tuple(
        {**known, "export_file": file, "row_no": row, "bill_number": bill, "line_seq": seq,
         "loaded_at": dt.datetime(2018, loaded, 1)}.get(c) for c in BILL_LINES.names)
        for file, row, bill, seq, loaded in rows], BILL_LINES)


def test_lines_without_a_full_bill_key_are_all_kept(spark):
    raw = bill_lines(spark, [
        ("a", 0, 10, 1, 2), ("a", 0, 10, 1, 2),          # pasted twice
        ("b", 7, 10, 1, 3),                              # delivered again
        ("a", 1, 10, None, 2), ("a", 2, 10, None, 2),    # positions unknown: two lines
        ("a", 2, 10, None, 2),                           # pasted twice
        ("a", 3, None, 1, 2), ("b", 3, None, 1, 3),      # bills unknown: two lines
        ("b", 4, None, None, 3)])
    got = exports.clean_sales_lines(raw).select("export_file", "row_no").collect()
    assert sorted(map(tuple, got)) == [("a", 0), ("a", 1), ("a", 2), ("a", 3), ("b", 3), ("b", 4)]


def test_cleaning_carries_each_line_once(spark):
    # Every aggregate brings its own copy of the load order to the shuffle.
    lines = exports.clean_sales_lines(bill_lines(spark, [("a", 0, 10, 1, 2)]))
    plan = lines._jdf.queryExecution().analyzed().toString()
    assert plan.count("min(") + plan.count("min_by(") == 1


def test_lines_are_shuffled_before_copies_collapse(spark):
    # An aggregation below the shuffle would sort and spill whole input splits.
    lines = exports.clean_sales_lines(bill_lines(spark, [("a", 0, 10, 1, 2), ("b", 7, 10, 1, 3)]))
    plan = lines._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "Aggregate" not in plan.split("Exchange")[1]
    assert [tuple(r) for r in lines.select("export_file", "row_no").collect()] == [("a", 0)]


def test_stored_lines_follow_their_exports(spark):
    folder = fresh_work_path(spark, "exports-test")
    for rows, expected in [([("a", 0, 1, 1, 2)], 1), ([("b", 0, 2, 1, 3), ("b", 1, 2, 2, 3)], 3)]:
        bill_lines(spark, rows).write.mode("append").parquet(f"{folder}/bill_lines.parquet")
        assert inputs.sales_lines(spark, folder).count() == expected
        assert inputs.sales_lines_path(spark, folder) == inputs.sales_lines_path(spark, folder)


def test_only_changed_months_are_rewritten(spark):
    path = fresh_work_path(spark, "history-test")
    lines = exports.clean_sales_lines(bill_lines(spark, [("a", i, i, 1, 2) for i in range(6)])).withColumn(
        "billing_date", F.when(F.col("row_no") > 0, F.add_months(
            F.lit(dt.date(2018, 1, 1)), (F.col("row_no") % 3).cast("int")).cast("timestamp_ntz")))
    history = exports.merge_sales_history(lines, lines.limit(0))
    assert sorted(exports.upsert_history(history, path), key=str) == ["2018-01", "2018-02", "2018-03", None]
    assert exports.upsert_history(history, path) == []
    corrected = history.withColumn("plant", F.when(F.col("row_no") == 4, "P2"))
    assert exports.upsert_history(corrected, path) == ["2018-02"]
    for table in (corrected, history.filter("row_no > 2")):
        exports.upsert_history(table, path)
        stored = exports.read_history(spark, path)
        assert stored.count() == table.count() and stored.exceptAll(table).isEmpty()
    assert exports.upsert_history(history.limit(0), path) == []
    assert exports.read_history(spark, path).isEmpty()


def test_a_load_that_did_not_end_is_not_read(spark):
    folder = fresh_work_path(spark, "exports-test")
    bill_lines(spark, [("a", 0, 1, 1, 2)]).write.parquet(f"{folder}/bill_lines.parquet")
    # Made up for the test: the files of a load that broke off, without its end marker
    broken = inputs.sales_lines_path(spark, folder) + "/99990101T000000000000-0"
    exports.clean_sales_lines(bill_lines(spark, [("b", 0, 2, 1, 2)])).write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(broken)
    assert [r.export_file for r in inputs.sales_lines(spark, folder).collect()] == ["a"]
