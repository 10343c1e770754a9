"""Cleaning, features, hand-off files and segmentation on small inputs."""

import datetime as dt
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from cartwise.operators import features as feat
from cartwise.operators import interactions as inter
from cartwise.sources import exports
from cartwise.sources.schemas import SALES_LINES


def sales_tiny(spark):
    d = dt.datetime
    rows = [
        (0, "01.2018", d(2018, 1, 5), 100, 1, "FOOD", "DAIRY", 2, 40),
        (1, "01.2018", d(2018, 1, 5), 100, 1, "FOOD", "BAKERY", 1, 20),
        (2, "01.2018", d(2018, 1, 20), 101, 1, "HOME", "LAUNDRY", 1, 150),
        (3, "03.2018", d(2018, 3, 2), 102, 1, "FOOD", "DAIRY", 5, 90),
        (4, "01.2018", d(2018, 1, 7), 103, 2, "FOOD", "DAIRY", 1, 20),
        (5, None, d(2018, 1, 9), None, 2, "FOOD", "BAKERY", 3, 60),
        (6, "01.2018", d(2018, 1, 9), 104, None, "HOME", "LAUNDRY", 1, 150),
    ]
    full = [("f", r[0], r[1], r[2], None, r[3], 1, r[4], "P1", r[5], r[6], None, None,
             Decimal(r[7]).quantize(Decimal("0.001")), Decimal(r[8]).quantize(Decimal("0.01")),
             d(2018, 4, 1)) for r in rows]
    return spark.createDataFrame(full, SALES_LINES)


def test_customer_features_of_tiny_sales(spark):
    got = {r["customer_id"]: r for r in feat.customer_features(sales_tiny(spark)).collect()}
    assert set(got) == {1, 2}
    one, two = got[1], got[2]
    assert dict(one["gross_by_brick"]) == {"FOOD": 75.0, "HOME": 150.0}
    assert dict(one["qty_by_brick"]) == {"FOOD": 4.0, "HOME": 1.0}
    assert one["freq"] == 2 and one["gross_mean"] == 75 and one["gross_median"] == 65
    assert dict(two["gross_by_brick"]) == {"FOOD": 80.0, "HOME": 0.0}
    assert two["freq"] == 2 and two["gross_mean"] == 40 and two["gross_median"] == 40


def test_item_frequency_counts_lines_with_a_bill(spark):
    got = {(r["customer_id"], r["item"]): r["freq"]
           for r in inter.card_item_frequency(sales_tiny(spark)).collect()}
    assert got[(1, "DAIRY")] == 2 and got[(2, "BAKERY")] == 0 and got[(1, "LAUNDRY")] == 1


def test_legacy_card_numbers(spark):
    from cartwise.functions.columns import parse_card_text
    values = ["210017258738", " 210017258738 ", "2.10017258738E+11", "2.5E+0", "", None, "12a"]
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r[0] for r in df.select(parse_card_text(F.col("s"))).collect()]
    assert got == [210017258738, 210017258738, 210017258738, None, None, None, None]


def test_clean_lines_keep_earliest_copy(spark):
    d = dt.datetime
    base = dict(calendar_month="01.2018", billing_date=d(2018, 1, 3), billing_time="10:00:00",
                bill_number=7, line_seq=1, smart_card=5, plant="P", plant_region="R", brick="B",
                class_code=1, class_name="C", family_code=1, family_name="F", material_code=1,
                material_name="M", product_segment="S", mrp=Decimal("1.00"),
                sales_qty=Decimal("1.000"), gross_sales=Decimal("1.00"))
    rows = [dict(base, row_no=0, export_file="b", loaded_at=d(2018, 3, 1)),
            dict(base, row_no=3, export_file="a", loaded_at=d(2018, 2, 1)),
            dict(base, row_no=3, export_file="a", loaded_at=d(2018, 2, 1)),
            dict(base, row_no=1, export_file="a", loaded_at=d(2018, 2, 1), billing_time="24:05:00"),
            dict(base, row_no=2, export_file="a", loaded_at=d(2018, 2, 1), calendar_month="Result")]
    from cartwise.sources.schemas import BILL_LINES
    raw = spark.createDataFrame([tuple(r[f.name] for f in BILL_LINES.fields) for r in rows], BILL_LINES)
    out = exports.clean_sales_lines(raw).collect()
    assert [(r["export_file"], r["row_no"]) for r in out] == [("a", 3)]
    assert out[0]["billed_at"] == d(2018, 1, 3, 10, 0, 0)
    bad = exports.rejected_current_rows(raw).collect()
    assert [(r["row_no"], r["raw_value"]) for r in bad] == [(1, "24:05:00")]
