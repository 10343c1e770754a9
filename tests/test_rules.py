"""Rule mining on a hand-sized basket table, checked against brute force."""

from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F


def baskets_df(spark, baskets: dict, segment: int = 0):
    rows = [(segment, cid, sorted(set(items))) for cid, items in baskets.items()]
    return spark.createDataFrame(rows, "segment int, customer_id long, items array<string>")


def tiny_baskets():
    b = {1: "ABC", 2: "ABC", 3: "AB", 4: "A", 5: "C"}
    b.update({c: "Z" for c in range(6, 31)})
    return {k: list(v) for k, v in b.items()}


def interactions_of(spark, baskets, segment=0):
    rows = [(cid, it, segment, 1) for cid, items in baskets.items() for it in items]
    return spark.createDataFrame(rows, "customer_id long, item string, segment int, freq long")


def brute_force(baskets: dict, min_support: float, max_len: int):
    n = len(baskets)
    frac = Fraction(str(min_support))
    items = sorted({i for b in baskets.values() for i in b})
    out = {}
    for size in range(1, max_len + 1):
        for combo in combinations(items, size):
            c = sum(1 for b in baskets.values() if set(combo) <= set(b))
            if c >= 1 and c * frac.denominator >= frac.numerator * n:
                out[combo] = c
    return out


def test_no_recommendation_is_a_past_purchase(spark, data_root):
    import os

    from cartwise.plans import catalog
    tables = os.path.join(data_root, "sf0.001")
    recs = catalog.rule_recommendations(spark, tables)
    bought = catalog.segment_interactions(spark, tables).filter(F.col("freq") > 0)
    assert recs.join(bought, ["customer_id", "item"]).count() == 0
