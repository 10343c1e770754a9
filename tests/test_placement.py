"""Customers go to the segment with the nearest centroid, year by year."""

import datetime as dt

from pyspark.sql import functions as F
from cartwise.operators import placement
from tests.test_features import sales_tiny

SCHEMA = "customer_id long, gross_by_brick map<string,double>, qty_by_brick map<string,double>, " \
         "freq double, gross_mean double, gross_median double"


def features_of(spark, values):
    """One feature row per customer with the given gross amount of the only brick."""
    return spark.createDataFrame([(i, {"FOOD": float(v)}, {"FOOD": 0.0}, 1.0, 0.0, 0.0)
                                  for i, v in values.items()], SCHEMA)


def test_new_customers_join_the_nearest_segment(spark):
    features = features_of(spark, {1: 0, 2: 10, 3: 100, 4: 20, 5: 52.5, 6: 53})
    clusters = spark.createDataFrame([(1, 4), (2, 4), (3, 2), (9, 7)], "smart_card long, cluster int")
    got = placement.complete_segments(features, clusters).collect()
    # Centroids lie at 5 and 100; 52.5 is as far from both and goes to the smaller number
    assert sorted(map(tuple, got)) == [(1, 4, False), (2, 4, False), (3, 2, False), (4, 4, True),
                                       (5, 2, True), (6, 2, True), (9, 7, False)]
    unknown = spark.createDataFrame([(9, 7)], "smart_card long, cluster int")
    assert [tuple(r) for r in placement.complete_segments(features, unknown).collect()] == [(9, 7, False)]


def test_movements_use_each_year_alone(spark):
    sales = sales_tiny(spark)
    later = sales.filter("customer_id = 1").withColumn("billing_date", F.add_months("billing_date", 12)
                                                       .cast("timestamp_ntz")).withColumn("gross", F.col("gross") * 100)
    much_later = sales.filter("customer_id = 2").withColumn("billing_date", F.lit(dt.datetime(2021, 1, 1))
                                                            .cast("timestamp_ntz"))
    every = sales.unionByName(later).unionByName(much_later)
    centroids = spark.createDataFrame([(0, [80.0, 100.0, 4.0, 1.0, 2.0, 60.0, 60.0]),
                                       (1, [8000.0, 9000.0, 4.0, 1.0, 2.0, 6000.0, 6000.0])],
                                      "segment int, centre array<double>")
    got = placement.segment_movements(every, centroids).collect()
    assert sorted(map(tuple, got), key=str) == [(1, 2018, 0, None), (1, 2019, 1, 0), (2, 2018, 0, None),
                                                (2, 2021, 0, None)]
