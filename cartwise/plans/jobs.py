"""The end-to-end jobs: segmentation, recommendations by rules, by collaborative
filtering and by all methods together, products to offer, and the sales forecast.

Each job reads the input folder, writes its stage tables and its hand-off
file to new folders below the shared work folder, and returns
the hand-off rows as a DataFrame read back from the written file.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from cartwise.operators import evaluation as ev
from cartwise.operators import factorization as fac
from cartwise.operators import features as feat
from cartwise.operators import forecasting
from cartwise.operators import interactions as inter
from cartwise.operators import placement
from cartwise.operators import predictors as pr
from cartwise.operators import products
from cartwise.operators import profiling as prof
from cartwise.operators import ratings as rt
from cartwise.operators import recommenders
from cartwise.operators import rules
from cartwise.operators import segmentation as seg
from cartwise.plans import inputs as io
from cartwise.sources import exports, stage_files
from cartwise.session import cut_lineage

log = logging.getLogger("cartwise")

SEGMENT_FILE_SCHEMA = StructType([StructField("customer_id", LongType()),
                                  StructField("segment", IntegerType())])
REPORT_SCHEMA = StructType([StructField("customer_id", LongType()),
                            StructField("segment", IntegerType()),
                            StructField("recommendations", StringType())])


def _write_profile(spark: SparkSession, tables_dir: str, name: str, df: DataFrame) -> None:
    exports.write_table(df, io.output_path(spark, tables_dir, f"profile/{name}"))


def segment_customers_run(spark: SparkSession, tables_dir: str, k: int = 5,
                          seed: int = 0) -> DataFrame:
    """Profile, clean, build features, fit k-means, write the segment file."""
    bill_lines = io.raw(spark, tables_dir, "bill_lines")
    _write_profile(spark, tables_dir, "table_overview", prof.table_overview(bill_lines))
    _write_profile(spark, tables_dir, "distinct_counts", prof.distinct_counts(bill_lines))
    sales = io.sales_lines(spark, tables_dir)
    _write_profile(spark, tables_dir, "null_counts", prof.null_counts(sales))
    _write_profile(spark, tables_dir, "numeric_summary", prof.numeric_summary(sales))
    features = cut_lineage(feat.customer_features(sales))
    segments = seg.segment_customers(features, k, seed)
    path = io.output_path(spark, tables_dir, "handoff/segments")
    stage_files.write_stage_csv(segments, path)
    return stage_files.read_stage_csv(spark, path, SEGMENT_FILE_SCHEMA)


def rule_recommendations_run(spark: SparkSession, tables_dir: str, min_support: float = 0.06,
                             max_len: int = 4, min_lift: float = 5.0) -> DataFrame:
    """Count purchases, attach segments, mine every segment, write the report."""
    interactions = io.stored_interactions(spark, tables_dir)
    baskets = inter.purchased_sets(interactions)
    recs = rules.rule_recommendations(baskets, min_support=min_support, max_len=max_len,
                                      min_lift=min_lift)
    customers = interactions.select("customer_id", "segment").distinct()
    report = rules.recommendation_report(customers, recs)
    path = io.output_path(spark, tables_dir, "handoff/rule_recommendations")
    stage_files.write_stage_csv(report, path)
    return stage_files.read_stage_csv(spark, path, REPORT_SCHEMA)


def cf_recommendations_run(spark: SparkSession, tables_dir: str, n: int = 10,
                           algorithm: str = "svd_plus_plus", compare: bool = True) -> DataFrame:
    """Active pairs -> ratings -> model comparison -> SVD++ per segment ->
    top-n unseen classes per customer, written as the hand-off file.

    The leaderboard of all eleven models (3-fold cross-validation) is written
    beside the report; ``algorithm="best"`` recommends with its winner.
    """
    freq = io.item_frequency(spark, tables_dir)
    active = inter.active_interactions(freq, io.card_clusters(spark, tables_dir))
    exports.write_table(active, io.output_path(spark, tables_dir, "active_pairs"))
    ratings = cut_lineage(rt.quartile_ratings(active))
    exports.write_table(ratings, io.output_path(spark, tables_dir, "ratings"))
    rated = rt.rated(ratings)
    models = {**ev.DETERMINISTIC, "normal_predictor": pr.normal_predictor,
              "biased_factorization": fac.biased_factorization,
              "nonnegative_factorization": fac.nonnegative_factorization,
              "svd_plus_plus": fac.svd_plus_plus, "co_clustering": fac.co_clustering}
    if compare:
        board = ev.model_leaderboard(ev.cross_validated_rmse(rt.fold_assignment(ratings), models))
        board_path = io.output_path(spark, tables_dir, "reports/model_leaderboard")
        exports.write_table(board, board_path)
        if algorithm == "best":
            best = (spark.read.parquet(board_path).filter(F.col("rank") == 1)
                    .groupBy("algorithm").count().orderBy(F.col("count").desc(), "algorithm")
                    .first())
            algorithm = best["algorithm"] if best else "svd_plus_plus"
    model = models[algorithm]
    candidates = rt.unseen_candidates(ratings)
    scores = model(rated, candidates).withColumnRenamed("estimate", "score")
    top = pr.top_n(scores, n)
    customers = ratings.select("customer_id", "segment").distinct()
    report = rules.recommendation_report(customers, top, order_col="rank")
    path = io.output_path(spark, tables_dir, "handoff/cf_recommendations")
    stage_files.write_stage_csv(report, path)
    return stage_files.read_stage_csv(spark, path, REPORT_SCHEMA)


def combined_recommendations_run(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """Place new customers in segments, run every recommendation method and write one list of
    ``n`` never bought items for each customer."""
    sales, clusters = io.sales_lines(spark, tables_dir), io.card_clusters(spark, tables_dir)
    customers = cut_lineage(placement.complete_segments(feat.customer_features(sales), clusters))
    combined = recommenders.combine(recommenders.every_method(sales, clusters), customers,
                                    io.product_lines(spark, tables_dir), n)
    path = io.output_path(spark, tables_dir, "handoff/combined_recommendations")
    stage_files.write_stage_csv(combined, path)
    return stage_files.read_stage_csv(spark, path, combined.schema).select(
        "customer_id", "segment", "item", "rank", "methods")


def recommended_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The combined recommendations as products of the customer's usual store, with prices."""
    recommended = combined_recommendations_run(spark, tables_dir)
    return products.choose_products(recommended, io.product_lines(spark, tables_dir),
                                    products.latest_prices(io.raw(spark, tables_dir, "bill_lines")))


def sales_forecast_run(spark: SparkSession, tables_dir: str, test_start: str = "2019-10-01",
                       start: str = "2020-01-01") -> DataFrame:
    """Forecast each segment's demand for the quarter from ``start``, and for the one from
    ``test_start`` beside what was really sold."""
    forecast = forecasting.forecast_demand(io.product_lines(spark, tables_dir), io.card_clusters(spark, tables_dir),
                                           {test_start: True, start: False})
    path = io.output_path(spark, tables_dir, "reports/sales_forecast")
    exports.write_table(forecast, path)
    return spark.read.parquet(path)
