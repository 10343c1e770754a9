"""Named jobs over a folder of input tables.

Each function takes a SparkSession and the folder holding the Parquet input
tables (``bill_lines``, ``legacy_bill_lines``, ``card_clusters``) and returns
the job's result as a DataFrame.  Jobs that hand a table to a later stage
also write it below the shared work folder (see ``cartwise.session``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartwise.operators import features as feat
from cartwise.operators import interactions as inter
from cartwise.operators import profiling as prof
from cartwise.operators import ratings as rt
from cartwise.operators import evaluation as ev
from cartwise.operators import factorization as fac
from cartwise.operators import placement
from cartwise.operators import predictors as pr
from cartwise.operators import recommenders
from cartwise.operators import rules
from cartwise.operators import segmentation as seg
from cartwise.operators import similarity as sim
from cartwise.plans import inputs as io
from cartwise.sources import exports, stage_files


# ---------------------------------------------------------------- ingest

def ingest_sales_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the current exports into the clean sales-line table.

    Writes the clean lines partitioned by billing month and the quarantine
    table beside them; later jobs read the newest complete load.
    """
    bill_lines = io.raw(spark, tables_dir, "bill_lines")
    clean_path = io.load_sales_lines(spark, tables_dir)
    exports.write_table(exports.rejected_current_rows(bill_lines),
                        io.output_path(spark, tables_dir, "quarantine/bill_lines"))
    return exports.read_sales_table(spark, clean_path)


def quarantine_bad_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows rejected at load, written as the quarantine table."""
    bad = exports.quarantine_bad_lines(io.raw(spark, tables_dir, "bill_lines"),
                                       io.raw(spark, tables_dir, "legacy_bill_lines"))
    path = io.output_path(spark, tables_dir, "quarantine/all")
    exports.write_table(bad, path)
    return spark.read.parquet(path)


def ingest_legacy_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Convert the legacy dumps; their unreadable dates go to quarantine."""
    legacy = io.raw(spark, tables_dir, "legacy_bill_lines")
    path = io.output_path(spark, tables_dir, "legacy_lines")
    exports.write_sales_table(exports.clean_legacy_lines(legacy), path)
    exports.write_table(exports.rejected_legacy_rows(legacy),
                        io.output_path(spark, tables_dir, "quarantine/legacy_bill_lines"))
    return exports.read_sales_table(spark, path)


def merge_sales_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert legacy and current lines into the history table; only billing months
    whose lines have changed since the last run are written."""
    merged = exports.merge_sales_history(io.sales_lines(spark, tables_dir),
                                         io.legacy_lines(spark, tables_dir))
    path = io.table_folder(spark, tables_dir, "sales_history")
    exports.upsert_history(merged, path)
    return exports.read_history(spark, path)


def conform_product_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The merged history fit for counting by product: one spelling per name, gaps filled."""
    columns = list(exports.HISTORY_COLUMNS)
    columns.insert(columns.index("material") + 1, "material_code")
    return io.product_lines(spark, tables_dir).select(*columns)


# ---------------------------------------------------------------- profiling

def table_overview(spark, tables_dir):
    return prof.table_overview(io.raw(spark, tables_dir, "bill_lines"))


def null_counts(spark, tables_dir):
    return prof.null_counts(io.sales_lines(spark, tables_dir))


def distinct_counts(spark, tables_dir):
    return prof.distinct_counts(io.raw(spark, tables_dir, "bill_lines"))


def numeric_summary(spark, tables_dir):
    return prof.numeric_summary(io.sales_lines(spark, tables_dir))


def approx_numeric_summary(spark, tables_dir):
    return prof.numeric_summary(io.sales_lines(spark, tables_dir), approximate=True)


def approx_monthly_cards(spark, tables_dir):
    return prof.approx_monthly_cards(io.sales_lines(spark, tables_dir))


def duplicate_line_report(spark, tables_dir):
    return prof.duplicate_line_report(io.raw(spark, tables_dir, "bill_lines"))


def reconcile_export_totals(spark, tables_dir):
    return prof.reconcile_export_totals(io.raw(spark, tables_dir, "bill_lines"))


def late_line_report(spark, tables_dir):
    return prof.late_line_report(io.sales_lines(spark, tables_dir))


# ---------------------------------------------------------------- features

def monthly_card_frequency(spark, tables_dir):
    return feat.monthly_card_frequency(io.sales_lines(spark, tables_dir))


def mean_monthly_frequency(spark, tables_dir):
    return feat.mean_monthly_frequency(monthly_card_frequency(spark, tables_dir))


def card_spend_stats(spark, tables_dir):
    return feat.card_spend_stats(io.sales_lines(spark, tables_dir))


def monthly_brick_totals(spark, tables_dir):
    return feat.monthly_brick_totals(io.sales_lines(spark, tables_dir))


def brick_medians(spark, tables_dir):
    return feat.brick_medians(monthly_brick_totals(spark, tables_dir))


def brick_pivot(spark, tables_dir):
    return feat.brick_pivot(brick_medians(spark, tables_dir))


def customer_features(spark, tables_dir):
    return feat.customer_features(io.sales_lines(spark, tables_dir))


def label_encode_categories(spark, tables_dir):
    return feat.label_encode_categories(io.sales_lines(spark, tables_dir))


def minmax_scaled_features(spark, tables_dir):
    return feat.minmax_scaled_features(customer_features(spark, tables_dir))


def label_features(spark, tables_dir):
    return feat.label_features(customer_features(spark, tables_dir),
                               io.card_clusters(spark, tables_dir))


def segment_profile(spark, tables_dir):
    return feat.segment_profile(label_features(spark, tables_dir))


# ---------------------------------------------------------------- interactions

def card_item_frequency(spark, tables_dir):
    return io.item_frequency(spark, tables_dir)


def segment_interactions(spark, tables_dir):
    """Per-card class counts with their segment, written as a stage table."""
    return io.stored_interactions(spark, tables_dir)


def purchase_flags(spark, tables_dir):
    return inter.purchase_flags(io.interactions(spark, tables_dir))


def basket_matrix(spark, tables_dir):
    return inter.basket_matrix(io.interactions(spark, tables_dir))


def purchased_sets(spark, tables_dir):
    return inter.purchased_sets(io.interactions(spark, tables_dir))


def segment_sizes(spark, tables_dir):
    return inter.segment_sizes(io.interactions(spark, tables_dir))


def card_activity_counts(spark, tables_dir):
    return inter.card_activity_counts(io.item_frequency(spark, tables_dir))


def item_reach_counts(spark, tables_dir):
    return inter.item_reach_counts(io.item_frequency(spark, tables_dir))


def active_interactions(spark, tables_dir):
    """Active pairs with segment; reports shapes and writes the stage table."""
    freq = io.item_frequency(spark, tables_dir)
    active = io.active(spark, tables_dir)
    path = io.output_path(spark, tables_dir, "active_pairs")
    exports.write_table(active, path)
    out = spark.read.parquet(path)
    _report_shape("before activity filter", freq)
    _report_shape("after activity filter", out)
    return out


def _report_shape(label: str, df: DataFrame) -> None:
    import logging
    logging.getLogger("cartwise").info("%s: %d rows x %d columns", label, df.count(),
                                       len(df.columns))


# ---------------------------------------------------------------- ratings

def customer_mean_frequency(spark, tables_dir):
    return rt.customer_mean_frequency(io.active(spark, tables_dir))


def frequency_quartiles(spark, tables_dir):
    return rt.frequency_quartiles(io.active(spark, tables_dir))


def quartile_ratings(spark, tables_dir):
    """Quartile ratings of active pairs, written as the ratings stage table."""
    path = io.output_path(spark, tables_dir, "ratings")
    exports.write_table(io.ratings(spark, tables_dir), path)
    return spark.read.parquet(path)


def literal_ratings(spark, tables_dir):
    return rt.literal_ratings(customer_mean_frequency(spark, tables_dir))


def unrated_counts(spark, tables_dir):
    return rt.unrated_counts(io.ratings(spark, tables_dir))


def train_test_split(spark, tables_dir):
    return rt.train_test_split(io.ratings(spark, tables_dir))


def fold_assignment(spark, tables_dir):
    return rt.fold_assignment(io.ratings(spark, tables_dir))


def unseen_candidates(spark, tables_dir):
    return rt.unseen_candidates(io.ratings(spark, tables_dir))


# ---------------------------------------------------------------- rules

def _baskets(spark, tables_dir):
    return inter.purchased_sets(io.interactions(spark, tables_dir))


def frequent_itemsets(spark, tables_dir):
    return rules.frequent_itemsets(_baskets(spark, tables_dir))


def association_rules(spark, tables_dir):
    return rules.association_rules(frequent_itemsets(spark, tables_dir))


def pruned_rules(spark, tables_dir):
    return rules.pruned_rules(association_rules(spark, tables_dir))


def top_rules(spark, tables_dir):
    return rules.top_rules(association_rules(spark, tables_dir))


def match_rules(spark, tables_dir):
    mining = rules.mine_itemsets(_baskets(spark, tables_dir))
    return rules.match_rules(mining,
                             rules.pruned_rules(rules.association_rules(mining.itemsets)))


def rule_recommendations(spark, tables_dir):
    return rules.rule_recommendations(_baskets(spark, tables_dir))


def rule_recommendations_ranked(spark, tables_dir):
    """Each customer's rule recommendations by lift, written as a hand-off list."""
    ranked = rules.ranked_recommendations(_baskets(spark, tables_dir)).select(
        "customer_id", "segment", "item", "lift", "rank")
    path = io.output_path(spark, tables_dir, "handoff/ranked_recommendations")
    stage_files.write_stage_csv(ranked, path)
    return stage_files.read_stage_csv(spark, path, ranked.schema)


def rule_recommendations_literal(spark, tables_dir):
    return rules.rule_recommendations(_baskets(spark, tables_dir), drop_mirrors=False, exclude_purchased=False)


def rule_recommendation_coverage(spark, tables_dir):
    interactions = io.interactions(spark, tables_dir)
    return rules.recommendation_coverage(interactions, rule_recommendations(spark, tables_dir))


# ---------------------------------------------------------------- predictors

def _rated(spark, tables_dir):
    return rt.rated(io.ratings_table(spark, tables_dir))


def _unseen(spark, tables_dir):
    return rt.unseen_candidates(io.ratings_table(spark, tables_dir))


def _score_unseen(spark, tables_dir, model):
    return model(_rated(spark, tables_dir), _unseen(spark, tables_dir)).select(
        "segment", "customer_id", "item", "estimate", "was_impossible")


def baseline_predictor(spark, tables_dir):
    return _score_unseen(spark, tables_dir, pr.baseline_predictor)


def slope_one(spark, tables_dir):
    return _score_unseen(spark, tables_dir, pr.slope_one)


def knn_basic(spark, tables_dir):
    return _score_unseen(spark, tables_dir, pr.knn_basic)


def knn_means(spark, tables_dir):
    return _score_unseen(spark, tables_dir, pr.knn_means)


def knn_zscore(spark, tables_dir):
    return _score_unseen(spark, tables_dir, pr.knn_zscore)


def knn_baseline(spark, tables_dir):
    return _score_unseen(spark, tables_dir, pr.knn_baseline)


def normal_predictor(spark, tables_dir):
    return _score_unseen(spark, tables_dir, pr.normal_predictor)


def customer_msd_similarity(spark, tables_dir):
    return sim.customer_msd_similarity(_rated(spark, tables_dir))


def item_cosine_similarity(spark, tables_dir):
    return sim.item_cosine_similarity(_rated(spark, tables_dir))


def item_similarity_recommendations(spark, tables_dir):
    return recommenders.similar_items(io.ratings_table(spark, tables_dir)).select(
        "customer_id", "segment", "item", "score", "rank")


def slope_one_top10(spark, tables_dir):
    return recommenders.slope_one(io.ratings_table(spark, tables_dir)).select(
        "customer_id", "segment", "item", "score", "rank")


def slope_one_recommendation_report(spark, tables_dir):
    """Slope One top ten per rated customer, written as one CSV hand-off."""
    customers = io.ratings(spark, tables_dir).select("customer_id", "segment").distinct()
    report = rules.recommendation_report(customers, slope_one_top10(spark, tables_dir),
                                         order_col="rank")
    path = io.output_path(spark, tables_dir, "reports/slope_one_recommendations")
    stage_files.write_stage_csv(report, path)
    return stage_files.read_stage_csv(spark, path, report.schema)


# ---------------------------------------------------------------- evaluation

def train_test_split_table(spark, tables_dir):
    return rt.train_test_split(io.ratings_table(spark, tables_dir))


def baseline_holdout_rmse(spark, tables_dir):
    return ev.baseline_holdout_rmse(train_test_split_table(spark, tables_dir))


def prediction_diagnostics(spark, tables_dir):
    return ev.prediction_diagnostics(train_test_split_table(spark, tables_dir))


def extreme_predictions(spark, tables_dir):
    return ev.extreme_predictions(prediction_diagnostics(spark, tables_dir))


def cross_validated_rmse(spark, tables_dir):
    return ev.cross_validated_rmse(rt.fold_assignment(io.ratings_table(spark, tables_dir)))


def recommendation_backtest(spark, tables_dir, cutoff: str = "2019-07-01"):
    """What each recommendation method would have got right from ``cutoff`` on."""
    return recommenders.backtest(io.sales_lines(spark, tables_dir), io.card_clusters(spark, tables_dir), cutoff)


# ---------------------------------------------------------------- segmentation

def segment_customers(spark, tables_dir):
    return seg.segment_customers(customer_features(spark, tables_dir))


def segment_customers_scaled(spark, tables_dir):
    """Segments on features scaled to 0-1, so that large amounts don't dominate."""
    return seg.segment_customers(minmax_scaled_features(spark, tables_dir))


def segment_new_customers(spark, tables_dir):
    """The segment hand-off file with customers it lacked placed in the nearest segment."""
    completed = placement.complete_segments(customer_features(spark, tables_dir),
                                            io.card_clusters(spark, tables_dir))
    path = io.output_path(spark, tables_dir, "handoff/completed_segments")
    stage_files.write_stage_csv(completed, path)
    return stage_files.read_stage_csv(spark, path, completed.schema)


def segment_movements(spark, tables_dir):
    return placement.segment_movements(io.sales_lines(spark, tables_dir),
                                       placement.segment_centroids(label_features(spark, tables_dir)))


def elbow_curve(spark, tables_dir):
    return seg.elbow_curve(customer_features(spark, tables_dir))


def _labelled_vectors(spark, tables_dir):
    labelled = label_features(spark, tables_dir)
    return seg.feature_vectors(labelled).join(labelled.select("customer_id", "segment"),
                                              "customer_id")


def silhouette_score(spark, tables_dir):
    return seg.silhouette(_labelled_vectors(spark, tables_dir))


def silhouette_sampled(spark, tables_dir):
    return seg.silhouette(_labelled_vectors(spark, tables_dir), sample_per_segment=1000)


def silhouette_curve(spark, tables_dir):
    return seg.silhouette_curve(customer_features(spark, tables_dir))


# ---------------------------------------------------------------- factor models

def biased_factorization(spark, tables_dir):
    return _score_unseen(spark, tables_dir, fac.biased_factorization)


def nonnegative_factorization(spark, tables_dir):
    return _score_unseen(spark, tables_dir, fac.nonnegative_factorization)


def svd_plus_plus(spark, tables_dir):
    return _score_unseen(spark, tables_dir, fac.svd_plus_plus)


def co_clustering(spark, tables_dir):
    return _score_unseen(spark, tables_dir, fac.co_clustering)


ALL_MODELS = {
    **ev.DETERMINISTIC,
    "normal_predictor": pr.normal_predictor,
    "biased_factorization": fac.biased_factorization,
    "nonnegative_factorization": fac.nonnegative_factorization,
    "svd_plus_plus": fac.svd_plus_plus,
    "co_clustering": fac.co_clustering,
}


def model_leaderboard(spark, tables_dir):
    """All eleven models ranked per segment by mean 3-fold RMSE."""
    folded = rt.fold_assignment(io.ratings_table(spark, tables_dir))
    return ev.model_leaderboard(ev.cross_validated_rmse(folded, ALL_MODELS))
