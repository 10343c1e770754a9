"""Rating predictors fitted per group (a segment, or a segment and fold).

Every predictor takes training ratings (``keys``, customer_id, item, rating)
and the pairs to score (``keys``, customer_id, item) and returns ``keys``,
customer_id, item, estimate and was_impossible, with estimates clipped to the
rating scale.  Passing ``keys=("segment", "fold")`` fits all cross-validation
folds in the same jobs.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cartwise.functions.columns import hash_unit
from cartwise.operators.item_blocks import mean_deviation, nearest_mean, score_blocks
from cartwise.operators.similarity import item_pair_moments, neighbour_means
from cartwise.session import cut_lineage

SCALE = (1.0, 7.0)
PREDICTION_COLUMNS = ["customer_id", "item", "estimate", "was_impossible"]


def _ratings(train: DataFrame, keys) -> DataFrame:
    return train.select(*keys, "customer_id", "item", F.col("rating").cast("double").alias("r"))


def clip(col, scale=SCALE):
    return F.least(F.greatest(col, F.lit(scale[0])), F.lit(scale[1]))


def _finish(df: DataFrame, keys, scale=SCALE) -> DataFrame:
    return df.select(*keys, "customer_id", "item", clip(F.col("estimate"), scale).alias("estimate"),
                     F.col("was_impossible").cast("boolean").alias("was_impossible"))


def group_means(train: DataFrame, keys) -> DataFrame:
    """mu and the population deviation of all ratings of each group."""
    r = _ratings(train, keys)
    return r.groupBy(*keys).agg(F.avg("r").alias("mu"), F.stddev_pop("r").alias("sigma"))


def customer_means(train: DataFrame, keys) -> DataFrame:
    r = _ratings(train, keys)
    return r.groupBy(*keys, "customer_id").agg(F.avg("r").alias("mu_u"),
                                               F.stddev_pop("r").alias("sd_u"),
                                               F.count(F.lit(1)).alias("n_u"))


def item_raters(train: DataFrame, keys) -> DataFrame:
    return (train.groupBy(*keys, "item").agg(F.count(F.lit(1)).alias("n_i")))


# ---------------------------------------------------------------- baseline

@dataclass
class Baseline:
    mu: DataFrame     # keys, mu
    b_u: DataFrame    # keys, customer_id, b_u
    b_i: DataFrame    # keys, item, b_i


def fit_baseline(train: DataFrame, keys=("segment",), epochs: int = 10, reg_u: float = 15.0,
                 reg_i: float = 10.0) -> Baseline:
    """Customer and item biases by alternating regularised updates.

    The ratings of a customer are gathered in one row, once.  An epoch then works out
    each customer's bias within its row and exchanges only partial sums of the items,
    so that the ratings are shuffled once, however many epochs there are.
    """
    keys = list(keys)
    uk, ik = keys + ["customer_id"], keys + ["item"]
    mu = group_means(train, keys).select(*keys, "mu")
    r = _ratings(train, keys).dropna(subset=[*uk, "item"]).join(F.broadcast(mu), keys)
    # The items of a group, numbered from 0: as many rows as groups and catalogue classes.
    codes = cut_lineage(r.select(*ik).distinct().withColumn(
        "code", F.row_number().over(Window.partitionBy(*keys).orderBy("item")) - 1))
    rated = F.struct("code", F.coalesce(F.col("r") - F.col("mu"), F.lit(0.0)).alias("r"))
    customers = cut_lineage(r.join(F.broadcast(codes), ik).groupBy(*uk).agg(F.collect_list(rated).alias("rated")))
    items = codes.select(*keys, "code", F.lit(0.0).alias("b_i"))
    biased = customers.withColumn("b_u", F.lit(0.0))
    rest = F.aggregate("rated", F.lit(0.0), lambda total, x: total + x["r"] - F.get("biases", x["code"]))
    for _ in range(epochs):
        items = cut_lineage(biased.select(*keys, "b_u", F.explode("rated").alias("x"))
                            .groupBy(*keys, F.col("x.code").alias("code"))
                            .agg((F.sum(F.col("x.r") - F.col("b_u"))
                                  / (F.lit(reg_i) + F.count(F.lit(1)))).alias("b_i")))
        biases = (items.groupBy(*keys).agg(F.sort_array(F.collect_list(F.struct("code", "b_i"))).alias("biases"))
                  .select(*keys, F.col("biases.b_i").alias("biases")))
        biased = (customers.join(F.broadcast(biases), keys)
                  .withColumn("b_u", rest / (F.lit(reg_u) + F.size("rated"))))
    return Baseline(mu, cut_lineage(biased.select(*uk, "b_u")),
                    cut_lineage(items.join(F.broadcast(codes), keys + ["code"]).select(*ik, "b_i")))


def baseline_estimates(model: Baseline, pairs: DataFrame, keys=("segment",)) -> DataFrame:
    """b_ui = mu + b_u + b_i; unknown customers or items have bias 0."""
    keys = list(keys)
    p = (pairs.join(model.mu, keys)
         .join(model.b_u, keys + ["customer_id"], "left")
         .join(model.b_i, keys + ["item"], "left"))
    return p.withColumn("b_ui", F.col("mu") + F.coalesce("b_u", F.lit(0.0))
                        + F.coalesce("b_i", F.lit(0.0)))


def baseline_predictor(train: DataFrame, pairs: DataFrame, keys=("segment",), epochs: int = 10,
                       reg_u: float = 15.0, reg_i: float = 10.0) -> DataFrame:
    model = fit_baseline(train, keys, epochs, reg_u, reg_i)
    est = baseline_estimates(model, pairs, keys)
    return _finish(est.withColumn("estimate", F.col("b_ui"))
                   .withColumn("was_impossible", F.lit(False)), keys)


# ---------------------------------------------------------------- slope one

def slope_one(train: DataFrame, pairs: DataFrame, keys=("segment",)) -> DataFrame:
    """mu_u plus the mean deviation dev(i, j) over u's items j that share a
    rater with i (Lemire and Maclachlan, 2005).  The deviations form an item x item
    matrix that is multiplied with blocks of customers."""
    keys = list(keys)
    dev = item_pair_moments(train, keys).select(
        *keys, F.col("item_a").alias("item"), F.col("item_b").alias("j"),
        ((F.col("sum_a") - F.col("sum_b")) / F.col("n")).alias("value"))
    p = pairs.select(*keys, "customer_id", "item")
    devs = score_blocks(train, p, dev, mean_deviation, keys).withColumnRenamed("score", "mean_dev")
    return _assemble(p, train, keys, devs,
                     known=F.col("mu_u") + F.coalesce(F.col("mean_dev"), F.lit(0.0)))


def _assemble(pairs: DataFrame, train: DataFrame, keys, extra: DataFrame | None, known,
              impossible_when_known=None) -> DataFrame:
    """Common fallbacks: mu for unknown items or customers (impossible)."""
    mu = group_means(train, keys)
    cu = customer_means(train, keys)
    ni = item_raters(train, keys)
    p = (pairs.join(mu, keys).join(cu, keys + ["customer_id"], "left")
         .join(ni, keys + ["item"], "left"))
    if extra is not None:
        p = p.join(extra, keys + ["customer_id", "item"], "left")
    if impossible_when_known is None:
        impossible_when_known = F.lit(False)
    unknown = F.col("n_i").isNull() | F.col("n_u").isNull()
    est = p.withColumn("estimate", F.when(unknown, F.col("mu")).otherwise(known)) \
           .withColumn("was_impossible", F.when(unknown, F.lit(True)).otherwise(impossible_when_known))
    return _finish(est, keys)


# ---------------------------------------------------------------- neighbours

def _levels(train: DataFrame, keys) -> DataFrame:
    """mu_u, sd_u of every customer; the group's deviation stands in for one of 0."""
    return (customer_means(train, keys).join(group_means(train, keys), keys)
            .withColumn("sd_u", F.when(F.col("sd_u") == 0, F.col("sigma")).otherwise(F.col("sd_u"))))


def knn_basic(train: DataFrame, pairs: DataFrame, keys=("segment",), k: int = 40) -> DataFrame:
    keys = list(keys)
    levels = train.select(*keys, "customer_id").distinct().select("*", F.lit(0.0).alias("shift"), F.lit(1.0).alias("scale"))
    found = neighbour_means(train, pairs, levels, keys, k)
    return _assemble(pairs.select(*keys, "customer_id", "item"), train, keys, found,
                     known=F.coalesce("neighbours", "mu"),
                     impossible_when_known=F.col("neighbours").isNull())


def knn_means(train: DataFrame, pairs: DataFrame, keys=("segment",), k: int = 40) -> DataFrame:
    keys = list(keys)
    levels = _levels(train, keys).select(*keys, "customer_id", F.col("mu_u").alias("shift"), F.lit(1.0).alias("scale"))
    found = neighbour_means(train, pairs, levels, keys, k)
    return _assemble(pairs.select(*keys, "customer_id", "item"), train, keys, found,
                     known=F.col("mu_u") + F.coalesce("neighbours", F.lit(0.0)))


def knn_zscore(train: DataFrame, pairs: DataFrame, keys=("segment",), k: int = 40) -> DataFrame:
    keys = list(keys)
    levels = _levels(train, keys).select(*keys, "customer_id", F.col("mu_u").alias("shift"), F.col("sd_u").alias("scale"))
    found = neighbour_means(train, pairs, levels, keys, k)
    sd_u = F.when(F.col("sd_u") == 0, F.col("sigma")).otherwise(F.col("sd_u"))
    return _assemble(pairs.select(*keys, "customer_id", "item"), train, keys, found,
                     known=F.col("mu_u") + sd_u * F.coalesce("neighbours", F.lit(0.0)))


def knn_baseline(train: DataFrame, pairs: DataFrame, keys=("segment",), k: int = 40,
                 epochs: int = 10, reg_u: float = 15.0, reg_i: float = 10.0) -> DataFrame:
    """b_ui plus neighbours' similarity-weighted residuals r_vi - b_vi."""
    keys = list(keys)
    model = fit_baseline(train, keys, epochs, reg_u, reg_i)
    # All neighbours rated the same item, so that its bias can be taken off their mean.
    levels = model.b_u.join(model.mu, keys).select(
        *keys, "customer_id", (F.col("mu") + F.col("b_u")).alias("shift"), F.lit(1.0).alias("scale"))
    found = neighbour_means(train, pairs, levels, keys, k)
    p = baseline_estimates(model, pairs, keys).join(found, keys + ["customer_id", "item"], "left")
    known_u = (model.b_u.select(*keys, "customer_id").withColumn("_known_u", F.lit(True)))
    p = p.join(known_u, keys + ["customer_id"], "left")
    est = F.when(F.col("_known_u").isNull(), F.col("mu")).otherwise(
        F.col("b_ui") + F.coalesce(F.col("neighbours") - F.coalesce("b_i", F.lit(0.0)), F.lit(0.0)))
    return _finish(p.withColumn("estimate", est).withColumn("was_impossible", F.lit(False)), keys)


# ---------------------------------------------------------------- random

def normal_predictor(train: DataFrame, pairs: DataFrame, keys=("segment",), seed: int = 0) -> DataFrame:
    """A normal draw with the group's rating mean and population deviation.

    The two uniforms of the Box-Muller transform come from MD5 hashes of the
    seed and the pair, so results do not depend on partitioning.
    """
    keys = list(keys)
    g = group_means(train, keys)
    p = pairs.select(*keys, "customer_id", "item").join(g, keys)
    u1 = (hash_unit(F.concat_ws("|", F.lit(f"n1-{seed}"), F.col("customer_id").cast("string"),
                                F.col("item"))) + 1) / F.lit(float(2 ** 32 + 1))
    u2 = hash_unit(F.concat_ws("|", F.lit(f"n2-{seed}"), F.col("customer_id").cast("string"),
                               F.col("item"))) / F.lit(float(2 ** 32))
    z = F.sqrt(-2.0 * F.log(u1)) * F.cos(2.0 * 3.141592653589793 * u2)
    return _finish(p.withColumn("estimate", F.col("mu") + F.col("sigma") * z)
                   .withColumn("was_impossible", F.lit(False)), keys)


# ---------------------------------------------------------------- top-N

def top_n(scores: DataFrame, n: int = 10, score_col: str = "score", strict_cutoff: bool = False,
          by=("customer_id",)) -> DataFrame:
    """Up to ``n`` best-scored items per customer: scores rounded to 6 places,
    descending, ties by item.  ``strict_cutoff`` keeps only scores strictly
    above the n-th one."""
    w = Window.partitionBy(*by).orderBy(F.round(score_col, 6).desc(), "item")
    ranked = scores.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= n)
    if strict_cutoff:
        cut = Window.partitionBy(*by)
        ranked = (ranked.withColumn("_nth", F.when(F.max("rank").over(cut) >= n,
                                                   F.min(F.round(score_col, 6)).over(cut)))
                  .filter(F.col("_nth").isNull() | (F.round(score_col, 6) > F.col("_nth")))
                  .drop("_nth"))
    return ranked


def item_similarity_scores(train: DataFrame, pairs: DataFrame, keys=("segment",),
                           k: int = 40) -> DataFrame:
    """Score (u, i) by u's ratings of the k items most cosine-similar to i."""
    keys = list(keys)
    m = item_pair_moments(train, keys)
    denom = F.sqrt(F.col("sum_aa") * F.col("sum_bb"))
    sim = (m.select(*keys, F.col("item_a").alias("item"), F.col("item_b").alias("j"),
                    F.when(denom > 0, F.col("sum_ab") / denom).otherwise(0.0).alias("value"))
           .filter(F.col("value") > 0))
    return score_blocks(train, pairs.select(*keys, "customer_id", "item"), sim,
                        partial(nearest_mean, k=k), keys)
