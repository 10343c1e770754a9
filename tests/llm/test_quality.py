"""Quality scores on held-out documents, and on odd rows."""

import os

from pyspark.sql import functions as F

from cartwise.llm.labelled import fold
from cartwise.llm.quality import FOLDS, HELD_OUT, keep_good, quality_scores


def test_held_out_accuracy(spark):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    scores = quality_scores(spark, tables)
    labels = spark.read.parquet(f"{tables}/labels.parquet")
    right = scores.filter("held_out").join(labels, "doc_id").groupBy("quality").agg(
        F.avg((F.col("predicted") == F.col("quality")).cast("int")).alias("share")).collect()
    assert len(right) == 2 and all(r.share > 0.95 for r in right)


def test_odd_rows(spark):
    labels = spark.createDataFrame([(1, 1), (1, 0), (2, None), (None, 1)], "doc_id long, quality int")
    df = spark.createDataFrame([(1, "A text."), (2, None), (None, ""), (2, None)],
                               "doc_id long, text string").withColumn("score", F.lit("x"))
    kept = keep_good(df, labels)  # labels of one kind: nothing to compare, all stay
    assert kept.columns == df.columns and kept.count() == 4
    assert keep_good(df.filter("false"), labels.filter("false")).count() == 0


def test_every_labelled_document_counts(spark):
    """Made-up texts: the few bad ones come last in any order by a hash of their ids."""
    ids = spark.range(30_000).select(F.col("id").alias("doc_id")).filter(fold("doc_id", FOLDS) != HELD_OUT)
    bad = [r.doc_id for r in ids.orderBy(F.xxhash64("doc_id").desc()).limit(300).collect()]
    is_bad = F.col("doc_id").isin(bad)
    documents = ids.withColumn("text", F.when(is_bad, "## $$ %% BUY NOW $$ ##").otherwise(
        F.concat(F.lit("A calm sentence with number "), "doc_id")))
    labels = ids.withColumn("quality", (~is_bad).cast("int"))
    kept = {r.doc_id for r in keep_good(documents, labels).select("doc_id").collect()}
    assert not kept & set(bad) and len(kept) > 0.95 * documents.count() - len(bad)
