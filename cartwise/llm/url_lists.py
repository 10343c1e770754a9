"""Judge page captures by the URL lists that were in force when they were made.

Lists change: an entry says from when on a host is blocked or allowed.  The next
entry for the same host ends it, so entries become validity intervals, and every
capture is joined as of its fetch time.  The most specific host that has an
entry at that time decides (news.example.org before example.org).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def validity_intervals(entries: DataFrame) -> DataFrame:
    """``host``, ``action``, ``valid_from`` and ``valid_to`` (exclusive, null if open) of
    entries (host, action, listed_at).  Of entries of one moment the smallest
    action counts, that is ``allow`` before ``block``."""
    changes = entries.filter("host is not null and listed_at is not null and action is not null") \
        .groupBy(F.lower("host").alias("host"), F.col("listed_at").alias("valid_from")) \
        .agg(F.min("action").alias("action"))
    later = F.lead("valid_from").over(Window.partitionBy("host").orderBy("valid_from"))
    return changes.withColumn("valid_to", later)


def judge_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Add ``listed_host``, ``action`` and ``blocked`` to captures (url, fetched_at).

    A capture without a matching entry at its time, without a URL or without a
    time isn't blocked.  Repeated captures stay.  Months split the intervals, so
    that a host with many captures and entries compares only those of a month.
    """
    names = [c for c in captures.columns if c not in ("listed_host", "action", "blocked")]
    month = lambda c: F.year(c) * 12 + F.month(c)
    spans = validity_intervals(entries)
    last = captures.agg(F.max("fetched_at").alias("last_fetch"))
    spans = spans.join(last, F.col("valid_from") <= F.col("last_fetch")).withColumn(
        "month", F.explode(F.sequence(month(F.col("valid_from")), month(F.greatest(
            "valid_from", F.least(F.coalesce("valid_to", "last_fetch"), "last_fetch"))))))
    spans = spans.select(F.col("host").alias("listed_host"), "month", "action", "valid_from", "valid_to")

    # Each distinct host and time is judged once, with all its parent domains.
    host = F.lower(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))
    keyed = captures.select(*names).withColumn("_host", host)
    parts = F.split("_host", r"\.")
    asked = keyed.filter("_host <> '' and fetched_at is not null") \
        .select("_host", "fetched_at").distinct() \
        .withColumn("level", F.explode(F.sequence(F.lit(1), F.size(parts)))) \
        .withColumn("listed_host", F.array_join(F.slice(parts, F.col("level"), F.size(parts)), ".")) \
        .withColumn("month", month(F.col("fetched_at")))
    found = asked.join(spans, ["listed_host", "month"]).filter(
        (F.col("fetched_at") >= F.col("valid_from"))
        & (F.col("valid_to").isNull() | (F.col("fetched_at") < F.col("valid_to"))))
    verdict = found.groupBy("_host", "fetched_at").agg(
        F.min(F.struct("level", "listed_host", "action")).alias("v"))
    return keyed.join(verdict, ["_host", "fetched_at"], "left").select(
        *names, F.col("v.listed_host").alias("listed_host"), F.col("v.action").alias("action"),
        F.coalesce(F.col("v.action") == "block", F.lit(False)).alias("blocked"))
