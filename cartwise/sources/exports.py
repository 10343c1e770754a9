"""Loading point-of-sale exports into clean sales lines.

The current layout arrives as monthly export files with subtotal rows, rows
pasted twice, lines re-exported in a later month's file and malformed sale
times.  The legacy layout is text-typed.  Both become the same clean
sales-line schema (``SALES_LINES``); rejected raw rows go to a quarantine
table instead of disappearing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from cartwise.functions.columns import (add_time_of_day, is_subtotal,
                                        parse_card_text, parse_legacy_date,
                                        time_is_malformed)
from cartwise.session import complete_folders, new_version
from cartwise.sources.schemas import SALES_COLUMNS, SALES_LINES

QUARANTINE_COLUMNS = ["source_table", "file", "row_no", "reason", "raw_value"]
HISTORY_COLUMNS = ["source", *SALES_COLUMNS]


def _project_current(bill_lines: DataFrame, extra=()) -> DataFrame:
    """Rename the current layout into the sales-line columns, with ``extra`` raw ones."""
    return bill_lines.select(
        "export_file", "row_no", "calendar_month", "billing_date",
        add_time_of_day(F.col("billing_date"), F.col("billing_time")).alias("billed_at"),
        F.col("bill_number").alias("bill_id"),
        "line_seq",
        F.col("smart_card").alias("customer_id"),
        "plant", "brick",
        F.col("class_name").alias("item"),
        F.col("family_name").alias("family"),
        F.col("material_name").alias("material"),
        F.col("sales_qty").alias("qty"),
        F.col("gross_sales").alias("gross"),
        "loaded_at", *extra,
    )


def accepted_rows(bill_lines: DataFrame) -> DataFrame:
    """Raw rows that are neither subtotals nor malformed-time rows."""
    return bill_lines.filter(~is_subtotal(F.col("calendar_month"))
                             & ~time_is_malformed(F.col("billing_time")))


def deduplicate_lines(lines: DataFrame, extra=()) -> DataFrame:
    """One row per sales line, in a single shuffle.

    Lines with a bill number and a position on the bill are keyed by them and the
    earliest-loaded copy wins (then the smallest file, then row); this drops
    both rows pasted twice and lines re-exported in later files.  Lines that
    lack either can't be told to be the same sale; they are keyed by their
    ``(export_file, row_no)``, so only exact copies collapse.  A struct compares its
    fields in order, which is exactly the tie-break wanted.
    """
    keyed = F.col("bill_id").isNotNull() & F.col("line_seq").isNotNull()
    keys = {"_k_bill": F.when(keyed, F.col("bill_id")), "_k_seq": F.when(keyed, F.col("line_seq")),
            "_k_file": F.when(~keyed, F.col("export_file")), "_k_row": F.when(~keyed, F.col("row_no"))}
    # One struct carries the order and the values once; an aggregate per column
    # would repeat the order in each of them, which multiplies what is shuffled.
    order = ["loaded_at", "export_file", "row_no"]
    values = [c for c in [*SALES_COLUMNS, *extra] if c not in order]
    # Few lines have copies, so lines are shuffled as they are: collapsing copies
    # before the shuffle would sort (and spill) every input split for little gain.
    best = (lines.withColumns(keys).repartition(*keys).groupBy(*keys)
            .agg(F.min(F.struct(*order, *values)).alias("_line")))
    return best.select("_line.*").select(*SALES_COLUMNS, *extra)


def clean_sales_lines(bill_lines: DataFrame, extra=()) -> DataFrame:
    """Clean sales lines from the current export layout (no I/O), with the ``extra``
    raw columns behind the usual ones."""
    return deduplicate_lines(_project_current(accepted_rows(bill_lines), extra), extra)


def rejected_current_rows(bill_lines: DataFrame) -> DataFrame:
    """Quarantine rows of the current layout: malformed sale times."""
    bad = bill_lines.filter(~is_subtotal(F.col("calendar_month"))
                            & time_is_malformed(F.col("billing_time")))
    return (bad.select(F.lit("bill_lines").alias("source_table"),
                       F.col("export_file").alias("file"), "row_no",
                       F.lit("bad_time").alias("reason"),
                       F.col("billing_time").alias("raw_value"))
            .dropDuplicates(["source_table", "file", "row_no"]))


def rejected_legacy_rows(legacy: DataFrame) -> DataFrame:
    """Quarantine rows of the legacy layout: unreadable billing dates."""
    bad = legacy.filter(parse_legacy_date(F.col("billing_date")).isNull())
    return (bad.select(F.lit("legacy_bill_lines").alias("source_table"),
                       F.col("source_file").alias("file"), "row_no",
                       F.lit("bad_date").alias("reason"),
                       F.col("billing_date").alias("raw_value"))
            .dropDuplicates(["source_table", "file", "row_no"]))


def quarantine_bad_lines(bill_lines: DataFrame, legacy: DataFrame) -> DataFrame:
    """All raw rows rejected at load, one row per (table, file, row)."""
    return rejected_current_rows(bill_lines).unionByName(rejected_legacy_rows(legacy))


def clean_legacy_lines(legacy: DataFrame, extra=()) -> DataFrame:
    """Legacy text-typed dumps in the clean sales-line schema.

    Exact copies (same file and row) count once; rows whose date cannot be
    read are left to the quarantine table.
    """
    day = parse_legacy_date(F.col("billing_date"))
    rows = (legacy.dropDuplicates(["source_file", "row_no"])
            .withColumn("_day", day)
            .filter(F.col("_day").isNotNull()))
    return rows.select(
        F.col("source_file").alias("export_file"), "row_no", "calendar_month",
        F.col("_day").alias("billing_date"),
        add_time_of_day(F.col("_day"), F.col("billing_time")).alias("billed_at"),
        F.col("bill_number").alias("bill_id"), "line_seq",
        parse_card_text(F.col("smart_card")).alias("customer_id"),
        "plant", "brick",
        F.col("class_name").alias("item"),
        F.lit(None).cast("string").alias("family"),
        F.col("material_name").alias("material"),
        F.col("sales_qty").cast("decimal(18,3)").alias("qty"),
        F.col("gross_sales").cast("decimal(18,2)").alias("gross"),
        F.lit(None).cast("timestamp_ntz").alias("loaded_at"), *extra,
    )


def merge_sales_history(current: DataFrame, legacy: DataFrame, extra=()) -> DataFrame:
    """Upsert legacy and current clean lines into one history.

    A legacy line whose ``(bill_id, line_seq)`` was also delivered by the
    current layout is superseded by the current copy; every other row of
    both inputs appears once.  The anti join keeps legacy rows without a
    bill number, since null keys never match.
    """
    current_keys = (current.filter(F.col("bill_id").isNotNull())
                    .select("bill_id", "line_seq").distinct())
    legacy_only = legacy.join(current_keys, ["bill_id", "line_seq"], "left_anti")
    return (current.select(F.lit("current").alias("source"), *SALES_COLUMNS, *extra)
            .unionByName(legacy_only.select(F.lit("legacy").alias("source"),
                                            *SALES_COLUMNS, *extra)))


def billing_month(df: DataFrame) -> DataFrame:
    return df.withColumn("billing_month", F.date_format("billing_date", "yyyy-MM"))


def write_sales_table(df: DataFrame, path: str) -> None:
    """Write sales lines to the new folder ``path``, as Parquet partitioned by billing month.

    Rows are rebalanced by month, which gives few files of even size instead of
    one per task and month.
    """
    (billing_month(df).hint("rebalance", "billing_month")
     .write.partitionBy("billing_month").parquet(path))


def read_sales_table(spark: SparkSession, path: str, columns=None) -> DataFrame:
    """Read a table written by ``write_sales_table`` with its declared schema."""
    schema = StructType(SALES_LINES.fields + [StructField("billing_month", StringType())])
    df = spark.read.schema(schema).parquet(path).drop("billing_month")
    return df.select(*(columns or df.columns))


MONTHS = "billing_month string, lines long, digest long, version string"


def _current_months(spark: SparkSession, path: str) -> dict | None:
    """The rows of the newest list of months by month; None before the first load."""
    lists = complete_folders(spark, f"{path}/months/*")
    if not lists:
        return None
    return {r["billing_month"]: r for r in spark.read.schema(MONTHS).parquet(lists[-1]).collect()}


def upsert_history(history: DataFrame, path: str) -> list:
    """Bring the stored history at ``path`` up to date and return the months written.

    A list of months gives each one's row count, digest and the version folder that
    holds its lines.  Only months whose digest has changed are written, to a new
    version; a rerun over the same lines writes nothing.  The new list comes last,
    so that readers see either the old history or the new one, also if a run fails.
    """
    spark = history.sparkSession
    history = billing_month(history)
    rows = F.xxhash64(*[F.col(c) for c in HISTORY_COLUMNS])
    months = {r["billing_month"]: (r["lines"], r["digest"]) for r in history.groupBy("billing_month").agg(
        F.count(F.lit(1)).alias("lines"), F.bit_xor(rows).alias("digest")).collect()}
    stored = _current_months(spark, path)
    known = {m: (r["lines"], r["digest"]) for m, r in (stored or {}).items()}
    if stored is not None and known == months:
        return []
    changed = [m for m in months if known.get(m) != months[m]]
    folder = new_version(f"{path}/lines")
    if changed:
        touched = F.coalesce("billing_month", F.lit("")).isin([m or "" for m in changed])
        write_sales_table(history.filter(touched), folder)
    version = folder.rsplit("/", 1)[1]
    write_table(spark.createDataFrame(
        [(m, *v, version if m in changed else stored[m]["version"]) for m, v in months.items()], MONTHS),
        new_version(f"{path}/months"))
    return changed


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """The history stored by ``upsert_history``."""
    schema = StructType([StructField("source", StringType()), *SALES_LINES.fields,
                         StructField("billing_month", StringType())])
    by_version = {}
    for month, row in (_current_months(spark, path) or {}).items():
        by_version.setdefault(row["version"], []).append(month or "")
    out = spark.createDataFrame([], schema)
    for version, months in sorted(by_version.items()):
        lines = spark.read.schema(schema).parquet(f"{path}/lines/{version}")
        out = out.unionByName(lines.filter(F.coalesce("billing_month", F.lit("")).isin(months)))
    return out.select(*HISTORY_COLUMNS)


def write_table(df: DataFrame, path: str, partition_by=()) -> None:
    """Write a Parquet table to the new folder ``path``."""
    df.write.partitionBy(*partition_by).parquet(path)
