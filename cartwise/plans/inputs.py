"""Shared inputs of the jobs: raw tables and the clean sales lines."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwise.operators import interactions as inter
from cartwise.operators import products
from cartwise.operators import ratings as rt
from cartwise.session import complete_folders, cut_lineage, new_version, work_path
from cartwise.sources import exports
from cartwise.sources.tables import read_table, table_path


def raw(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


def table_folder(spark: SparkSession, tables_dir: str, name: str) -> str:
    """Folder with all versions of one stage table for the inputs in ``tables_dir``."""
    tag = hashlib.sha1(tables_dir.rstrip("/").encode()).hexdigest()[:10]
    return work_path(spark, f"tables-{tag}", name)


def output_path(spark: SparkSession, tables_dir: str, name: str) -> str:
    """A new folder for one run's version of a stage table."""
    return new_version(table_folder(spark, tables_dir, name))


def _input_version(spark: SparkSession, tables_dir: str, name: str) -> str:
    """A short name for the present files of an input table: their names, sizes and
    times.  File contents aren't read."""
    files = spark.read.format("binaryFile").load(table_path(tables_dir, name)).select(
        F.xxhash64("path", "length", "modificationTime").alias("file"))
    found = files.agg(F.count("file").alias("n"), F.bit_xor("file").alias("digest")).first()
    return f"{found['n']}-{(found['digest'] or 0) & (1 << 64) - 1:016x}"


def sales_lines_path(spark: SparkSession, tables_dir: str) -> str:
    """Folder for the clean sales lines loaded from the exports as they are now."""
    return table_folder(spark, tables_dir, f"sales_lines/{_input_version(spark, tables_dir, 'bill_lines')}")


def load_sales_lines(spark: SparkSession, tables_dir: str) -> str:
    """Load the exports and return the folder of the stored lines."""
    path = new_version(sales_lines_path(spark, tables_dir))
    exports.write_sales_table(exports.clean_sales_lines(raw(spark, tables_dir, "bill_lines")), path)
    return path


def sales_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean sales lines of the current layout.

    They are loaded once for all jobs.  A change to the exports gives the table
    another name, so that a stale one is never read.
    """
    loaded = complete_folders(spark, f"{sales_lines_path(spark, tables_dir)}/*")
    return exports.read_sales_table(spark, loaded[-1] if loaded else load_sales_lines(spark, tables_dir))


def legacy_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return exports.clean_legacy_lines(raw(spark, tables_dir, "legacy_bill_lines"))


def product_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The merged history with product codes and one spelling per name.

    Stored once for all jobs, under a name that follows the files of both inputs.
    """
    version = "-".join(_input_version(spark, tables_dir, t) for t in ("bill_lines", "legacy_bill_lines"))
    folder = table_folder(spark, tables_dir, f"product_lines/{version}")
    stored = complete_folders(spark, f"{folder}/*/conformed")
    if not stored:
        path = new_version(folder)
        code = ["material_code"]
        merged = exports.merge_sales_history(
            exports.clean_sales_lines(raw(spark, tables_dir, "bill_lines"), code),
            exports.clean_legacy_lines(raw(spark, tables_dir, "legacy_bill_lines"), code), code)
        exports.write_table(merged, f"{path}/merged")
        exports.write_table(products.conform_names(spark.read.parquet(f"{path}/merged")), f"{path}/conformed")
        stored = [f"{path}/conformed"]
    return spark.read.parquet(stored[-1])


def card_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return raw(spark, tables_dir, "card_clusters")


def item_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return inter.card_item_frequency(sales_lines(spark, tables_dir))


def interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return inter.segment_interactions(item_frequency(spark, tables_dir),
                                      card_clusters(spark, tables_dir))


def stored_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The interactions, written as a stage table with a folder for each segment."""
    path = output_path(spark, tables_dir, "interactions")
    found = interactions(spark, tables_dir)
    exports.write_table(found, path, partition_by=["segment"])
    return spark.read.schema(found.schema).parquet(path).select(*found.columns)


def active(spark: SparkSession, tables_dir: str) -> DataFrame:
    return inter.active_interactions(item_frequency(spark, tables_dir),
                                     card_clusters(spark, tables_dir))


def ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quartile ratings of active pairs (rating may be null)."""
    return rt.quartile_ratings(active(spark, tables_dir))


def ratings_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quartile ratings materialised once in the checkpoint folder, for jobs
    that read them many times (model fits, splits, candidates)."""
    return cut_lineage(ratings(spark, tables_dir))
