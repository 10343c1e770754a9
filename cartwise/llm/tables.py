"""Reading inputs and storing intermediate tables on shared storage."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwise.session import discard, stored

__all__ = ["discard", "put_back", "read", "set_aside", "stored"]


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def set_aside(df: DataFrame, *used: str) -> DataFrame:
    """The ``used`` columns, and all others within one named ``others``, so that no
    name in the data clashes with those that a job adds."""
    others = [F.col(f"`{name}`").alias(f"c{at}") for at, name in enumerate(df.columns) if name not in used]
    return df.select(*used, F.struct(F.lit(0).alias("c"), *others).alias("others"))


def put_back(columns: list[str], *used: str) -> list[Column]:
    """The ``columns`` that a table had before ``set_aside``, in their order."""
    return [F.col(name) if name in used else F.col("others")[f"c{at}"].alias(name)
            for at, name in enumerate(columns)]
