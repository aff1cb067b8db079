"""Partitioned Parquet history with idempotent reruns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def folder_names(by: list[str]) -> dict[str, Column]:
    """Partition columns for ``by``: ``<column>_is=:value``, or ``null``, since an empty text can't name a folder."""
    return {f"{c}_is": F.coalesce(F.concat(F.lit(":"), F.col(c).cast("string")), F.lit("null")) for c in by}


def write_partitioned(df: DataFrame, path: str, by: list[str]) -> str:
    """Write ``df`` as Parquet partitioned by ``by``, replacing only the partitions it holds.

    Dynamic partition overwrite makes a rerun, or a run after a partial earlier
    one, leave exactly one copy of each partition.  Folders are named by
    :func:`folder_names`; the columns themselves stay in the files, unchanged.
    """
    names = folder_names(by)
    keyed = df.withColumns(names)
    keyed.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*names).parquet(path)
    return path


def read_partitioned(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a partitioned dataset back with the schema it was written with."""
    df = spark.read.schema(schema).option("basePath", path).parquet(path)
    return df.select(*schema.fieldNames())
