"""The stored ward energy history, and readings merged into it after the fact.

Each row is one window of one ward as :func:`citystream.operators.windows.ward_energy_summary`
defines it.  It also holds what a later merge needs: the number of power factors
behind the mean, and the number of the last batch that was merged into the row.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from citystream.operators.archive import folder_names, write_partitioned
from citystream.operators.sequence import null_safe_key
from citystream.operators.windows import ward_energy_summary
from citystream.session import materialize

FOLDERS = ["date", "ward_id"]
TOTALS = ["total_kwh_consumed", "avg_power_factor", "peak_voltage"]
HISTORY_SCHEMA = (
    StructType()
    .add("window_start", "string")
    .add("window_end", "string")
    .add("ward_id", "string")
    .add("total_kwh_consumed", "double")
    .add("avg_power_factor", "double")
    .add("peak_voltage", "double")
    .add("date", "string")
    .add("power_factors", "long")
    .add("merged", "long")
)


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """The history at ``path``, with its folder columns; no rows if nothing was stored yet."""
    schema = StructType([*HISTORY_SCHEMA.fields, *[StructField(f"{c}_is", StringType()) for c in FOLDERS]])
    try:
        return spark.read.schema(schema).option("basePath", path).parquet(path)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def merge_readings(readings: DataFrame, path: str, batch: int, size: str = "15 minutes") -> DataFrame:
    """Merge meter readings into the history at ``path`` and return the windows that they changed.

    Readings are reduced to their windows first.  Only the (date, ward) partitions
    that they touch are read and rewritten, each as a whole.  ``batch`` numbers the
    merges in rising order: a window that already has this batch, or a later one, stays
    as it is, so a merge that is repeated after a stop adds only what was still missing.
    The result has ``late_readings``, how many were merged, and ``stored_kwh``, the
    total before.  Readings without a time are ignored; exact copies must be gone.
    """
    spark = readings.sparkSession
    new = materialize(ward_energy_summary(readings, size, counts=True).withColumns(folder_names(FOLDERS)))
    touched = new.select(*[f"{c}_is" for c in FOLDERS]).distinct()
    stored = read_history(spark, path).join(touched, touched.columns, "left_semi")

    key = ["window_start", "__ward"]
    old = stored.select("window_start", null_safe_key("ward_id").alias("__ward"), F.struct(*HISTORY_SCHEMA.fieldNames()).alias("old"))
    new = new.select("window_start", null_safe_key("ward_id").alias("__ward"), F.struct(*[c for c in new.columns if not c.endswith("_is")]).alias("new"))
    both = old.join(new, key, "full")
    changes = F.col("new").isNotNull() & (F.coalesce("old.merged", F.lit(-1)) < batch)

    def total(name: str):
        """Of both parts; null only if neither has a value."""
        return F.coalesce(F.col(f"old.{name}") + F.col(f"new.{name}"), f"old.{name}", f"new.{name}")

    factors = F.coalesce("old.power_factors", F.lit(0)) + F.col("new.power_factors")
    weighed = [F.coalesce(F.col(f"{side}.avg_power_factor") * F.col(f"{side}.power_factors"), F.lit(0.0)) for side in ("old", "new")]
    merged = {
        "total_kwh_consumed": total("total_kwh_consumed"),
        "avg_power_factor": F.when(factors > 0, (weighed[0] + weighed[1]) / factors),
        "peak_voltage": F.greatest("old.peak_voltage", "new.peak_voltage"),
        "power_factors": factors,
        "merged": F.lit(batch).cast("long"),
    }
    same = {c: F.coalesce(f"old.{c}", f"new.{c}") for c in HISTORY_SCHEMA.fieldNames() if c not in merged}
    values = same | {c: F.when(changes, v).otherwise(F.col(f"old.{c}")) for c, v in merged.items()}
    rows = both.select(
        *[values[c].alias(c) for c in HISTORY_SCHEMA.fieldNames()],
        F.when(changes, F.col("new.readings")).alias("late_readings"),
        F.col("old.total_kwh_consumed").alias("stored_kwh"),
    )
    rows = materialize(rows)  # the partitions that it was read from are about to be replaced
    write_partitioned(rows.select(*HISTORY_SCHEMA.fieldNames()), path, FOLDERS)
    return rows.where("late_readings IS NOT NULL").select("window_start", "window_end", "ward_id", "date", "late_readings", "stored_kwh", *TOTALS)
