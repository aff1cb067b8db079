"""Ordered scans over keyed event sequences, distributed by time chunks.

The detectors walk each key's events in order (readings of a junction, reports of
a route) and carry a small state from one event to the next: a streak length, or
the time a condition started.  Both are *runs*: maximal sequences of events
between "break" events.

A window partitioned only by the key would send a whole key to one task, and one
route may carry a tenth or more of all reports.  Here each key's events are cut
into time chunks instead.  Each chunk is scanned on its own (a window partitioned
by key and chunk), and a tiny per-chunk summary (one row per key and chunk) tells
each chunk which run is still open when it starts.  The summary's size depends on
the number of keys and the time span, not on how many events a key has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from citystream.functions.columns import epoch_seconds


def null_safe_key(col: Column | str) -> Column:
    """A never-null text key that keeps null apart from every string value.

    Equi-joins and hash partitioning on this column treat a null id as one more
    key, without the null-safe join rewrite that would hide the partitioning.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(F.concat(F.lit("v:"), c), F.lit("null"))


def time_chunk(ts: Column | str, seconds: int) -> Column:
    """Epoch-aligned chunk number of a timestamp."""
    return F.floor(epoch_seconds(ts) / F.lit(float(seconds))).cast("long")


def run_scan(
    df: DataFrame,
    keys: list[str],
    chunk: str,
    order: list[str],
    breaks: Column,
    start_value: str,
) -> DataFrame:
    """Positions of events within runs of non-break events, per key.

    ``order`` must sort each key's events totally, and ``chunk`` must never
    decrease along that order.  Adds:

    * ``run_pos``: 0 for a break event; otherwise the 1-based position of the
      event in its run (the run's length so far).
    * ``run_start``: null for a break event; otherwise ``start_value`` of the
      run's first event.
    """
    part = [*keys, chunk]
    w = Window.partitionBy(*part).orderBy(*order)
    w_all = Window.partitionBy(*part)
    staged = (
        df.withColumn("__brk", breaks.cast("boolean"))
        .withColumn("__brk_n", F.col("__brk").cast("int"))
        .withColumn("__lrun", F.sum("__brk_n").over(w.rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("__nbrk", F.sum("__brk_n").over(w_all))
    )
    w_run = Window.partitionBy(*part, "__lrun").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    scanned = (
        staged.withColumn(
            "__lpos",
            F.when(~F.col("__brk"), F.row_number().over(w_run) - F.when(F.col("__lrun") > 0, 1).otherwise(0)),
        ).withColumn(
            "__lstart", F.first(F.when(~F.col("__brk"), F.col(start_value)), ignorenulls=True).over(w_run)
        )
    )
    tail = (F.col("__lrun") == F.col("__nbrk")) & ~F.col("__brk")
    summary = scanned.groupBy(*part).agg(
        (F.max("__brk_n") > 0).alias("__has_brk"),
        F.sum(F.when(tail, 1).otherwise(0)).alias("__tail_len"),
        F.min_by(F.when(tail, F.col(start_value)), F.when(tail, F.struct(*order))).alias("__tail_start"),
    )
    wk = Window.partitionBy(*keys).orderBy(chunk)
    summary = summary.withColumn(
        "__seg", F.sum(F.col("__has_brk").cast("int")).over(wk.rowsBetween(Window.unboundedPreceding, 0))
    )
    ws = Window.partitionBy(*keys, "__seg").orderBy(chunk).rowsBetween(Window.unboundedPreceding, 0)
    summary = summary.withColumn("__open_len", F.sum("__tail_len").over(ws)).withColumn(
        "__open_start",
        F.first(F.when(F.col("__tail_len") > 0, F.col("__tail_start")), ignorenulls=True).over(ws),
    )
    carry = summary.select(
        *part,
        F.coalesce(F.lag("__open_len").over(wk), F.lit(0)).alias("__carry_len"),
        F.lag("__open_start").over(wk).alias("__carry_start"),
    )
    joined = scanned.join(carry, on=part, how="left")
    in_first_run = F.col("__lrun") == 0
    carry_len = F.coalesce(F.col("__carry_len"), F.lit(0))
    run_pos = F.when(F.col("__brk"), F.lit(0)).when(in_first_run, carry_len + F.col("__lpos")).otherwise(F.col("__lpos"))
    run_start = F.when(F.col("__brk"), F.lit(None)).when(
        in_first_run & (carry_len > 0), F.col("__carry_start")
    ).otherwise(F.col("__lstart"))
    out = joined.withColumn("run_pos", run_pos.cast("int")).withColumn("run_start", run_start)
    return out.drop(*[c for c in out.columns if c.startswith("__")])


def last_before(df: DataFrame, keys: list[str], chunk: str, order: list[str], value: Column, out: str) -> DataFrame:
    """Adds ``out``: the latest non-null ``value`` among the earlier rows of the key.

    ``order`` and ``chunk`` are those of :func:`run_scan`; only one row per key and
    chunk is looked at across chunks.
    """
    part = [*keys, chunk]
    earlier = Window.partitionBy(*part).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    local = df.withColumn("__value", value).withColumn(out, F.last("__value", ignorenulls=True).over(earlier))
    ends = local.groupBy(*part).agg(F.max_by("__value", F.when(F.col("__value").isNotNull(), F.struct(*order))).alias("__end"))
    earlier_chunks = Window.partitionBy(*keys).orderBy(chunk).rowsBetween(Window.unboundedPreceding, -1)
    carried = ends.select(*part, F.last("__end", ignorenulls=True).over(earlier_chunks).alias("__carried"))
    return local.join(carried, part, "left").withColumn(out, F.coalesce(out, "__carried")).drop("__value", "__carried")


def running_total(
    df: DataFrame, order: str, value: str, chunk: str, out: str, first_out: str | None = None
) -> DataFrame:
    """Cumulative sum of ``value`` along ``order`` over the whole table.

    Rows are summed within their chunk, and chunk totals are carried forward from
    a one-row-per-chunk table, so no single task sees every row.  With
    ``first_out`` the smallest ``order`` value of the whole table is added too.
    """
    w = Window.partitionBy(chunk).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    local = df.withColumn("__local", F.sum(value).over(w))
    totals = df.groupBy(chunk).agg(F.sum(value).alias("__chunk_total"), F.min(order).alias("__chunk_first"))
    wc = Window.orderBy(chunk)
    carried = totals.select(
        chunk,
        F.coalesce(F.sum("__chunk_total").over(wc.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias(
            "__before"
        ),
        F.min("__chunk_first").over(wc.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias(
            "__first"
        ),
    )
    result = (
        local.join(carried, on=chunk, how="left")
        .withColumn(out, F.col("__local") + F.col("__before"))
        .drop("__local", "__before")
    )
    if first_out:
        return result.withColumnRenamed("__first", first_out)
    return result.drop("__first")


def global_rank(df: DataFrame, keys: list[str], chunk: str, order: list[str], out: str = "rn") -> DataFrame:
    """1-based position of each row in its key's order, computed per time chunk.

    The row number inside a chunk plus the row count of the key's earlier chunks
    (from a one-row-per-chunk table) gives the position, without a window over a
    whole key.
    """
    part = [*keys, chunk]
    local = df.withColumn("__local_rn", F.row_number().over(Window.partitionBy(*part).orderBy(*order)))
    counts = df.groupBy(*part).agg(F.count(F.lit(1)).alias("__n"))
    wk = Window.partitionBy(*keys).orderBy(chunk).rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select(*part, F.coalesce(F.sum("__n").over(wk), F.lit(0)).alias("__before"))
    return (
        local.join(before, on=part, how="left")
        .withColumn(out, (F.col("__local_rn") + F.col("__before")).cast("long"))
        .drop("__local_rn", "__before")
    )


def neighbours(
    df: DataFrame, keys: list[str], rn: str, offsets: list[int], values: list[str]
) -> DataFrame:
    """Values of the rows ``offsets`` positions away in each key's order.

    Adds ``<value>_<k>`` for every offset k (``m1`` for -1, ``p2`` for +2); null
    where no such row exists.  Each row is copied once per offset and joined on
    (key, position), so a long sequence never lands in one task: the join keys
    are unique per row.
    """
    copies = df.select(
        *keys,
        F.explode(F.array(*[F.lit(k) for k in offsets])).alias("__off"),
        F.col(rn).alias("__src_rn"),
        *[F.col(v).alias(f"__v_{v}") for v in values],
    ).withColumn("__dst_rn", F.col("__src_rn") - F.col("__off"))
    tag = {k: (f"m{-k}" if k < 0 else f"p{k}") for k in offsets}
    pivoted = copies.groupBy(*keys, "__dst_rn").agg(
        *[
            F.max(F.when(F.col("__off") == k, F.col(f"__v_{v}"))).alias(f"{v}_{tag[k]}")
            for k in offsets
            for v in values
        ],
        *[F.max(F.when(F.col("__off") == k, F.lit(True))).alias(f"__has_{tag[k]}") for k in offsets],
    )
    joined = df.join(pivoted.withColumnRenamed("__dst_rn", rn), on=[*keys, rn], how="left")
    for k in offsets:
        joined = joined.withColumn(f"has_{tag[k]}", F.coalesce(F.col(f"__has_{tag[k]}"), F.lit(False))).drop(
            f"__has_{tag[k]}"
        )
    return joined
