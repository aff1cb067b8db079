"""Session settings every job relies on.

All times in the feeds are UTC, so the session time zone is pinned to UTC; window
bounds, dates and hour buckets are then independent of where the job runs.
Payload objects with a repeated field name keep the last value, as common JSON
readers do.
"""

from __future__ import annotations

import os
import tempfile
import zipfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings above to an existing session and return it."""
    for key, value in SESSION_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

# A micro-batch uploads only its own changes, and a write does not first look up its key to count rows.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def configure_streaming(spark: SparkSession) -> SparkSession:
    """:func:`configure` plus the RocksDB state store for stateful queries.

    Window, de-duplication and detector state then lives off the JVM heap and is
    checkpointed incrementally.  A provider the session already names is kept,
    since a checkpoint must be resumed with the provider that wrote it.  So are
    the session's own values of ``STATE_SETTINGS``.
    """
    configure(spark)
    for key, value in STATE_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    if not spark.conf.get("spark.sql.streaming.stateStore.providerClass", None):
        spark.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE)
    return spark


@contextmanager
def state_partitions(spark: SparkSession, most: int) -> Iterator[None]:
    """Streaming queries started inside keep their state in at most ``most`` partitions.

    A query takes the number of shuffle partitions from the session when it first starts
    and keeps it.  Each partition costs every micro-batch a task and a commit, however few
    its records.  The session's own setting is put back afterwards.
    """
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    spark.conf.set(key, str(min(int(before), most)))
    try:
        yield
    finally:
        spark.conf.set(key, before)


def get_session(
    app_name: str = "citystream",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """Build (or reuse) a session with the library's settings.

    On a cluster ``master`` stays ``None`` and the launcher decides.  The web UI is
    off: jobs are non-interactive.
    """
    builder = (
        SparkSession.builder.appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    if master:
        builder = builder.master(master)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    return configure(spark)


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for cutting lineage and for streaming checkpoints.

    A cluster names it in ``spark.checkpoint.dir``; that setting is always used
    when present.  Only a local session without one (a local run or a test) gets
    a fresh private folder, which is then registered with the session; on a
    cluster a missing setting is an error, because a folder on one machine is
    not visible to the executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder shared by the driver and all executors")
    local = tempfile.mkdtemp(prefix="citystream-ckpt-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir() or local


def scratch_path(spark: SparkSession, name: str) -> str:
    """A path under the shared checkpoint folder for a job's own output."""
    base = checkpoint_dir(spark)
    return os.path.join(base.rstrip("/"), name) if "://" not in base else base.rstrip("/") + "/" + name


_SHIPPED: set[str] = set()


def ship_library(spark: SparkSession) -> None:
    """Make this package importable in Python workers (for the stateful steps).

    The package is zipped once per Spark application and added with
    ``addPyFile``, which distributes it to every executor.
    """
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    import citystream

    package_dir = os.path.dirname(os.path.abspath(citystream.__file__))
    archive = os.path.join(tempfile.mkdtemp(prefix="citystream-lib-"), "citystream.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(root, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    sc.addPyFile(archive)
    _SHIPPED.add(sc.applicationId)


def materialize(df):
    """Write ``df`` to the shared checkpoint folder and continue from the written copy.

    Used where a costly intermediate result feeds several branches of one plan:
    the branches then read the checkpoint instead of recomputing it, and the
    lineage is cut, so a lost executor re-reads files instead of redoing the work.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
