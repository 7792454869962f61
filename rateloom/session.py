"""Session and work-folder helpers.

Jobs that materialise intermediate tables write them below the shared
folder named by ``spark.checkpoint.dir``. On a cluster that folder must be
set by the operator of the cluster; on a local master an unset folder is
replaced by a fresh temporary one so that notebooks and tests just work.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Temporary roots made for local sessions without a checkpoint folder,
# keyed by application id.
_LOCAL_ROOTS: dict[str, str] = {}


def build_session(master: str = "local[*]", app_name: str = "rateloom",
                  shuffle_partitions: int | None = None, **conf: str) -> SparkSession:
    """Create or return a session with the settings the jobs assume.

    Adaptive execution is on so that Spark coalesces small shuffle
    partitions and splits skewed join partitions at run time; the session
    time zone is pinned to UTC although no job depends on it.
    """
    builder = (
        SparkSession.builder.master(master).appName(app_name)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        # Streaming state (every distinct rating event for deduplication)
        # grows with the feed: keep it in RocksDB on local disk, not on the heap.
        .config("spark.sql.streaming.stateStore.providerClass",
                "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    )
    if shuffle_partitions is None and master.startswith("local"):
        shuffle_partitions = 8
    if shuffle_partitions:  # a cluster keeps the number it is set up with
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in conf.items():
        builder = builder.config(key.replace("__", "."), value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for materialised tables.

    Reads ``spark.checkpoint.dir`` from the session. When it is unset and
    the master is local, a new temporary folder is created and registered;
    on any other master an unset value is an error, because a folder local
    to one machine would not be visible to the executors.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    key = session_key(spark)
    if key not in _LOCAL_ROOTS:
        master = spark.conf.get("spark.master", "") or ""
        if not master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder shared by all executors")
        _LOCAL_ROOTS[key] = tempfile.mkdtemp(prefix="rateloom-")
        spark.sparkContext.setCheckpointDir(_LOCAL_ROOTS[key])
    return _LOCAL_ROOTS[key]


def session_key(spark: SparkSession) -> str:
    """An identifier of the Spark application behind ``spark``."""
    app = spark.conf.get("spark.app.id", None)
    return app or f"session-{id(spark)}"


def new_run_folder(spark: SparkSession, job: str) -> str:
    """A folder no earlier run has used, below the checkpoint root."""
    return f"{checkpoint_root(spark)}/rateloom/{job}-{uuid.uuid4().hex[:12]}"
