"""Session settings every job relies on."""

from __future__ import annotations

import os
import tempfile
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark.sql import SparkSession

# Settings that the operators assume: UTC wall clock for every date and hour
# bucket, adaptive execution to size shuffles and convert small joins at run
# time, skew-join splitting for hot machines, and JSON objects that repeat a key.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.variant.allowDuplicateKeys": "true",
}


def scale_settings(shuffle_bytes: int, partition_bytes: int = 256 << 20) -> dict[str, str]:
    """Partition sizes for a run whose largest shuffle moves about ``shuffle_bytes``.

    Scan splits and post-shuffle partitions target ``partition_bytes`` each, so
    a task's input fits an executor's memory share without spilling. The
    shuffle partition count is the upper bound adaptive execution starts from
    and coalesces down from; it is not a fixed fan-out. The largest shuffle is
    the readings' exchange on (machine, day): after column pruning it is a
    fraction of the raw input, which is what ``shuffle_bytes`` should estimate.
    """
    partitions = max(1, -(-int(shuffle_bytes) // int(partition_bytes)))
    return {
        "spark.sql.files.maxPartitionBytes": str(partition_bytes),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(partitions),
    }


def configure(spark: SparkSession, shuffle_bytes: int | None = None) -> SparkSession:
    """Apply the runtime settings the operators depend on to an existing session.

    With ``shuffle_bytes`` the partition sizes of ``scale_settings`` are applied too.
    """
    settings = dict(SESSION_SETTINGS)
    if shuffle_bytes is not None:
        settings.update(scale_settings(shuffle_bytes))
    for key, value in settings.items():
        spark.conf.set(key, value)
    return spark


def build_session(master: str = "local[*]", app_name: str = "thermospark", shuffle_partitions: int = 8) -> SparkSession:
    """A session for local runs and tests: UTC, AQE on, no web UI."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    )
    for key, value in SESSION_SETTINGS.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return configure(spark)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and staged tables.

    A cluster names it in ``spark.checkpoint.dir``; that setting always wins.
    Only a local session without it gets a fresh folder of its own.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    folder = tempfile.mkdtemp(prefix="thermospark-")
    spark.conf.set("spark.checkpoint.dir", folder)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(os.path.join(folder, "rdd"))
    return folder


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A new, unique sub-folder of the checkpoint root for one run of one job."""
    import uuid

    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df):
    """Checkpoint ``df`` eagerly into the shared checkpoint folder and return the checkpointed frame.

    Used where one intermediate result feeds two branches that would otherwise
    each recompute it (with their own shuffles); the checkpoint also survives
    the loss of the executors that computed it.
    """
    spark = df.sparkSession
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(f"{checkpoint_root(spark)}/rdd")
    return df.checkpoint(eager=True)


def new_run_folder(root: str) -> str:
    """A folder under ``root`` that no earlier run used: ``<root>/runs/<UTC time>-<random>``.

    Jobs write every output of a run there and never replace what a caller's
    path already holds.
    """
    import datetime as dt
    import uuid

    return f"{root.rstrip('/')}/runs/{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on whatever file system the session uses."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


def concurrently(tasks: dict[str, Callable[[], Any]], workers: int = 4) -> dict[str, Any]:
    """Run independent actions (each one or more Spark jobs) from a few threads and return their results.

    The jobs share the cluster's cores: a small one does not wait behind a
    large one, and the scheduler fills idle cores with the next job's tasks.
    A failure in any action is raised.
    """
    with ThreadPoolExecutor(max_workers=max(1, min(workers, len(tasks)))) as pool:
        futures = {name: pool.submit(task) for name, task in tasks.items()}
        return {name: fut.result() for name, fut in futures.items()}
