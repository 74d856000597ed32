"""Session helpers: building a session for local runs and locating the shared work folder."""

from __future__ import annotations

import hashlib
import tempfile

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.showConsoleProgress": "false",
    # Stream state (one row per task or delivered version) lives in RocksDB, off the JVM heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "peilnet",
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with adaptive execution on and the UI off."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``; jobs keep their state and snapshots below it.

    A session in local mode without the setting gets a fresh folder of its own (every task runs on this
    machine); on a cluster the setting is required, as only a shared folder survives a lost executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder every executor can reach")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="peilnet-"))
        root = spark.sparkContext.getCheckpointDir()
    return root.rstrip("/")


def job_folder(spark: SparkSession, job: str, *identity: str) -> str:
    """A stable folder for one job over one input, below the checkpoint root.

    The same job on the same input maps to the same folder, so a rerun resumes from its checkpoint
    instead of starting over.
    """
    digest = hashlib.sha1("\x1f".join(identity).encode("utf-8")).hexdigest()[:16]
    return f"{checkpoint_root(spark)}/peilnet/{job}/{digest}"


def materialize(df):
    """Cut a frame's lineage by a reliable checkpoint in the shared checkpoint folder, eagerly.

    Used where a result must not be recomputed after its inputs change, e.g. before appending to a table
    the frame was derived from.
    """
    spark = df.sparkSession
    context = spark.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(f"{checkpoint_root(spark)}/peilnet/rdd")
    return df.checkpoint(eager=True)
