"""Session settings and the shared scratch location.

The warehouse relies on three session facts: timestamps are instants shown
in UTC, adaptive execution re-plans joins at runtime (broadcast when a side
turns out small, split skewed partitions otherwise), and a shared folder is
available for tables a job writes and for cutting long lineage.
"""

from __future__ import annotations

import math
import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every warehouse session needs; cluster launchers may pass them too.
WAREHOUSE_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # a payload that repeats a key is still an object; its last value counts
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.localShuffleReader.enabled": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(128 << 20),
    "spark.sql.files.maxPartitionBytes": str(128 << 20),
}

# Bytes of input per initial shuffle partition; adaptive execution coalesces below this.
SHUFFLE_BYTES_PER_PARTITION = 256 << 20


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the warehouse operators assume."""
    for key, value in WAREHOUSE_CONF.items():
        spark.conf.set(key, value)
    return spark


def shuffle_partitions_for(input_bytes: int, cores: int) -> int:
    """Initial shuffle partitions for a job reading ``input_bytes``: at least two per core,
    and enough that no partition starts above ``SHUFFLE_BYTES_PER_PARTITION``."""
    return max(2 * cores, math.ceil(input_bytes / SHUFFLE_BYTES_PER_PARTITION))


def size_shuffles(spark: SparkSession, input_bytes: int) -> int:
    """Set the session's shuffle width from the size of what the next jobs read.

    Adaptive execution merges small partitions after each shuffle, so the
    width only has to be large enough for the biggest stage; a fixed default
    (200) would put hundreds of gigabytes in one task at the target scale.
    """
    n = shuffle_partitions_for(input_bytes, spark.sparkContext.defaultParallelism)
    spark.conf.set("spark.sql.shuffle.partitions", str(n))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.initialPartitionNum", str(n))
    return n


def build_session(master: str | None = None, app_name: str = "strata",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create (or reuse) a session with the warehouse settings and no web UI."""
    builder = (SparkSession.builder.appName(app_name).config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false"))
    if master:
        builder = builder.master(master)
    for key, value in WAREHOUSE_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    return configure(spark)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    On a cluster this must be set by whoever launches the job, because every
    executor and a restarted driver must see it. Only a single-machine
    (``local``) session may fall back to a fresh folder of its own.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        if not (sc.master or "").startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; a cluster job needs a shared folder for "
                "the tables it writes")
        root = tempfile.mkdtemp(prefix="strata-")
        sc.setCheckpointDir(root)
        root = sc.getCheckpointDir() or root
    return root


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder under the shared root for one run's tables."""
    path = os.path.join(checkpoint_root(spark), "strata-runs", f"{label}-{uuid.uuid4().hex[:12]}")
    return path
