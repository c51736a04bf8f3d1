"""Session settings and the shared work folder.

``build_session`` gives the settings every job in this package assumes (UTC,
adaptive execution with skew handling). ``work_dir`` resolves the shared folder
named by ``spark.checkpoint.dir``, where jobs keep streaming checkpoints,
state tables and quarantine tables.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs rely on. Adaptive execution re-plans joins at run time:
# a side whose materialized size is under the broadcast threshold is
# broadcast, anything larger stays a sort-merge join, and oversized
# partitions of a hot key are split.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


MB = 1 << 20


def scale_settings(
    input_bytes: int, cores: int, target_partition_mb: int = 256, max_shuffle_partitions: int = 100_000
) -> dict[str, str]:
    """Settings sized to the input: scan splits of about ``target_partition_mb``
    (a 100 TB input runs as ~400k scan tasks, not millions), shuffle
    partitions of the same size for a full shuffle of the input but capped,
    since map x reduce shuffle blocks grow quadratically; adaptive execution
    coalesces the partitions that partial aggregation leaves small and splits
    skewed ones. Streams get RocksDB state with changelog checkpoints."""
    partitions = min(max_shuffle_partitions, max(2 * cores, -(-input_bytes // (target_partition_mb * MB))))
    return {
        "spark.sql.files.maxPartitionBytes": str(target_partition_mb * MB),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_mb * MB),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.streaming.stateStore.providerClass": ROCKSDB_PROVIDER,
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    }


def build_session(app: str = "meridian", master: str | None = None, **conf: str) -> SparkSession:
    """Create or get a session with the package defaults; ``conf`` overrides them."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **conf}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job tables.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    Only a local-mode session without either gets a fresh private folder; a
    cluster session must name a shared folder, since executors on other
    hosts cannot see a machine-local one.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    try:
        sc = spark.sparkContext
    except Exception:
        # A Spark Connect session has no context: the setting must be given.
        if not base:
            raise RuntimeError("spark.checkpoint.dir must name a folder shared by the cluster")
        return base
    base = base or spark.conf.get(_PRIVATE_ROOT_CONF, None) or sc.getCheckpointDir()
    if not base:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a folder shared by the cluster")
        base = tempfile.mkdtemp(prefix="meridian-")
        # Remembered for the session: the context's own folder gets a random
        # sub-folder, so it cannot name the root on later calls.
        spark.conf.set(_PRIVATE_ROOT_CONF, base)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(base)
    return base


_PRIVATE_ROOT_CONF = "meridian.privateCheckpointRoot"


# Session setting naming the sub-folder of the checkpoint root that holds this
# package's checkpoints and tables; runs that must not share state (for
# example repeated timing runs of a stream) set their own.
WORKSPACE_CONF = "meridian.workspace"


def work_dir(spark: SparkSession, *parts: str) -> str:
    """A folder under the shared checkpoint root:
    ``<root>/<workspace, default "meridian">/<parts...>``."""
    workspace = spark.conf.get(WORKSPACE_CONF, None) or "meridian"
    return os.path.join(checkpoint_root(spark), workspace, *parts)


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder for the output of one run of ``job``. Runs never replace each
    other's tables, so what an earlier run returned stays readable."""
    return work_dir(spark, job, uuid.uuid4().hex)


def input_tag(*paths: str) -> str:
    """Short stable tag naming the inputs of a job, so state kept for one input
    folder is never mixed with another's."""
    digest = hashlib.sha1("\n".join(os.path.abspath(p) if "://" not in p else p for p in paths).encode())
    return digest.hexdigest()[:12]
