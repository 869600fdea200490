"""Session construction and the shared work folder.

Jobs that cut lineage or keep streaming progress write below the folder that the
cluster names in ``spark.checkpoint.dir``.  It must be a shared file system
path (HDFS, object store, NFS) so that any executor and a restarted driver can
read what another one wrote.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "rillet", **conf: str) -> SparkSession:
    """Create or reuse a session with UTC time and adaptive execution on."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def scale_conf(input_bytes: int, total_cores: int, target_partition_bytes: int = 256 << 20) -> dict[str, str]:
    """Settings that size partitions for a given input and cluster.

    Scans are split into ``target_partition_bytes`` pieces.  Shuffles start with
    enough partitions that each holds about one scan split's worth even if a
    stage shuffles all its input (at least two per core),
    and adaptive execution then merges small partitions up to the same size and
    splits skewed ones, so a hot key's partition doesn't stall a join.
    """
    by_size = -(-input_bytes // target_partition_bytes)
    initial = max(by_size, 2 * total_cores)
    size = str(target_partition_bytes)
    return {
        "spark.sql.files.maxPartitionBytes": size,
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(initial),
        "spark.sql.shuffle.partitions": str(initial),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": size,
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(4 * target_partition_bytes),
    }


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Read from ``spark.checkpoint.dir``; a directory set on the context with
    ``setCheckpointDir`` is accepted too.  Without either it is a folder in the
    warehouse, which all executors share as well.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_work"


def run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder below the work folder for one run of one job."""
    return f"{work_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"
