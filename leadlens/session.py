"""Session helpers: shared storage for checkpoints and stored tables.

Jobs that cut lineage or store a table for several consumers write under the
cluster's shared checkpoint folder (``spark.checkpoint.dir``). Only a local
session without that setting gets a private temporary folder.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``, registered with the context."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if configured:
        if current is None:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if current is not None:
        return current.rsplit("/", 1)[0]
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; a cluster needs a shared folder for checkpoints"
        )
    local = tempfile.mkdtemp(prefix="leadlens-checkpoints-")
    sc.setCheckpointDir(local)
    return local


def run_path(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run's output of ``name`` under the shared root."""
    return f"{checkpoint_root(spark)}/leadlens/{name}/{uuid.uuid4().hex}"


def table_path(spark: SparkSession, name: str, scope: str = "") -> str:
    """A stable folder for a table that reruns update in place.

    ``scope`` (for example the input folder) keeps tables built from
    different inputs apart.
    """
    tag = hashlib.sha1(scope.rstrip("/").encode("utf-8")).hexdigest()[:12]
    return f"{checkpoint_root(spark)}/leadlens/tables/{tag}/{name}"


def recommended_settings(input_bytes: int, cores: int, partition_bytes: int = 256 << 20) -> dict[str, str]:
    """Session settings sized for an input of ``input_bytes`` on ``cores`` executor cores.

    Shuffle partitions start at about one per ``partition_bytes`` of input (at
    least two per core) and adaptive execution merges small ones and splits
    skewed joins. Checkpoint files are removed once their data is no longer
    referenced.
    """
    shuffle = max(2 * cores, -(-input_bytes // partition_bytes))
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.shuffle.partitions": str(shuffle),
        "spark.sql.files.maxPartitionBytes": str(partition_bytes),
        "spark.sql.optimizer.nestedSchemaPruning.enabled": "true",
        "spark.sql.autoBroadcastJoinThreshold": str(64 << 20),
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    }
