"""Where jobs keep durable intermediate and output data.

The library never changes how the caller's session executes queries. Jobs
that must write (tables, stream checkpoints, lineage cuts) use the shared
folder the cluster names in ``spark.checkpoint.dir``; only a local session
without one gets a fresh folder of its own.
"""

from __future__ import annotations

import posixpath
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are designed for; apply them when building a session.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # Raster rows carry whole files; keep Arrow batches to a few files.
    "spark.sql.execution.arrow.maxRecordsPerBatch": "64",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(64 << 20),
    "spark.ui.enabled": "false",
}


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, made on local sessions
    when none is configured."""
    try:
        sc = spark.sparkContext
    except Exception:
        # Sessions without a local SparkContext (Spark Connect) must name it.
        configured = spark.conf.get("spark.checkpoint.dir", None)
        if not configured:
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder shared by all executors"
            )
        configured = tempfile.mkdtemp(prefix="stormlake-ckpt-")
    sc.setCheckpointDir(configured)
    return (sc.getCheckpointDir() or configured).rstrip("/")


def parallelism(spark: SparkSession, default: int = 8) -> int:
    """Default task parallelism of the session."""
    try:
        return max(1, spark.sparkContext.defaultParallelism)
    except Exception:
        return int(spark.conf.get("spark.default.parallelism", str(default)))


def run_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh folder for one run's outputs under the shared checkpoint folder."""
    return posixpath.join(
        checkpoint_root(spark), "stormlake", f"{purpose}-{uuid.uuid4().hex[:12]}"
    )


def table_path(data_dir: str, name: str) -> str:
    return posixpath.join(data_dir.rstrip("/"), f"{name}.parquet")
