"""Session helpers: building a local session and cutting lineage reliably."""

from __future__ import annotations

import tempfile
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession


def local_session(cores: str = "*", shuffle_partitions: int = 8, app: str = "narrata") -> SparkSession:
    """A local session for development and tests (UI off, AQE on)."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names, set up if missing.

    On a cluster ``spark.checkpoint.dir`` names shared storage and is used as
    is (a cluster without it is an error). Only a local-mode session with
    nothing configured (a laptop or a test) gets a fresh local folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder on shared storage")
        configured = tempfile.mkdtemp(prefix="narrata-checkpoint-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the checkpoint folder and cut its lineage.

    Used where one intermediate result feeds several branches of a plan, so it
    is computed once, and where recomputing it after an executor loss would
    repeat a large shuffle. The output partitioning is kept, so later joins on
    the same keys do not shuffle it again.
    """
    checkpoint_dir(df.sparkSession)
    # Writing a checkpoint recomputes its input unless that input is cached;
    # the cache lives only until the checkpoint files exist.
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return cached.checkpoint(eager=True)
    finally:
        cached.unpersist()


def stored_columns(df: DataFrame) -> DataFrame:
    """``df`` as a Parquet table in a new folder under the checkpoint folder.

    For wide intermediate results of which most steps need a few small columns:
    each step then reads only its own.
    """
    path = f"{checkpoint_dir(df.sparkSession)}/columns-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
