"""Session helpers: a local session for trying the library, and the shared
scratch folder for jobs that write intermediate tables."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def local_session(cores: int = 8, memory: str = "8g") -> SparkSession:
    """A local session tuned for small traces: few shuffle partitions, adaptive
    execution, UTC time and no web UI."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("tracelens")
        .config("spark.sql.shuffle.partitions", str(cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", memory)
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in `spark.checkpoint.dir`.

    On a local master with no setting, a fresh temporary folder is created and
    registered; on a cluster the setting is required, because a machine-local
    folder is not visible to the other executors.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    root = tempfile.mkdtemp(prefix="tracelens-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir() or root


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder path under the checkpoint root for one run."""
    return os.path.join(checkpoint_root(spark), "tracelens", f"{purpose}-{uuid.uuid4().hex[:12]}")


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Write `df` once as Parquet under the checkpoint root and read it back.

    This cuts the lineage like `checkpoint()` but computes the plan only once
    (an RDD checkpoint runs it a second time to write it), and the stored table
    survives the loss of any executor.
    """
    return materialize_at(df, scratch_dir(df.sparkSession, purpose))


def materialize_at(df: DataFrame, path: str) -> DataFrame:
    """Write `df` as Parquet at the new folder `path` and read it back with
    its known schema (no footer-reading job)."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_written(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a table that this library writes at `path`. It is empty if nothing
    was written there yet, or only empty batches; other errors are raised."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder this process created under the checkpoint root."""
    root = checkpoint_root(spark).rstrip("/")
    if not path.startswith(root + "/tracelens/"):
        raise ValueError(f"refusing to delete {path}: not a scratch folder of this library")
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(p, True)
