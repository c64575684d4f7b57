"""Session-level helpers: where jobs may write, and how to read input tables."""

from __future__ import annotations

import logging
import os
import sys
import tempfile
import uuid

from pyspark import cloudpickle

from pyspark.sql import DataFrame, SparkSession

from clickfeed.sources import versions

log = logging.getLogger(__name__)

_CHECKPOINT_CONF = "spark.checkpoint.dir"


# Settings these jobs are designed for, to pass to spark-submit (--conf k=v) or the
# session builder.  Adaptive execution sizes shuffle partitions at run time and
# splits skewed join partitions; RocksDB keeps large streaming state off the heap.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for intermediate tables, streaming checkpoints and outputs.

    It is the folder the cluster names in ``spark.checkpoint.dir``.  When that is
    unset and Spark runs in local mode (tests, a laptop) a fresh folder is made and
    registered; on a cluster an unset setting is an error, because a machine-local
    folder would not be visible to other executors.
    """
    conf_dir = spark.conf.get(_CHECKPOINT_CONF, None)
    if conf_dir:
        return conf_dir.rstrip("/")
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"{_CHECKPOINT_CONF} is not set; point it at a shared folder (HDFS, S3, ...)")
    path = tempfile.mkdtemp(prefix="clickfeed-")
    log.warning("%s unset in local mode; using %s", _CHECKPOINT_CONF, path)
    sc.setCheckpointDir(path)
    return path


def run_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder below the shared folder for one run of job ``name``."""
    return f"{shared_dir(spark)}/clickfeed/{name}-{uuid.uuid4().hex}"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read input table ``name`` stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))


#: Rows that one task of a wide aggregation or window takes, so that its memory stays the same at any size.
ROWS_PER_TASK = 100_000


def tasks_for(stored: DataFrame) -> int:
    """The number of tasks to share the rows of a stored table, one for each core at least."""
    return max(stored.sparkSession.sparkContext.defaultParallelism, -(-stored.count() // ROWS_PER_TASK))


def spread(df: DataFrame, tasks: int | None, *keys: str) -> DataFrame:
    """``df`` dealt over ``tasks`` tasks by ``keys``; unchanged without a number."""
    return df.repartition(tasks, *keys) if tasks else df


def cut_lineage(df: DataFrame, name: str = "stage") -> DataFrame:
    """Write ``df`` once as a parquet table in the shared folder and read it back.

    The result has no lineage to recompute: lost executors re-read the files rather
    than re-running the plan.  Unlike an RDD checkpoint, the plan runs only once, and
    later reads get column pruning and filter pushdown.
    """
    spark = df.sparkSession
    path = run_dir(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)


def ship_with_tasks(module_name: str) -> None:
    """Serialize the Python functions of ``module_name`` by value.

    Pandas UDFs and ``mapInPandas`` functions defined in this package then run on
    executors that do not have the package installed.
    """
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on any file system Spark can reach (HDFS, S3, local)."""
    return versions.exists(spark, path)
