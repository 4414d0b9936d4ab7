"""Spark session configuration, checkpoint and scratch directories, and concurrent execution of actions."""

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

import pyarrow as pa
from pyspark import SparkConf, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sitecast.errors import SitecastError

Item = TypeVar("Item")
Result = TypeVar("Result")

RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Let AQE split skewed join partitions, even if that adds a shuffle downstream.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Replicated rows compress well and spatial joins fan out, so skew matters well below the default threshold.
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Iterative jobs reuse more generated classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

_MAX_CONCURRENT_ACTIONS = 10
_checkpoint_dir_lock = threading.Lock()


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session with the recommended settings, overridden by ``settings``."""
    conf = SparkConf().setAll(
        list({**RECOMMENDED_SETTINGS, **(settings or {})}.items())
    )
    return SparkSession.builder.appName("sitecast").config(conf=conf).getOrCreate()


def local_settings(cores: int) -> dict[str, str]:
    """Return Spark settings tuned for small datasets in local mode."""
    return {
        "spark.master": f"local[{cores}]",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:+UseTransparentHugePages",
        "spark.sql.shuffle.partitions": str(cores),
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
        # Listing local files on the driver is faster than launching a partition discovery job.
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "4096",
        "spark.ui.showConsoleProgress": "false",
    }


def shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may go without that setting; it gets a temporary folder of its own.
    """
    sc = spark.sparkContext
    with _checkpoint_dir_lock:
        checkpoint_dir = (
            spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
        )
        if checkpoint_dir is None:
            if sc.master.partition("[")[0] != "local":
                raise SitecastError(
                    "Set spark.checkpoint.dir to a folder that all executors share"
                )
            checkpoint_dir = tempfile.mkdtemp(prefix="sitecast-")
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def scratch_folder(spark: SparkSession) -> str:
    """Return a unique scratch path under the shared directory."""
    return f"{shared_folder(spark)}/scratch-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory so that they survive executor loss."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def without_size_estimate(rows: DataFrame) -> DataFrame:
    """Reset the size estimate of a checkpointed DataFrame for use in iterative self-joins.

    A checkpoint inherits its plan's size estimate, and a join's estimate is the product of its inputs' estimates.
    The number of digits therefore multiplies on each iteration, until the estimate alone exhausts driver memory.
    """
    spark = rows.sparkSession
    return DataFrame(
        spark._jsparkSession.createDataFrame(rows._jdf.javaRDD(), rows._jdf.schema()),
        spark,
    )


def small_frame(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame, such as a job summary, via Arrow so that reading it needs no Python worker."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def cache_capacity(spark: SparkSession) -> int:
    """Return a lower bound on the total storage memory of the current executors, in bytes."""
    status_iter = (
        spark.sparkContext._jsc.sc().getExecutorMemoryStatus().valuesIterator()
    )
    max_memory = []
    while status_iter.hasNext():
        max_memory.append(status_iter.next()._1())
    # The driver is included and may be the largest entry, but it only caches data in local mode.
    return sum(max_memory) - max(max_memory) or max_memory[0]


def run_in_parallel(
    spark: SparkSession,
    fn: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = _MAX_CONCURRENT_ACTIONS,
) -> list[Result]:
    """Run independent Spark actions concurrently so that straggler tasks do not leave the cluster idle."""
    with ThreadPoolExecutor(min(max_workers, _MAX_CONCURRENT_ACTIONS)) as pool:
        # Wrapping per item gives each action its own copy of the caller's job properties.
        futures = [
            pool.submit(inheritable_thread_target(spark)(fn), item) for item in items
        ]
        return [future.result() for future in futures]
