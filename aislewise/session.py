"""Spark session setup and fault-tolerant checkpointing and caching of intermediate results."""

import atexit
import shutil
import tempfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
_MIN_BYTES_PER_TASK = 1 << 20
_UNKNOWN_BYTES = (1 << 63) - 1

SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession with the recommended configuration. Jobs also run on any other session."""
    builder = SparkSession.builder.appName("aislewise").config(
        map={**SPARK_CONF, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the folder that all executors can reach, as named by ``spark.checkpoint.dir``.

    A single-machine session may leave it unset and gets a temporary folder, which is removed when the
    program ends. A cluster may not.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if sc.master != "local" and not sc.master.startswith("local["):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="aislewise-")
        atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def materialize(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to shared storage so that later reads survive executor loss.

    A small result with many partitions is coalesced on read, similar to a scan of small files.
    """
    spark = frame.sparkSession
    get_checkpoint_dir(spark)
    checkpointed = frame.checkpoint()
    parallelism = spark.sparkContext.defaultParallelism
    plan = checkpointed._jdf.queryExecution().logical()
    rdd = plan.rdd()
    # A checkpoint inherits its source's size estimate, and every join multiplies these estimates. In iterative jobs
    # their digit count grows exponentially until planning takes longer than execution, so drop meaningless estimates.
    if plan.stats().sizeInBytes() > _UNKNOWN_BYTES:
        checkpointed = DataFrame(
            spark._jsparkSession.internalCreateDataFrame(
                rdd, checkpointed._jdf.schema(), False
            ),
            spark,
        )
    if rdd.getNumPartitions() <= parallelism:
        return checkpointed
    path = spark._jvm.org.apache.hadoop.fs.Path(rdd.getCheckpointFile().get())
    size_bytes = (
        path.getFileSystem(spark._jsc.hadoopConfiguration())
        .getContentSummary(path)
        .getLength()
    )
    return checkpointed.coalesce(max(parallelism, size_bytes // _MIN_BYTES_PER_TASK))


def materialize_and_release(frame: DataFrame) -> DataFrame:
    """Materialize a DataFrame, then delete its shuffle files without waiting for garbage collection."""
    checkpointed = materialize(frame)
    frame._jdf.queryExecution().toRdd().cleanShuffleDependencies(True)
    return checkpointed


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame to executor memory and disk within a ``with`` block. Lost blocks are recomputed."""
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()


def get_parallelism(spark: SparkSession) -> int:
    """Return the partition count for CPU-bound work whose input is too small for size-based partitioning."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def run_concurrently[T, R](
    spark: SparkSession, action: Callable[[T], R], items: Iterable[T], at_once: int = 8
) -> list[R]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(at_once) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]
