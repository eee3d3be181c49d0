"""Spark session configuration, shared temp storage, and materialization and partitioning helpers."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from reviewloom.sources.folders import get_hadoop_path

SPARK_CONF = {
    "spark.sql.session.timeZone": "UTC",
    # Spark's default Parquet timestamp type (INT96) does not support predicate pushdown.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Every micro-batch rebuilds the same plans; these two settings reduce that overhead.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
}

_SPLIT_BYTES = 128 << 20
_RUN_DIR_NAME = f"reviewloom-{uuid.uuid4().hex}"


def build_session(
    master: str | None = None, settings: dict | None = None
) -> SparkSession:
    """Build a session with the recommended config. `master` defaults to the spark-submit value."""
    builder = SparkSession.builder.appName("reviewloom").config(
        map=SPARK_CONF | (settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def temporary_settings(spark: SparkSession, settings: dict) -> Iterator[None]:
    """Override session settings and restore the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if sc.master.split("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="reviewloom-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def new_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in this run's shared temp directory, which is deleted on exit."""
    run_dir = f"{get_checkpoint_dir(spark).rstrip('/')}/{_RUN_DIR_NAME}"
    filesystem, path = get_hadoop_path(spark, run_dir)
    filesystem.mkdirs(path)
    filesystem.deleteOnExit(path)
    return f"{run_dir}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to shared storage so the result survives executor loss."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize_as_parquet(rows: DataFrame, output_dir: str | None = None) -> DataFrame:
    """Write a large DataFrame to a new Parquet directory (temp by default) and read it back."""
    spark = rows.sparkSession
    output_dir = output_dir or new_temp_path(spark, "table")
    rows.write.parquet(output_dir)
    return spark.read.schema(rows.schema).parquet(output_dir)


@contextmanager
def scratch_table(rows: DataFrame) -> Iterator[DataFrame]:
    """Yield the result of `materialize_as_parquet` and delete its files when the block exits."""
    spark = rows.sparkSession
    temp_dir = new_temp_path(spark, "table")
    try:
        yield materialize_as_parquet(rows, temp_dir)
    finally:
        filesystem, path = get_hadoop_path(spark, temp_dir)
        filesystem.delete(path, True)


def run_concurrently(
    spark: SparkSession, job: Callable, inputs: dict[str, DataFrame]
) -> None:
    """Run `job(name, df)` concurrently for all inputs to make use of idle cores.

    The jobs must be independent. Errors are raised only after all jobs have finished.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), *item)
            for item in inputs.items()
        ]
    for future in futures:
        future.result()


def get_parallelism(spark: SparkSession) -> int:
    """Return the task count for a CPU-bound stage: the larger of cores and shuffle partitions."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions", None) or 0)
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def repartition_if_needed(rows: DataFrame) -> DataFrame:
    """Repartition `rows` unless the input has enough files or bytes to use all cores."""
    spark = rows.sparkSession
    file_count = len(
        rows._jdf.inputFiles()
    )  # The public API would fetch every path from the JVM
    estimated_bytes = int(
        str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    if (
        max(file_count, estimated_bytes // _SPLIT_BYTES)
        >= spark.sparkContext.defaultParallelism
    ):
        return rows
    return rows.repartition(get_parallelism(spark))
