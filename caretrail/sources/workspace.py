"""Storage for intermediate results in a directory shared by all executors.

The directory is configured with ``spark.checkpoint.dir``. Unlike cached blocks or local files,
data written there survives executor loss.
"""

import tempfile
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from threading import Lock
from typing import TypeVar
from uuid import uuid4

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"
OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
MAX_CONCURRENT_JOBS = 8

# Default Parquet row group size, which a task buffers for each open file.
ROW_GROUP_BYTES = 128 * 1024 * 1024

Item = TypeVar("Item")
Result = TypeVar("Result")

_setup_lock = Lock()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the shared checkpoint directory, falling back to a temporary directory only in local mode."""
    sc = spark.sparkContext
    with _setup_lock:
        checkpoint_dir = (
            spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
        )
        if not checkpoint_dir:
            if sc.master.partition("[")[0] != "local":
                raise RuntimeError(
                    f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach"
                )
            checkpoint_dir = tempfile.mkdtemp(prefix="caretrail-")
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def new_output_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared directory for a job with no explicit output path."""
    return f"{get_shared_folder(spark).rstrip('/')}/{purpose}-{uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly write ``rows`` to a reliable checkpoint to avoid recomputation on repeated reads."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def stage(
    rows: DataFrame, purpose: str, reader: SparkSession | None = None
) -> DataFrame:
    """Materialize ``rows`` as Parquet so downstream reads get column pruning and predicate pushdown."""
    spark = reader or rows.sparkSession
    output_path = new_output_path(spark, purpose)
    rows.write.parquet(output_path)
    return spark.read.schema(rows.schema).parquet(output_path)


def stage_by_flags(
    rows: DataFrame, purpose: str, flag_cols: Sequence[str]
) -> DataFrame:
    """Stage ``rows`` as Parquet partitioned by a few boolean columns, so filters on them prune partitions.

    To avoid a sort, each task keeps one file open per flag combination. The default row group size is
    divided among those files so total buffer memory stays the same.
    """
    spark = rows.sparkSession
    num_combinations = 2 ** len(flag_cols)
    output_path = new_output_path(spark, purpose)
    previous_max_writers = spark.conf.get(OPEN_FILES_SETTING)
    spark.conf.set(
        OPEN_FILES_SETTING, num_combinations + 1
    )  # Spark falls back to sorting once the limit is reached
    try:
        rows.write.option(
            "parquet.block.size", ROW_GROUP_BYTES // num_combinations
        ).partitionBy(*flag_cols).parquet(output_path)
    finally:
        spark.conf.set(OPEN_FILES_SETTING, previous_max_writers)
    return spark.read.schema(rows.schema).parquet(output_path)


def submit_in_background(
    spark: SparkSession, job: Callable[..., Result], *args
) -> Future[Result]:
    """Run ``job`` in a background thread and return a future for its result or exception."""
    pool = ThreadPoolExecutor(1)
    future = pool.submit(inheritable_thread_target(spark)(job), *args)
    pool.shutdown(wait=False)
    return future


def run_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run independent Spark jobs concurrently so straggler tasks do not leave the cluster idle."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
    return [future.result() for future in futures]
