"""Shared storage for intermediate results, and small helpers for running jobs."""

from __future__ import annotations

import atexit
import re
import shutil
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

CHECKPOINT_SETTING = "spark.checkpoint.dir"
MAX_CONCURRENT_JOBS = 5

Item = TypeVar("Item")
Result = TypeVar("Result")

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_setup_lock = threading.Lock()
_setting_lock = threading.Lock()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors, as configured by ``spark.checkpoint.dir``.

    The setting is optional only in local mode, which falls back to a temporary directory deleted on process exit.
    """
    sc = spark.sparkContext
    with _setup_lock:
        checkpoint_dir = (
            spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
        )
        if not checkpoint_dir:
            if not re.fullmatch(r"local(\[.*\])?", sc.master):
                raise RuntimeError(
                    f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
                )
            checkpoint_dir = _create_temporary_folder()
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def _create_temporary_folder() -> str:
    temp_dir = tempfile.mkdtemp(prefix="marketmood-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


def make_unique_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to the shared directory so that later jobs can reuse them even if executors are lost."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def _override_conf(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    with _setting_lock:
        previous_value = spark.conf.get(name)
        spark.conf.set(name, value)
        try:
            yield
        finally:
            spark.conf.set(name, previous_value)


def disable_adaptive_execution(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily disable adaptive query execution, which hides the output partitioning of caches and checkpoints."""
    return _override_conf(spark, "spark.sql.adaptive.enabled", "false")


def stored(rows: DataFrame, keep_partitioning: bool = False) -> DataFrame:
    """Checkpoint ``rows`` to the shared directory and let Spark clean up the upstream shuffle files immediately.

    Spark reads the cleanup setting from the session when a DataFrame is created, so it is enabled only for that step.
    With ``keep_partitioning``, the result can be grouped by its partition key without another shuffle.
    """
    with _override_conf(rows.sparkSession, _SHUFFLE_CLEANUP_SETTING, "true"):
        df_with_cleanup = rows.select("*")
    if keep_partitioning:
        with disable_adaptive_execution(rows.sparkSession):
            df_with_cleanup._jdf.queryExecution().executedPlan()
    return materialize(df_with_cleanup)


def prevent_filter_pushdown(rows: DataFrame) -> DataFrame:
    """Block filter pushdown past expensive columns, which Spark would otherwise recompute for each predicate."""
    return rows.selectExpr("inline(array(struct(*)))")


def repartition_across_cores(rows: DataFrame, key: str) -> DataFrame:
    """Repartition by ``key`` across all cores, ahead of work that is compute-heavy relative to its input size."""
    return rows.repartition(2 * rows.sparkSession.sparkContext.defaultParallelism, key)


def small_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from local rows, such as model parameters or report lines, without starting Python workers."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def run_concurrently(
    spark: SparkSession,
    job: Callable[[Item], Result],
    items: Iterable[Item],
    max_threads: int = MAX_CONCURRENT_JOBS,
) -> list[Result]:
    """Call ``job`` on each item in a thread pool so that independent Spark jobs share the cluster."""
    with ThreadPoolExecutor(max_threads) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        return [future.result() for future in futures]
