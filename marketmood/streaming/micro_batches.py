"""Shared helpers for streaming Parquet files from a source directory into a stored table."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from marketmood.incremental.table import StoredTable


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger settings. Without an ``interval`` (e.g. ``"1 minute"``), the query processes available data and stops."""

    files_per_batch: int = 1_000
    interval: str | None = None


AVAILABLE_NOW = TriggerConfig()


def read_parquet_stream(
    spark: SparkSession, source_dir: str, schema: StructType, trigger: TriggerConfig
) -> DataFrame:
    """Stream Parquet files from ``source_dir`` and its subdirectories."""
    options = {
        "maxFilesPerTrigger": trigger.files_per_batch,
        "recursiveFileLookup": True,
    }
    return spark.readStream.schema(schema).options(**options).parquet(source_dir)


def start_foreach_batch(
    table: StoredTable,
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    trigger: TriggerConfig,
) -> StreamingQuery:
    """Call ``process_batch(batch_df, batch_id)`` for each micro-batch; it must commit that batch ID to ``table``.

    The checkpoint is stored in the table's directory to keep batch IDs and commits consistent. After a restart, Spark
    replays the last unfinished batch, and the table skips it if it was already committed. The table holds all state,
    so nothing accumulates in Spark's state store.
    """
    writer = stream.writeStream.option("checkpointLocation", f"{table.path}/checkpoint")
    triggered_writer = (
        writer.trigger(processingTime=trigger.interval)
        if trigger.interval
        else writer.trigger(availableNow=True)
    )
    return triggered_writer.foreachBatch(process_batch).start()
