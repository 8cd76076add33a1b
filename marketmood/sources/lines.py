"""Read text files with line numbers, without sorting or shuffling the text.

One pass counts the lines in each file split, and a cumulative sum of those counts gives each split its line number
offset. The files must not change while they are in use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_or,
    col,
    collect_list,
    concat_ws,
    count,
    explode,
    expr,
    monotonically_increasing_id,
    sequence,
    sort_array,
    struct,
    substring_index,
)

from marketmood.operators.lookup import join_lookup
from marketmood.sources.files import require_paths
from marketmood.workspace import materialize


def read_chunks(spark: SparkSession, path: str, delimiter: str | None) -> DataFrame:
    """Read delimited binary chunks as ``piece``, with their ``split`` and an ``id`` that is sequential per split."""
    require_paths(spark, path)
    text_df = spark.read.text(path, lineSep=delimiter, recursiveFileLookup=True)
    split_key = concat_ws(
        " ", "_metadata.file_block_start", "_metadata.file_path"
    ).alias("split")
    chunks = _with_fixed_splits(
        text_df.select(split_key, col("value").cast("binary").alias("piece"))
    )
    return chunks.withColumn("id", monotonically_increasing_id())


def with_split_metadata(splits: DataFrame) -> DataFrame:
    """Add the ``file`` path and ``start`` byte offset parsed from each ``split`` key."""
    start = substring_index("split", " ", 1).cast("long")
    file = expr("substr(split, instr(split, ' ') + 1)")
    return splits.withColumns({"start": start, "file": file})


def read_numbered_lines(
    spark: SparkSession, path: str, delimiter: str | None = None
) -> DataFrame:
    """Read each line as ``text``, with its ``file``, 1-based ``line_number`` and an ``is_last`` flag.

    ``position`` is a 0-based index across all files in name order. Numbering is independent of how files are split.
    """
    chunks = read_chunks(spark, path, delimiter)
    counts = with_split_metadata(
        chunks.groupBy("split").agg(
            count("*").alias("size"), F.max("id").alias("last_id")
        )
    )
    # These windows are cheap: one narrow row per split, as many as Spark already lists to plan the scan.
    file_window = Window.partitionBy("file")
    global_window = Window.orderBy("file", "start")
    split_offsets = counts.select(
        "split",
        "file",
        (F.sum("size").over(file_window.orderBy("start")) - col("last_id")).alias(
            "to_number"
        ),
        F.sum("size").over(file_window).alias("lines"),
        (F.sum("size").over(global_window) - col("last_id") - 1).alias("to_position"),
    )
    return join_lookup(chunks, materialize(split_offsets), "split").selectExpr(
        "file",
        "id + to_number AS line_number",
        "id + to_number = lines AS is_last",
        "id + to_position AS position",
        "string(piece) AS text",
    )


def merge_lines(lines: DataFrame, spans: DataFrame, delimiter: str) -> DataFrame:
    """Concatenate the lines from each span's ``first`` to its ``last`` position. Only those lines are shuffled."""
    span_positions = materialize(
        spans.select("first", explode(sequence("first", "last")).alias("position"))
    )
    projected = lines.select("position", "file", "line_number", "is_last", "text")
    joined = join_lookup(projected, span_positions, "position", "left")
    text = array_join(
        sort_array(collect_list(struct("position", "text")))["text"], delimiter
    ).alias("text")
    grouped = joined.filter("first IS NOT NULL").groupBy("first", "file")
    merged = grouped.agg(
        F.min("line_number").alias("line_number"),
        bool_or("is_last").alias("is_last"),
        text,
    )
    return (
        joined.filter("first IS NULL")
        .drop("first")
        .unionByName(merged.withColumnRenamed("first", "position"))
    )


def _with_fixed_splits(df: DataFrame) -> DataFrame:
    """Pin file splits across passes. Spark sizes splits by available cores, which vary with the executor count."""
    spark = df.sparkSession
    return DataFrame(
        spark._jsparkSession.createDataFrame(df._jdf.javaRDD(), df._jdf.schema()), spark
    )
