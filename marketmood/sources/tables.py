"""Read and write named tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketmood.schemas import INPUT_TABLE_SCHEMAS, require_columns
from marketmood.sources.csv_files import read_csv
from marketmood.sources.files import exists


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a named table, which may be a single Parquet file or a directory."""
    return f"{data_dir}/{name}.parquet"


def has_table(spark: SparkSession, data_dir: str, name: str) -> bool:
    """Return whether the named table exists as Parquet in ``data_dir``."""
    return exists(spark, table_path(data_dir, name))


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a known input table from Parquet, falling back to ``<name>.csv``, and validate its columns."""
    if not has_table(spark, data_dir, name):
        csv_path = f"{data_dir}/{name}.csv"
        if not exists(spark, csv_path):
            raise FileNotFoundError(
                f"Input not found: {table_path(data_dir, name)} or {csv_path}"
            )
        return read_csv(spark, csv_path, INPUT_TABLE_SCHEMAS[name])
    df = spark.read.parquet(table_path(data_dir, name))
    require_columns(df.columns, INPUT_TABLE_SCHEMAS[name].names, f"Table {name}")
    return df


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the Parquet table at ``path`` and return a DataFrame that reads it back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
