"""Parquet tables of a warehouse folder, read whole or as a stream of files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The parquet table ``name`` of ``folder``."""
    return spark.read.parquet(table_path(folder, name))


def write_table(table: DataFrame, folder: str, name: str) -> DataFrame:
    """``table`` stored as the new parquet table ``name`` of ``folder``, and read back."""
    path = table_path(folder, name)
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


def read_table_stream(spark: SparkSession, folder: str, name: str, schema: StructType | None = None,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Table ``name`` of ``folder`` read as a stream of parquet files with a fixed schema.

    The table may be one file or a folder of files; new files are picked up
    as they land.
    """
    path = table_path(folder, name)
    if schema is None:
        schema = spark.read.parquet(path).schema
    return read_parquet_stream(spark, path, schema, max_files_per_trigger)


def read_parquet_stream(spark: SparkSession, path: str, schema: StructType,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files at ``path`` (a file or a folder) as a stream with a fixed schema."""
    # A file source lists a folder or a glob; a bracket glob on the last
    # character also matches a table stored as a single file.
    stripped = path.rstrip("/")
    glob = f"{stripped[:-1]}[{stripped[-1]}]"
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(glob)
