"""Text files: lines in, delimited text and plain lines out."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

LINE = StructType([StructField("value", StringType())])


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Text files read one row per line, as ``value``."""
    return spark.read.text(path)


def read_line_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Text files landing in a folder read as a stream of lines, as ``value``. Only a line feed ends a line."""
    reader = spark.readStream.schema(LINE).option("lineSep", "\n")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.text(path)


def write_delimited(table: DataFrame, path: str, field_sep: str = " ", line_sep: str = "\n") -> None:
    """Write ``table`` as delimited text without header; fields are never quoted."""
    (table.write.mode("errorifexists").option("sep", field_sep).option("lineSep", line_sep)
     .option("header", "false").option("quote", "\u0000").option("escape", "\u0000")
     .option("emptyValue", "").csv(path))
