"""Helpers that several corpus operators use."""

from __future__ import annotations

from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changeyard.workspace import run_folder, ship_package

#: A word is a run of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the session's shared folder and read back.

    Cuts the lineage at data that survives a lost executor, and tells Spark
    the table's real size, by which it decides whether to broadcast it.
    """
    ship_package(df.sparkSession)
    folder = run_folder(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def word_count(text: Column) -> Column:
    """Number of words of ``text``; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def file_system(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system that holds ``uri`` and the path there, for a worker that reads or writes files itself."""
    if uri.startswith("file:"):
        uri = "/" + uri.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(uri)
