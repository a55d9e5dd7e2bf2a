"""Running word counts over text lines arriving as a stream of files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changeyard.functions import text
from changeyard.plans.words import TEXT_LINES_TABLE
from changeyard.sources.tables import read_table_stream
from changeyard.streaming.runner import run_available, use_rocksdb_state
from changeyard.streaming.sinks import BatchLog
from changeyard.workspace import run_folder

COUNT = T.StructType([T.StructField("word", T.StringType()), T.StructField("count", T.LongType())])


def running_counts(lines: DataFrame, text_col: str = "value") -> DataFrame:
    """Streaming counts per word; in update mode each micro-batch yields the words it changed."""
    return text.tokenize(lines, text_col).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def current_counts(published: DataFrame) -> DataFrame:
    """The latest published count of every word (counts never decrease)."""
    return published.groupBy("word").agg(F.max("count").alias("count"))


def word_count_stream_job(spark: SparkSession, folder: str, run: str | None = None) -> DataFrame:
    """Publish updated word counts after each micro-batch; return the counts after the last one."""
    use_rocksdb_state(spark)
    run = run or run_folder(spark, "word_count_stream")
    log = BatchLog(f"{run}/counts", COUNT)
    counts = running_counts(read_table_stream(spark, folder, TEXT_LINES_TABLE))
    run_available(counts.writeStream.outputMode("update").foreachBatch(log.writer())
                  .option("checkpointLocation", f"{run}/checkpoints/words"))
    return current_counts(log.read(spark))
