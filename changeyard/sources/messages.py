"""Change topics: message streams from Kafka or from landed message tables.

Both readers yield the fixed message schema ``topic, kafka_partition,
msg_offset, msg_key, value, broker_ts`` with key and value as text.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeyard import schemas as S
from changeyard.sources.tables import read_parquet_stream, read_table, table_path


def kafka_messages(spark: SparkSession, bootstrap_servers: str, topics: Sequence[str],
                   starting_offsets: str = "earliest", max_offsets_per_trigger: int | None = None,
                   options: dict[str, str] | None = None) -> DataFrame:
    """Topics read as a stream from Kafka, in the message schema.

    Needs the Spark Kafka connector on the classpath. ``maxOffsetsPerTrigger``
    bounds the size of a micro-batch, which bounds every per-batch join.
    """
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", ",".join(topics))
              .option("startingOffsets", starting_offsets)
              .option("failOnDataLoss", "true"))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.load().select(
        F.col("topic"), F.col("partition").alias("kafka_partition"), F.col("offset").alias("msg_offset"),
        F.col("key").cast("string").alias("msg_key"), F.col("value").cast("string").alias("value"),
        F.col("timestamp").alias("broker_ts"))


def landed_messages(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A landed message table read whole, in the message schema."""
    return read_table(spark, folder, name).select(*S.MESSAGE.names)


def landed_message_stream(spark: SparkSession, folder: str, name: str,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """A landed message table read as a stream of files, in the message schema."""
    return read_parquet_stream(spark, table_path(folder, name), S.MESSAGE, max_files_per_trigger)
