"""Order lines from text streams, and pairs of lines received close to each other.

Pairs are not found by a stream-stream join, whose state would have to keep
every line for as long as a late partner may come. Lines are stored by the hour
they were received instead. A micro-batch reads only the hours around its own
lines, so what it costs depends on the batch and not on all that ever arrived.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changeyard import schemas as S
from changeyard.functions import decode
from changeyard.sources.files import read_line_stream
from changeyard.streaming.runner import run_available
from changeyard.streaming.sinks import BatchLog

_LINE = T.StructType([T.StructField("line_id", T.LongType()), T.StructField("channel", T.StringType()), *S.ORDER.fields,
                      T.StructField("received_at", T.TimestampType()), T.StructField("hour", T.LongType())])
PAIR = T.StructType([T.StructField("a_line_id", T.LongType()), T.StructField("a_users", T.IntegerType()),
                     T.StructField("a_product", T.StringType()), T.StructField("b_line_id", T.LongType()),
                     T.StructField("b_users", T.IntegerType()), T.StructField("b_product", T.StringType()),
                     T.StructField("amount", T.IntegerType())])
_ORDER_LINE = T.StructType([T.StructField("channel", T.StringType()), *S.ORDER.fields])
_REJECTED = T.StructType([T.StructField("channel", T.StringType()), T.StructField("value", T.StringType())])


def _cell(time: Column, seconds: int) -> Column:
    return F.floor(F.unix_micros(time) / (seconds * 1_000_000))


def pairs_within(lines_a: DataFrame, lines_b: DataFrame, seconds: int) -> DataFrame:
    """Pairs of equal ``amount`` received at most ``seconds`` apart.

    Both sides are also joined on the time span they fall into, and its
    neighbours, so that a frequent amount does not bring all its lines together.
    """
    a = lines_a.select(F.col("line_id").alias("a_line_id"), F.col("users").alias("a_users"), F.col("product").alias("a_product"),
                       "amount", F.col("received_at").alias("a_at"),
                       F.explode(F.sequence(_cell(F.col("received_at"), seconds) - 1, _cell(F.col("received_at"), seconds) + 1)).alias("cell"))
    b = lines_b.select(F.col("line_id").alias("b_line_id"), F.col("users").alias("b_users"), F.col("product").alias("b_product"),
                       "amount", F.col("received_at").alias("b_at"), _cell(F.col("received_at"), seconds).alias("cell"))
    apart = F.abs(F.unix_micros("a_at") - F.unix_micros("b_at"))
    return a.join(b, ["amount", "cell"]).where(apart <= seconds * 1_000_000).select(*PAIR.names)


def run_pairs_within(orders: DataFrame, run: str, seconds: int) -> BatchLog:
    """Pair the decoded lines of both channels as they come in, however late; returns the table of pairs.

    ``orders`` is a stream of ``line_id, channel, users, product, amount,
    received_at``. A later call with the same ``run`` folder goes on where this
    one stopped.
    """
    lines, pairs = BatchLog(f"{run}/lines", _LINE, ["hour"]), BatchLog(f"{run}/pairs", PAIR)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.withColumn("hour", _cell(F.col("received_at"), 3600))
        batch.persist()
        try:
            lines.write(batch, batch_id)
            edges = [_cell(F.timestamp_micros(F.unix_micros("received_at") + d * seconds * 1_000_000), 3600) for d in (-1, 1)]
            hours = [r[0] for r in batch.select(F.explode(F.sequence(*edges))).distinct().collect()]
            before = lines.read(batch.sparkSession).where(F.col("hour").isin(hours) & (F.col("batch_id") < batch_id))
            new_a, new_b = (batch.where(F.col("channel") == channel) for channel in "ab")
            old_a, old_b = (before.where(F.col("channel") == channel).select(*batch.columns) for channel in "ab")
            pairs.write(pairs_within(new_a, new_b.unionByName(old_b), seconds)
                        .unionByName(pairs_within(old_a, new_b, seconds)), batch_id)
        finally:
            batch.unpersist()

    run_available(orders.writeStream.foreachBatch(write).option("checkpointLocation", f"{run}/checkpoints/pairs"))
    return pairs


def ingest_order_lines(spark: SparkSession, folders: Mapping[str, str], run: str, max_files: int | None = None) -> DataFrame:
    """Land text lines of several channels in one typed order table, and return that table.

    ``folders`` gives the landing folder of each channel. A line ends at a line
    feed only. Lines that do not decode go to ``{run}/rejected_lines``. Equal
    lines are lines of their own. A later call with the same ``run`` folder goes
    on where this one stopped.
    """
    streams = [read_line_stream(spark, path, max_files).withColumn("channel", F.lit(channel)) for channel, path in folders.items()]
    decoded = decode.decode_orders(reduce(DataFrame.unionByName, streams), on_error="keep")
    orders, rejects = BatchLog(f"{run}/orders", _ORDER_LINE), BatchLog(f"{run}/rejected_lines", _REJECTED)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            rejects.write(decode.bad_orders(batch), batch_id)
            orders.write(decode.good_orders(batch), batch_id)
        finally:
            batch.unpersist()

    run_available(decoded.writeStream.foreachBatch(write).option("checkpointLocation", f"{run}/checkpoints/orders"))
    return orders.read(spark).select(*_ORDER_LINE.names)
