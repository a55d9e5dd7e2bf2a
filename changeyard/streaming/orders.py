"""Streaming jobs over the two order channels: stream joins, running counts, union and text output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changeyard.functions import decode, text
from changeyard.operators import changelog
from changeyard.plans.orders import ORDER_BOOK_TABLE, ORDER_LINES_TABLE, enrich_with_book, union_sizes
from changeyard.schemas import INSERT
from changeyard.sources.tables import read_table, read_table_stream
from changeyard.streaming import processors as P
from changeyard.streaming.lines import PAIR, run_pairs_within
from changeyard.streaming.runner import as_record, by_entry, run_available, state_entry, use_rocksdb_state
from changeyard.streaming.sinks import BatchLog
from changeyard.workspace import run_folder

PAIR_COLUMNS = PAIR.names
USER_COUNT_CHANGE = T.StructType([T.StructField("users", T.IntegerType()), T.StructField("pairs", T.DecimalType(38, 0)),
                                  T.StructField("change", T.StringType())])
COUNT = T.StructType([T.StructField("pair_count", T.LongType())])


def decoded_stream(lines: DataFrame) -> DataFrame:
    """Order lines that decode, with ``line_id, channel, users, product, amount, received_at``."""
    return (decode.good_orders(decode.decode_orders(lines, on_error="keep"))
            .select("line_id", "channel", "users", "product", "amount", "received_at"))


def _side(orders: DataFrame, channel: str, prefix: str) -> DataFrame:
    return orders.where(F.col("channel") == channel).select(
        F.col("line_id").alias(f"{prefix}_line_id"), F.col("users").alias(f"{prefix}_users"),
        F.col("product").alias(f"{prefix}_product"), F.col("amount").alias(f"{prefix}_amount"))


def pairs(orders: DataFrame) -> DataFrame:
    """Every pair of a channel-a and a channel-b line with equal amount.

    Any line may still find a partner, so the join keeps all lines in its state.
    :func:`changeyard.streaming.lines.run_pairs_within` does without, where only
    lines received close to each other pair up.
    """
    a, b = _side(orders, "a", "a"), _side(orders, "b", "b")
    return a.join(b, F.col("a_amount") == F.col("b_amount")).select(
        "a_line_id", "a_users", "a_product", "b_line_id", "b_users", "b_product", F.col("a_amount").alias("amount"))


def pair_count_deltas(orders: DataFrame) -> DataFrame:
    """Per micro-batch and channel-a user, the number of new pairs, without forming them."""
    sides = orders.where(F.col("channel").isin("a", "b")).select(
        state_entry("amount"), as_record("amount", "channel", "users"))
    return by_entry(sides).groupBy("entry").transformWithState(
        P.PairCounter(), "users int, pairs long", "Append", "None")


def pair_text(p: DataFrame) -> DataFrame:
    """Pairs as lines ``a_users,a_product,amount,b_users,b_product,amount``."""
    return p.select(text.join_fields(F.col("a_users"), F.col("a_product"), F.col("amount"),
                                     F.col("b_users"), F.col("b_product"), F.col("amount")).alias("value"))


def _lines_stream(spark: SparkSession, folder: str, max_files: int | None = None) -> DataFrame:
    use_rocksdb_state(spark)
    return decoded_stream(read_table_stream(spark, folder, ORDER_LINES_TABLE, max_files_per_trigger=max_files))


def _to_parquet(df: DataFrame, run: str, name: str) -> str:
    out = f"{run}/{name}"
    run_available(df.writeStream.format("parquet").option("path", out)
                  .option("checkpointLocation", f"{run}/checkpoints/{name}").outputMode("append"))
    return out


def order_pairs_job(spark: SparkSession, folder: str, run: str | None = None) -> DataFrame:
    """Stream-stream join of the two channels on amount, appended to a table; returns the table."""
    run = run or run_folder(spark, "order_pairs")
    p = pairs(_lines_stream(spark, folder))
    return spark.read.parquet(_to_parquet(p, run, "pairs"))


def order_pairs_windowed_job(spark: SparkSession, folder: str, run: str | None = None) -> DataFrame:
    """Channels joined on amount for lines received within six minutes of each other."""
    log = run_pairs_within(_lines_stream(spark, folder), run or run_folder(spark, "order_pairs_windowed"), seconds=360)
    return log.read(spark).select(*PAIR_COLUMNS)


def run_pair_counts(spark: SparkSession, folder: str, run: str, max_files: int | None = None) -> tuple[BatchLog, BatchLog]:
    """Count pairs as they form; returns the changelog of the counts per channel-a user, and the count of all after each micro-batch.

    A micro-batch only publishes the users whose count it changes.
    """
    users, counts = BatchLog(f"{run}/user_counts", USER_COUNT_CHANGE), BatchLog(f"{run}/counts", COUNT)
    added = (pair_count_deltas(_lines_stream(spark, folder, max_files))
             .select(state_entry("users"), as_record("users", "pairs", F.lit(INSERT))))
    changes = by_entry(added).groupBy("entry").transformWithState(P.RetractingSum("users", "pairs", int), USER_COUNT_CHANGE, "Append", "None")

    def publish(batch: DataFrame, batch_id: int) -> None:
        users.write(batch, batch_id)
        new = users.read(spark, after=batch_id - 1).select(F.when(F.col("change") == INSERT, F.col("pairs")).otherwise(-F.col("pairs")).alias("pairs"))
        before = counts.read(spark, after=batch_id - 2).where(F.col("batch_id") < batch_id).select(F.col("pair_count").alias("pairs"))
        counts.write(new.union(before).agg(F.coalesce(F.sum("pairs"), F.lit(0)).cast("long").alias("pair_count")), batch_id)

    run_available(changes.writeStream.foreachBatch(publish).option("checkpointLocation", f"{run}/checkpoints/counts"))
    return users, counts


def order_pair_count_job(spark: SparkSession, folder: str, run: str | None = None) -> DataFrame:
    """Running count of the pairs of the streaming channel join; returns the final count."""
    counts = run_pair_counts(spark, folder, run or run_folder(spark, "order_pair_counts"))[1]
    # The count never decreases.
    return counts.read(spark).agg(F.coalesce(F.max("pair_count"), F.lit(0)).alias("pair_count"))


def order_pair_user_counts_job(spark: SparkSession, folder: str, run: str | None = None) -> DataFrame:
    """Running pair counts per channel-a user; returns the final counts."""
    users = run_pair_counts(spark, folder, run or run_folder(spark, "order_pair_counts"))[0]
    return (changelog.replay(users.read(spark), ["users", "pairs"]).where("pairs > 0")
            .select("users", F.col("pairs").cast("long").alias("pair_count")))


def order_static_join_job(spark: SparkSession, folder: str, run: str | None = None) -> DataFrame:
    """Streaming channel-a lines joined to every stored order of the same amount."""
    run = run or run_folder(spark, "order_static_join")
    a = _lines_stream(spark, folder).where(F.col("channel") == "a")
    j = enrich_with_book(a, read_table(spark, folder, ORDER_BOOK_TABLE))
    return spark.read.parquet(_to_parquet(j, run, "enriched"))


def order_union_job(spark: SparkSession, folder: str, run: str | None = None) -> DataFrame:
    """Large channel-a and small channel-b orders appended continuously into one output."""
    run = run or run_folder(spark, "order_union")
    u = union_sizes(_lines_stream(spark, folder).drop("received_at"))
    return spark.read.parquet(_to_parquet(u, run, "orders"))


def order_pairs_text_job(spark: SparkSession, folder: str, run: str | None = None) -> DataFrame:
    """Streaming pairs written as comma-separated text lines; returns the lines read back."""
    run = run or run_folder(spark, "order_pairs_text")
    out = f"{run}/lines"
    run_available(pair_text(pairs(_lines_stream(spark, folder))).writeStream.format("text")
                  .option("path", out).option("checkpointLocation", f"{run}/checkpoints/text")
                  .outputMode("append"))
    return spark.read.text(out)
