"""Batch jobs over order lines and the stored orders table.

Order lines ``users,product,amount`` arrive on two channels; the stored
orders table lives in an operational database (read here from its parquet
copy, or through :func:`changeyard.sources.jdbc.scan_jdbc`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeyard.functions import decode, text
from changeyard.sources.tables import read_table

ORDER_LINES_TABLE = "order_events"
ORDER_BOOK_TABLE = "order_book"


def decoded_lines(lines: DataFrame) -> DataFrame:
    """Order lines that decode, as ``line_id, channel, users, product, amount``; bad lines set aside."""
    return (decode.good_orders(decode.decode_orders(lines, on_error="keep"))
            .select("line_id", "channel", "users", "product", "amount"))


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Order lines that do not decode, as they arrived."""
    return decode.bad_orders(decode.decode_orders(lines, on_error="keep"))


def union_sizes(orders: DataFrame, big_channel: str = "a", big_above: int = 2,
                small_channel: str = "b", small_below: int = 2) -> DataFrame:
    """Large orders of one channel together with small orders of the other, duplicates kept."""
    big = orders.where((F.col("channel") == big_channel) & (F.col("amount") > big_above))
    small = orders.where((F.col("channel") == small_channel) & (F.col("amount") < small_below))
    return big.unionByName(small)


def last_amounts(orders: DataFrame, book: DataFrame, default: int = 0) -> DataFrame:
    """Per order line, the amount of the user's latest stored order, or ``default``.

    The latest order is the one with the latest ``ordered_at``, ties broken
    by the highest ``order_id``. One aggregate per user (partial aggregation
    before the shuffle), then an equi-join that adaptive execution turns
    into a broadcast when the per-user table is small.
    """
    last = (book.where(F.col("user_id").isNotNull())
            .groupBy("user_id")
            .agg(F.max_by("amount", F.struct("ordered_at", "order_id")).alias("last_amount")))
    joined = orders.join(last, orders["users"] == last["user_id"], "left")
    return joined.select("line_id", "users",
                         F.coalesce(F.col("last_amount"), F.lit(default)).cast("int").alias("last_amount"))


def enrich_with_book(orders: DataFrame, book: DataFrame) -> DataFrame:
    """Order lines joined to every stored order of the same amount, taking its product."""
    b = book.where(F.col("amount").isNotNull()).select("order_id", F.col("product").alias("book_product"),
                                                      F.col("amount").alias("book_amount"))
    j = orders.join(b, orders["amount"] == b["book_amount"])
    return j.select("line_id", "order_id", "users", F.col("book_product").alias("product"), "amount")


def scan_book(book: DataFrame, min_amount_exclusive: int = 1) -> DataFrame:
    """Stored orders above an amount, with the user column renamed and widened to 64 bits."""
    return (book.where(F.col("amount") > min_amount_exclusive)
            .select(F.col("user_id").cast("bigint").alias("users"), "product", "amount"))


def formatted(orders: DataFrame) -> DataFrame:
    """Each order as a labelled text record."""
    return orders.select("line_id", text.format_order(F.col("users"), F.col("product"), F.col("amount")).alias("value"))


def order_decode_job(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded order lines of both channels."""
    return decoded_lines(read_table(spark, folder, ORDER_LINES_TABLE))


def order_union_job(spark: SparkSession, folder: str) -> DataFrame:
    """Channel-a orders above 2 and channel-b orders below 2, duplicates kept."""
    return union_sizes(order_decode_job(spark, folder))


def order_last_amount_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per order line, the amount of the user's most recent stored order, or 0."""
    return last_amounts(order_decode_job(spark, folder), read_table(spark, folder, ORDER_BOOK_TABLE))


def order_static_join_job(spark: SparkSession, folder: str) -> DataFrame:
    """Channel-a order lines enriched with every stored order of the same amount."""
    a = order_decode_job(spark, folder).where(F.col("channel") == "a")
    return enrich_with_book(a, read_table(spark, folder, ORDER_BOOK_TABLE))


def order_book_scan_job(spark: SparkSession, folder: str) -> DataFrame:
    """Stored orders with an amount above one, user widened to 64 bits."""
    return scan_book(read_table(spark, folder, ORDER_BOOK_TABLE))


def order_book_count_job(spark: SparkSession, folder: str) -> DataFrame:
    """Number of stored orders with an amount above one."""
    return order_book_scan_job(spark, folder).agg(F.count(F.lit(1)).alias("row_count"))


def order_format_job(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded order lines rendered as labelled text records."""
    return formatted(order_decode_job(spark, folder))
