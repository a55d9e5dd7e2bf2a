"""Database tables through JDBC: parallel range scans and insert-only changelog writes."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def scan_jdbc(spark: SparkSession, url: str, table: str, partition_column: str | None = None,
              lower_bound: int | None = None, upper_bound: int | None = None,
              num_partitions: int | None = None, properties: Mapping[str, str] | None = None) -> DataFrame:
    """A database table read in parallel ranges of ``partition_column``.

    Without a partition column the table is read by one task, which only
    suits small tables. Filters and column selections on the result reach
    the database as a WHERE clause and a column list.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    if partition_column:
        if None in (lower_bound, upper_bound, num_partitions):
            raise ValueError("a partitioned scan needs lower_bound, upper_bound and num_partitions")
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", lower_bound).option("upperBound", upper_bound)
                  .option("numPartitions", num_partitions))
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    return reader.load()


def publish_changelog_jdbc(batch: DataFrame, batch_id: int, url: str, table: str, staging_table: str,
                           properties: Mapping[str, str] | None = None, batch_size: int = 10000) -> bool:
    """Stage one micro-batch, check it, and publish it to ``table`` in one database transaction.

    The rows (with ``batch_id`` as last column) are first written in
    parallel to ``staging_table``, which belongs to this stream alone and is
    emptied before, so that rows of a write that failed half way do not stay
    there. The driver then opens one connection and,
    in a single transaction, checks that the batch id is not yet published
    and that the staged row count is the batch's, copies the staged rows
    into ``table`` and removes them from staging. A replayed micro-batch is
    thus stored once, and a half-written one never becomes visible.
    Returns whether the batch was published.
    """
    spark = batch.sparkSession
    rows = batch.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
    rows.persist()
    try:
        expected = rows.count()
        writer = (rows.write.format("jdbc").option("url", url).option("dbtable", staging_table)
                  .option("batchsize", batch_size).option("truncate", True).mode("overwrite"))
        for k, v in (properties or {}).items():
            writer = writer.option(k, v)
        writer.save()
    finally:
        rows.unpersist()
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for k, v in (properties or {}).items():
        props.setProperty(k, v)
    conn = jvm.java.sql.DriverManager.getConnection(url, props)
    try:
        conn.setAutoCommit(False)
        st = conn.createStatement()
        done = st.executeQuery(f"SELECT COUNT(*) FROM {table} WHERE batch_id = {int(batch_id)}")
        done.next()
        if done.getLong(1) > 0:
            st.executeUpdate(f"DELETE FROM {staging_table} WHERE batch_id = {int(batch_id)}")
            conn.commit()
            return False
        staged = st.executeQuery(f"SELECT COUNT(*) FROM {staging_table} WHERE batch_id = {int(batch_id)}")
        staged.next()
        if staged.getLong(1) != expected:
            conn.rollback()
            raise RuntimeError(f"batch {batch_id}: staged {staged.getLong(1)} rows, expected {expected}")
        st.executeUpdate(f"INSERT INTO {table} SELECT * FROM {staging_table} WHERE batch_id = {int(batch_id)}")
        st.executeUpdate(f"DELETE FROM {staging_table} WHERE batch_id = {int(batch_id)}")
        conn.commit()
        return True
    except Exception:
        conn.rollback()
        raise
    finally:
        conn.close()
