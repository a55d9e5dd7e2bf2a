"""Recovery drill: does the detail stream come back whole after it died in the middle of a micro-batch?

The drill runs the stream, cuts it off while a micro-batch is half written,
starts it again from its checkpoint and lets it work off the rest. What the
changelog then says is compared with the batch job over the same input.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeyard import schemas as S
from changeyard.plans.warehouse import CdcInputs, levy_detail
from changeyard.streaming.cdc import DETAIL_CHANGE, run_detail_stream
from changeyard.streaming.sinks import BatchLog
from changeyard.workspace import run_folder


def cut_off_once(log: BatchLog, at_batch: int) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function for ``log`` that dies on the first delivery of one micro-batch, with part of it written."""
    died = []

    def write(batch: DataFrame, batch_id: int) -> None:
        if batch_id == at_batch and not died:
            died.append(batch_id)
            part = batch.select(*log.schema.names).where(F.pmod(F.xxhash64(*log.schema.names), F.lit(2)) == 0)
            part.write.parquet(f"{log.path}/_unfinished/{uuid.uuid4().hex}")
            raise ConnectionError(f"cut off in micro-batch {batch_id}")
        log.write(batch, batch_id)
    return write


def compare_counts(replayed: DataFrame, expected: DataFrame) -> DataFrame:
    """Each distinct detail row of either side with its ``replayed_count`` and ``batch_count``.

    ``replayed`` has net counts (``net``), ``expected`` the rows themselves.
    NULLs are equal. Rows with 0 on both sides are left out.
    """
    columns = S.DETAIL_COLUMNS
    both = (replayed.select(*columns, F.col("net").alias("replayed"), F.lit(0).alias("batch"))
            .unionByName(expected.select(*columns, F.lit(0).cast("long").alias("replayed"), F.lit(1).alias("batch"))))
    return (both.groupBy(*columns).agg(F.sum("replayed").alias("replayed_count"), F.sum("batch").alias("batch_count"))
            .where("replayed_count != 0 or batch_count != 0"))


def recovery_drill(spark: SparkSession, folder: str, run: str | None = None, at_batch: int = 1) -> DataFrame:
    """Cut the detail stream off in micro-batch ``at_batch``, restart it, and compare its changelog with the batch result.

    Topics are read one file per micro-batch, so ``folder`` must hold enough
    files of them. The two counts of every returned row are equal if nothing
    was lost or doubled.
    """
    run = run or run_folder(spark, "recovery_drill")
    write = cut_off_once(BatchLog(f"{run}/detail_changes", DETAIL_CHANGE), at_batch)
    try:
        run_detail_stream(spark, folder, run, max_files=1, write=write)
    except StreamingQueryException as failure:
        if "cut off in micro-batch" not in str(failure):
            raise
    else:
        raise ValueError(f"the input gives no micro-batch {at_batch} to cut off")
    log = run_detail_stream(spark, folder, run, max_files=1, write=write)
    return compare_counts(log.net_counts(spark), levy_detail(CdcInputs.load(spark, folder)))
