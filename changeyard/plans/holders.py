"""Who held a registration and when, which taxpayers belong together, and what became of each levy message."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from changeyard import schemas as S
from changeyard.functions import decode
from changeyard.operators.components import connected_groups
from changeyard.operators.versions import latest_versions
from changeyard.plans.warehouse import CdcInputs
from changeyard.sources.tables import write_table
from changeyard.workspace import run_folder

_OPEN = "99999999"


def holder_periods(payers: DataFrame) -> DataFrame:
    """``reg_id, taxpayer_id, valid_from, valid_to``: unbroken periods in which a taxpayer held a registration.

    ``payers`` has all versions (``taxpayer_id, reg_id, etl_date, op, seq``).
    On any day the versions loaded until then with the highest sequence name the
    holders, if their flag is live. Versions without a proper load date, a
    registration or a sequence are left out. ``valid_to`` is the day on which the
    period ended, or null.
    """
    day = F.replace("etl_date", F.lit("-"), F.lit(""))
    # A version counts from the day it was first loaded.
    versions = (payers.where(day.rlike("^[0-9]{8}$") & F.col("reg_id").isNotNull() & F.col("seq").isNotNull())
                .groupBy("reg_id", "taxpayer_id", "op", "seq").agg(F.min(day).alias("day")))
    registration = Window.partitionBy("reg_id")
    newest = F.max("seq").over(registration.orderBy("day").rangeBetween(Window.unboundedPreceding, Window.currentRow))
    current = versions.withColumn("newest", newest).where("seq = newest").drop("newest")
    # The next higher sequence ends it; its first day is that of its earliest version.
    started = F.min("day").over(Window.partitionBy("reg_id", "seq"))
    following = F.min("started").over(registration.orderBy("seq").rangeBetween(1, Window.unboundedFollowing))
    periods = (current.withColumn("started", started).withColumn("until", F.coalesce(following, F.lit(_OPEN)))
               .where(F.col("op") == S.LIVE_OP))
    # Periods of one taxpayer that overlap or touch are one.
    own = Window.partitionBy("reg_id", "taxpayer_id").orderBy("day", "until")
    reached = F.max("until").over(own.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.when(reached >= F.col("day"), 0).otherwise(1)
    return (periods.withColumn("opens", opens).withColumn("period", F.sum("opens").over(own))
            .groupBy("reg_id", "taxpayer_id", "period")
            .agg(F.min("day").alias("valid_from"), F.nullif(F.max("until"), F.lit(_OPEN)).alias("valid_to"))
            .drop("period"))


def registration_holders_job(spark: SparkSession, folder: str, run: str | None = None) -> DataFrame:
    """Holder history of every registration, from archived and live versions, stored as a table."""
    i = CdcInputs.load(spark, folder)
    periods = holder_periods(i.payer_archive.unionByName(i.payer_live()))
    return write_table(periods, run or run_folder(spark, "registration_holders"), "registration_holders")


def taxpayer_groups(payers: DataFrame) -> DataFrame:
    """``taxpayer_id, group_id, group_size``: taxpayers tied by registrations that passed between them.

    Every live version counts, however old. Of all taxpayers of a registration
    each is tied to the smallest, which is enough to connect them. Null and empty
    ids tie nobody.
    """
    held = payers.where((F.col("op") == S.LIVE_OP) & (F.col("taxpayer_id") != "") & (F.col("reg_id") != "")).select("reg_id", "taxpayer_id")
    first = held.groupBy("reg_id").agg(F.min("taxpayer_id").alias("first"))
    groups = connected_groups(held.join(first, "reg_id").select(F.col("taxpayer_id").alias("a"), F.col("first").alias("b")).distinct())
    sizes = groups.groupBy("root").agg(F.count(F.lit(1)).alias("group_size"))
    return groups.join(sizes, "root").select(F.col("node").alias("taxpayer_id"), F.col("root").alias("group_id"), "group_size")


def taxpayer_groups_job(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of taxpayers over all archived and live versions."""
    i = CdcInputs.load(spark, folder)
    return taxpayer_groups(i.payer_archive.unionByName(i.payer_live()))


def levy_change_outcome_job(spark: SparkSession, folder: str, run: str | None = None) -> DataFrame:
    """Every levy message once, with what became of it: ``rejected``, ``superseded``, ``withdrawn``, ``no_taxpayer`` or ``current``.

    The first that applies counts. ``newest_seq`` is the highest sequence known of its registration.
    """
    run = run or run_folder(spark, "levy_change_outcome")
    i = CdcInputs.load(spark, folder)
    # Stored tables are shuffled by themselves, so that a registration with very many messages can be split.
    newest = write_table(i.levy_live().select("reg_id", "seq").unionByName(i.levy_archive.select("reg_id", "seq"))
                         .groupBy("reg_id").agg(F.max("seq").alias("newest_seq")), run, "newest_levies")
    held = write_table(latest_versions(i.payer_live().unionByName(i.payer_archive), ["reg_id"])
                       .select("reg_id", F.lit(True).alias("held")).distinct(), run, "held_registrations")
    messages = decode.decode_levy_messages(i.levy_messages.dropDuplicates(S.MESSAGE_KEY))
    known = F.col("reason").isNull()
    outcome = (F.when(~known, "rejected").when(F.col("newest_seq") > F.col("seq"), "superseded")
               .when(~F.col("op").eqNullSafe(S.LIVE_OP), "withdrawn").when(F.col("held").isNull(), "no_taxpayer").otherwise("current"))
    return (messages.withColumn("reg_id", F.when(known, F.col("reg_id")))
            .join(newest, "reg_id", "left").join(held, "reg_id", "left")
            .select(*S.MESSAGE_KEY, "reg_id", outcome.alias("outcome"), "newest_seq"))
