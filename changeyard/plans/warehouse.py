"""Batch jobs of the tax change warehouse.

The first layer, ``levy_detail``, answers: for each registration touched by a
live change, what is its current levy and who is its taxpayer? It decodes
both change topics, backfills each side with the archived history of the
touched registrations, keeps the latest version per registration on each
side and joins the two. The second layer, ``payer_total``, sums the detail
per taxpayer. Around them sit the bootstrap from history alone, the
changelogs between states, and the intermediate steps as jobs of their own.

Functions named ``*_job`` take ``(spark, folder)``, read the warehouse's
tables from ``folder`` and return a DataFrame.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeyard import schemas as S
from changeyard.functions import decode
from changeyard.operators import aggregate, changelog, lookup
from changeyard.operators.versions import latest_versions
from changeyard.sources.messages import landed_messages
from changeyard.sources.tables import read_table, write_table
from changeyard.workspace import run_folder

LEVY_TOPIC_TABLE = "levy_changes"
PAYER_TOPIC_TABLE = "payer_changes"
LEVY_ARCHIVE_TABLE = "levy_archive"
PAYER_ARCHIVE_TABLE = "payer_archive"

TOUCHED = "touched"
UNMATCHED = "unmatched"


@dataclass
class CdcInputs:
    """The four inputs of the warehouse: two change topics and two history tables."""

    levy_messages: DataFrame
    payer_messages: DataFrame
    levy_archive: DataFrame
    payer_archive: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> CdcInputs:
        return cls(
            landed_messages(spark, folder, LEVY_TOPIC_TABLE),
            landed_messages(spark, folder, PAYER_TOPIC_TABLE),
            read_table(spark, folder, LEVY_ARCHIVE_TABLE).select(*S.LEVY_FIELDS),
            read_table(spark, folder, PAYER_ARCHIVE_TABLE).select(*S.PAYER_FIELDS),
        )

    def levy_live(self) -> DataFrame:
        """Decoded live levy records (the seven change fields)."""
        return decode.levy_changes(self.levy_messages).select(*S.LEVY_FIELDS)

    def payer_live(self) -> DataFrame:
        """Decoded live payer records (the five change fields)."""
        return decode.payer_changes(self.payer_messages).select(*S.PAYER_FIELDS)


#: Places that the levies of one registration are dealt to, where it may have very many.
SPREAD = 16


def join_detail(payer_latest: DataFrame, levy_latest: DataFrame, spread: int = 1) -> DataFrame:
    """Pairs of a latest payer record and a latest levy record of one registration.

    With ``spread`` the levies of a registration are dealt out by their number,
    and its few payer records are repeated as often, so that no task gets all
    levies of a registration that has very many. Spark cannot split such a key
    by itself here, because the latest versions are found between the shuffle
    and the join.
    """
    payer = payer_latest.select("taxpayer_id", "reg_id", F.explode(F.sequence(F.lit(0), F.lit(spread - 1))).alias("place"))
    levy = levy_latest.select("reg_id", "tax_amount", "levy_id", "item_code",
                              F.pmod(F.hash("levy_id"), F.lit(spread)).alias("place"))
    on = ["reg_id", "place"] if spread > 1 else ["reg_id"]
    return payer.join(levy, on).select(*S.DETAIL_COLUMNS)


def backfilled_sides(inputs: CdcInputs, policy: str = TOUCHED, dedupe: bool = True) -> tuple[DataFrame, DataFrame]:
    """The levy and payer logs after backfill, identical records once (copies kept without ``dedupe``).

    ``touched``: both sides get the archived history of every registration
    in either live topic. ``unmatched``: a side gets its archived history
    only for registrations that appear in the other live topic alone.
    """
    levy_live, payer_live = inputs.levy_live(), inputs.payer_live()
    if policy == TOUCHED:
        touched = lookup.keys_of(levy_live, payer_live)
        levy_probe = payer_probe = touched
    elif policy == UNMATCHED:
        levy_keys, payer_keys = lookup.keys_of(levy_live), lookup.keys_of(payer_live)
        payer_probe = levy_keys.join(payer_keys, "reg_id", "left_anti")
        levy_probe = payer_keys.join(levy_keys, "reg_id", "left_anti")
    else:
        raise ValueError(f"unknown backfill policy {policy!r}")
    levy_log = lookup.backfill(levy_live, inputs.levy_archive, levy_probe, dedupe=dedupe)
    payer_log = lookup.backfill(payer_live, inputs.payer_archive, payer_probe, dedupe=dedupe)
    return levy_log, payer_log


def levy_detail(inputs: CdcInputs, policy: str = TOUCHED,
                levy_version_key: Sequence[str] = ("reg_id",)) -> DataFrame:
    """The warehouse detail: current levies of touched registrations joined to current taxpayers.

    ``levy_version_key`` names what a levy version belongs to: the
    registration alone keeps one levy per registration, ``("reg_id",
    "levy_id")`` keeps every current levy.
    """
    if "reg_id" not in levy_version_key:
        raise ValueError("the levy version key must include the join key reg_id")
    # The latest-version rule de-duplicates its survivors, so the logs keep their copies here.
    levy_log, payer_log = backfilled_sides(inputs, policy, dedupe=False)
    return join_detail(latest_versions(payer_log, ["reg_id"]), latest_versions(levy_log, list(levy_version_key)),
                       spread=1 if list(levy_version_key) == ["reg_id"] else SPREAD)


def levy_detail_from_history(inputs: CdcInputs, only_touched: bool = False) -> DataFrame:
    """The detail from archived versions alone, for all or only the touched registrations."""
    levy_hist, payer_hist = inputs.levy_archive, inputs.payer_archive
    if only_touched:
        touched = lookup.keys_of(inputs.levy_live(), inputs.payer_live())
        levy_hist = lookup.fetch_history(levy_hist, touched)
        payer_hist = lookup.fetch_history(payer_hist, touched)
    return join_detail(latest_versions(payer_hist, ["reg_id"]), latest_versions(levy_hist, ["reg_id"]))


def payer_totals(detail: DataFrame) -> DataFrame:
    """Total amount per taxpayer; a NULL taxpayer is a group, cancelling amounts leave 0.00."""
    return aggregate.sum_by(detail, ["taxpayer_id"], "tax_amount", out_type="decimal(28,2)")


def history_pairs(inputs: CdcInputs) -> DataFrame:
    """All archived payer versions joined to all archived levy versions of the touched registrations."""
    touched = lookup.keys_of(inputs.levy_live(), inputs.payer_live())
    payer_hist = lookup.fetch_history(inputs.payer_archive, touched)
    levy_hist = lookup.fetch_history(inputs.levy_archive, touched)
    return join_detail(payer_hist, levy_hist)


def rejected_messages(levy_messages: DataFrame, payer_messages: DataFrame) -> DataFrame:
    """Messages of either topic, read whole or as streams, that cannot be decoded, with the reason."""
    return (decode.rejected(decode.decode_levy_messages(levy_messages))
            .unionByName(decode.rejected(decode.decode_payer_messages(payer_messages))))


# Jobs over a warehouse folder. Those that build a warehouse layer store it as
# a table of ``run``, a new folder, and return the stored table.

def levy_decode_job(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded levy change rows with their partition and offset."""
    return decode.levy_changes(landed_messages(spark, folder, LEVY_TOPIC_TABLE))


def payer_decode_job(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded payer change rows with their partition and offset."""
    return decode.payer_changes(landed_messages(spark, folder, PAYER_TOPIC_TABLE))


def cdc_rejects_job(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine: every message of either topic that cannot be decoded, with the reason."""
    return rejected_messages(landed_messages(spark, folder, LEVY_TOPIC_TABLE),
                             landed_messages(spark, folder, PAYER_TOPIC_TABLE))


# The levy line layout as a column-to-type map, as a configured job would give it.
LEVY_LINE_TYPES = {
    "tax_amount": "decimal(18,2)", "item_code": "string", "levy_id": "string", "reg_id": "string",
    "etl_date": "string", "op": "STRING", "seq": "LONG",
}


def decode_by_schema_job(spark: SparkSession, folder: str) -> DataFrame:
    """Levy change lines decoded by a column-to-type map, never rejecting a line."""
    return decode.decode_by_schema(landed_messages(spark, folder, LEVY_TOPIC_TABLE), LEVY_LINE_TYPES)


def levy_latest_job(spark: SparkSession, folder: str) -> DataFrame:
    """Current levy version of every registration, from archive and live changes together."""
    i = CdcInputs.load(spark, folder)
    return latest_versions(i.levy_live().unionByName(i.levy_archive), ["reg_id"])


def payer_latest_job(spark: SparkSession, folder: str) -> DataFrame:
    """Current taxpayer of every registration, from archive and live changes together."""
    i = CdcInputs.load(spark, folder)
    return latest_versions(i.payer_live().unionByName(i.payer_archive), ["reg_id"])


def levy_detail_job(spark: SparkSession, folder: str, run: str | None = None) -> DataFrame:
    """The warehouse detail under the default (touched) backfill policy; undecodable messages go to ``cdc_rejects``."""
    run = run or run_folder(spark, "levy_detail")
    i = CdcInputs.load(spark, folder)
    write_table(rejected_messages(i.levy_messages, i.payer_messages), run, "cdc_rejects")
    return write_table(levy_detail(i), run, "levy_detail")


def levy_detail_unmatched_job(spark: SparkSession, folder: str) -> DataFrame:
    """The warehouse detail under the unmatched backfill policy."""
    return levy_detail(CdcInputs.load(spark, folder), policy=UNMATCHED)


def levy_detail_by_levy_job(spark: SparkSession, folder: str) -> DataFrame:
    """The warehouse detail with levies versioned per registration and levy number."""
    return levy_detail(CdcInputs.load(spark, folder), levy_version_key=("reg_id", "levy_id"))


def levy_detail_bootstrap_job(spark: SparkSession, folder: str, run: str | None = None) -> DataFrame:
    """The starting detail from history alone."""
    detail = levy_detail_from_history(CdcInputs.load(spark, folder))
    return write_table(detail, run or run_folder(spark, "levy_detail_bootstrap"), "levy_detail")


def levy_detail_changes_job(spark: SparkSession, folder: str) -> DataFrame:
    """Changelog of the detail from its history-only state to its state after the live changes."""
    i = CdcInputs.load(spark, folder)
    return changelog.diff(levy_detail_from_history(i, only_touched=True), levy_detail(i))


def payer_total_job(spark: SparkSession, folder: str, run: str | None = None) -> DataFrame:
    """Totals per taxpayer over the current detail."""
    totals = payer_totals(levy_detail(CdcInputs.load(spark, folder)))
    return write_table(totals, run or run_folder(spark, "payer_total"), "payer_total")


def payer_total_by_item_job(spark: SparkSession, folder: str, run: str | None = None) -> DataFrame:
    """Totals per taxpayer and item code over the current detail; null is a value of its own in either."""
    totals = aggregate.sum_by(levy_detail(CdcInputs.load(spark, folder)), ["taxpayer_id", "item_code"], "tax_amount",
                              out_type="decimal(28,2)")
    return write_table(totals, run or run_folder(spark, "payer_total_by_item"), "payer_total_by_item")


def payer_total_bootstrap_job(spark: SparkSession, folder: str, run: str | None = None) -> DataFrame:
    """Starting totals per taxpayer, from history alone."""
    totals = payer_totals(levy_detail_from_history(CdcInputs.load(spark, folder)))
    return write_table(totals, run or run_folder(spark, "payer_total_bootstrap"), "payer_total")


def payer_total_changes_job(spark: SparkSession, folder: str) -> DataFrame:
    """Changelog of the totals between the history-only and the current detail of touched registrations."""
    i = CdcInputs.load(spark, folder)
    before = payer_totals(levy_detail_from_history(i, only_touched=True))
    return changelog.keyed_diff(before, payer_totals(levy_detail(i)), ["taxpayer_id"])


def levy_orphans_job(spark: SparkSession, folder: str) -> DataFrame:
    """Live levy records whose registration has no live payer change."""
    i = CdcInputs.load(spark, folder)
    return lookup.orphans(i.levy_live(), i.payer_live())


def payer_orphans_job(spark: SparkSession, folder: str) -> DataFrame:
    """Live payer records whose registration has no live levy change."""
    i = CdcInputs.load(spark, folder)
    return lookup.orphans(i.payer_live(), i.levy_live())


def payer_history_fetch_job(spark: SparkSession, folder: str) -> DataFrame:
    """Archived payer versions of registrations whose live levies lack a live payer."""
    i = CdcInputs.load(spark, folder)
    probe = lookup.keys_of(lookup.orphans(i.levy_live(), i.payer_live()))
    return lookup.fetch_history(i.payer_archive, probe)


def levy_history_fetch_job(spark: SparkSession, folder: str) -> DataFrame:
    """Archived levy versions of registrations whose live payer changes lack a live levy."""
    i = CdcInputs.load(spark, folder)
    probe = lookup.keys_of(lookup.orphans(i.payer_live(), i.levy_live()))
    return lookup.fetch_history(i.levy_archive, probe)


def levy_history_by_pair_job(spark: SparkSession, folder: str) -> DataFrame:
    """Archived levy versions of every (registration, levy number) pair seen live."""
    i = CdcInputs.load(spark, folder)
    on = ["reg_id", "levy_id"]
    return lookup.fetch_history(i.levy_archive, lookup.keys_of(i.levy_live(), on=on), on=on)


def levy_backfilled_log_job(spark: SparkSession, folder: str) -> DataFrame:
    """The levy log after backfill with the history of every touched registration."""
    return backfilled_sides(CdcInputs.load(spark, folder))[0]


def payer_backfilled_log_job(spark: SparkSession, folder: str) -> DataFrame:
    """The payer log after backfill with the history of every touched registration."""
    return backfilled_sides(CdcInputs.load(spark, folder))[1]


def history_pairs_job(spark: SparkSession, folder: str) -> DataFrame:
    """All archived payer and levy version pairs of the touched registrations."""
    return history_pairs(CdcInputs.load(spark, folder))

