"""Every batch job equals its reference SQL run on DuckDB over the same tables."""

import pytest

from changeyard.plans import generic, history, history_sql, holders, orders, orders_sql, warehouse, warehouse_sql, words, words_sql
from tests.conftest import duck_rows, rows_of, table_folder

CASES = [
    (warehouse.levy_decode_job, warehouse_sql.LEVY_DECODE_SQL),
    (warehouse.payer_decode_job, warehouse_sql.PAYER_DECODE_SQL),
    (warehouse.cdc_rejects_job, warehouse_sql.CDC_REJECTS_SQL),
    (warehouse.decode_by_schema_job, warehouse_sql.DECODE_BY_SCHEMA_SQL),
    (warehouse.levy_latest_job, warehouse_sql.LEVY_LATEST_SQL),
    (warehouse.payer_latest_job, warehouse_sql.PAYER_LATEST_SQL),
    (warehouse.levy_detail_job, warehouse_sql.LEVY_DETAIL_SQL),
    (warehouse.levy_detail_unmatched_job, warehouse_sql.LEVY_DETAIL_UNMATCHED_SQL),
    (warehouse.levy_detail_by_levy_job, warehouse_sql.LEVY_DETAIL_BY_LEVY_SQL),
    (warehouse.levy_detail_bootstrap_job, warehouse_sql.LEVY_DETAIL_BOOTSTRAP_SQL),
    (warehouse.levy_detail_changes_job, warehouse_sql.LEVY_DETAIL_CHANGES_SQL),
    (warehouse.payer_total_job, warehouse_sql.PAYER_TOTAL_SQL),
    (warehouse.payer_total_bootstrap_job, warehouse_sql.PAYER_TOTAL_BOOTSTRAP_SQL),
    (warehouse.payer_total_changes_job, warehouse_sql.PAYER_TOTAL_CHANGES_SQL),
    (warehouse.levy_orphans_job, warehouse_sql.LEVY_ORPHANS_SQL),
    (warehouse.payer_orphans_job, warehouse_sql.PAYER_ORPHANS_SQL),
    (warehouse.payer_history_fetch_job, warehouse_sql.PAYER_HISTORY_FETCH_SQL),
    (warehouse.levy_history_fetch_job, warehouse_sql.LEVY_HISTORY_FETCH_SQL),
    (warehouse.levy_history_by_pair_job, warehouse_sql.LEVY_HISTORY_BY_PAIR_SQL),
    (warehouse.levy_backfilled_log_job, warehouse_sql.LEVY_BACKFILLED_LOG_SQL),
    (warehouse.payer_backfilled_log_job, warehouse_sql.PAYER_BACKFILLED_LOG_SQL),
    (warehouse.history_pairs_job, warehouse_sql.HISTORY_PAIRS_SQL),
    (warehouse.payer_total_by_item_job, warehouse_sql.PAYER_TOTAL_BY_ITEM_SQL),
    (history.archive_refresh_job, history_sql.ARCHIVE_REFRESH_SQL),
    (history.levy_taxpayer_as_of_job, history_sql.LEVY_TAXPAYER_AS_OF_SQL),
    (history.payer_total_month_end_job, history_sql.PAYER_TOTAL_MONTH_END_SQL),
    (holders.registration_holders_job, history_sql.REGISTRATION_HOLDERS_SQL),
    (holders.levy_change_outcome_job, warehouse_sql.LEVY_CHANGE_OUTCOME_SQL),
    (generic.prior_totals_job, warehouse_sql.PRIOR_TOTALS_SQL),
    (orders.order_decode_job, orders_sql.ORDER_DECODE_SQL),
    (orders.order_union_job, orders_sql.ORDER_UNION_SQL),
    (orders.order_last_amount_job, orders_sql.ORDER_LAST_AMOUNT_SQL),
    (orders.order_static_join_job, orders_sql.ORDER_STATIC_JOIN_SQL),
    (orders.order_book_scan_job, orders_sql.ORDER_BOOK_SCAN_SQL),
    (orders.order_book_count_job, orders_sql.ORDER_BOOK_COUNT_SQL),
    (orders.order_format_job, orders_sql.ORDER_FORMAT_SQL),
    (words.tokenize_lines_job, words_sql.TOKENIZE_LINES_SQL),
    (words.word_count_job, words_sql.WORD_COUNT_SQL),
    (words.vocabulary_size_job, words_sql.VOCABULARY_SIZE_SQL),
    (words.word_count_export_job, words_sql.WORD_COUNT_EXPORT_SQL),
    (words.word_frequency_sum_job, words_sql.WORD_FREQUENCY_SUM_SQL),
    (words.word_frequency_two_job, words_sql.WORD_FREQUENCY_TWO_SQL),
]


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_equals_sql(spark, scale, job, sql):
    folder = table_folder(scale)
    got = rows_of(job(spark, folder))
    want = duck_rows(sql, folder)
    assert got == want


def test_generic_join_equals_flagship(spark):
    folder = table_folder("odd")
    assert rows_of(generic.cdc_join_generic_job(spark, folder)) == rows_of(warehouse.levy_detail_job(spark, folder))


def test_job_description_runs_every_node(spark):
    folder = table_folder("sf0.001")
    out = generic.metadata_job_runner_job(spark, folder)
    by_node = {r["node"]: r["n"] for r in out.groupBy("node").count().withColumnRenamed("count", "n").collect()}
    assert by_node["levy_detail"] == warehouse.levy_detail_job(spark, folder).count()
    assert by_node["levy_detail_unmatched"] == warehouse.levy_detail_unmatched_job(spark, folder).count()
