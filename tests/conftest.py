"""Shared fixtures: a local Spark session, the table folders and a DuckDB runner."""

from __future__ import annotations

import datetime
import os
import tempfile
from collections import Counter
from decimal import Decimal

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = ["levy_changes", "payer_changes", "levy_archive", "payer_archive", "order_events",
          "order_book", "doc_lines", "word_tallies", "events", "orders"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def table_folder(scale: str) -> str:
    """Folder of one scale (``sf0.001``, ``sf0.01``, ``sf0.1``) or of the ``odd`` copy."""
    return os.path.join(data_root(), scale)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="changeyard-test-")
    s = (SparkSession.builder.master("local[8]").appName("changeyard-tests")
         .config("spark.sql.shuffle.partitions", "8")
         .config("spark.ui.enabled", "false")
         .config("spark.sql.session.timeZone", "UTC")
         .config("spark.sql.adaptive.enabled", "true")
         .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
         .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
         .config("spark.driver.memory", "8g")
         .getOrCreate())
    s.sparkContext.setLogLevel("ERROR")
    yield s


def _norm(v):
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(v, Decimal):
        return v.normalize() if v == v.to_integral_value() else v.quantize(Decimal("0.01"))
    if isinstance(v, float) and v.is_integer():
        return int(v)
    return v


def rows_of(df) -> Counter:
    """Multiset of the rows of a Spark DataFrame, values normalised for comparison."""
    return Counter(tuple(_norm(v) for v in r) for r in df.collect())


def duck_rows(sql: str, folder: str) -> Counter:
    """Multiset of the rows DuckDB returns for ``sql`` over the tables of ``folder``."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        p = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    out = Counter(tuple(_norm(int(v) if type(v).__name__ == "int" else v) for v in r)
                  for r in con.execute(sql).fetchall())
    con.close()
    return out
