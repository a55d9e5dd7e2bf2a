"""Decoding of comma-separated change and order lines into typed columns.

Lines carry no header and no quoting: a line is split at every comma and
fields are positional. Everything here is a column expression, so decoding
runs inside whole-stage code generation and needs no Python worker.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changeyard import schemas as S

REASON_EMPTY = "empty"
REASON_TOO_FEW = "too_few_fields"
REASON_BAD_NUMBER = "bad_number"

_STRING_TYPES = {"string", "varchar", "char", "text"}


def split_fields(value: Column) -> Column:
    """All fields of a line, trailing empty fields kept."""
    return F.split(value, ",", -1)


def field(parts: Column, i: int) -> Column:
    """Field ``i`` (0-based), NULL when the line is shorter."""
    return F.get(parts, i)


def number(parts: Column, i: int, type_name: str) -> Column:
    """Field ``i`` read as ``type_name`` after trimming blanks; NULL if it is not one."""
    return F.trim(field(parts, i)).try_cast(type_name)


def _with_fields(messages: DataFrame) -> DataFrame:
    """Messages with all fields of their line as ``_fields``.

    They pass through ``explode``, whose output is computed once for each line.
    As a plain expression the line would be split again for every condition on its fields.
    """
    return messages.withColumn("_fields", F.explode(F.array(split_fields(F.col("value")))))


def _reason(value: Column, parts: Column, n_fields: int, numbers: Sequence[Column]) -> Column:
    bad = None
    for c in numbers:
        bad = c.isNull() if bad is None else (bad | c.isNull())
    return (
        F.when(value.isNull() | (value == ""), F.lit(REASON_EMPTY))
        .when(F.size(parts) < n_fields, F.lit(REASON_TOO_FEW))
        .when(bad, F.lit(REASON_BAD_NUMBER))
    )


def decode_levy_messages(messages: DataFrame) -> DataFrame:
    """Levy change messages with their decoded fields and a rejection ``reason``.

    ``reason`` is NULL for a line that decodes. Fields are
    ``tax_amount,item_code,levy_id,reg_id,etl_date,op,seq``; the amount and
    the sequence are trimmed and typed, the other fields are kept exactly.
    """
    parts = F.col("_fields")
    amount = number(parts, 0, "decimal(18,2)")
    seq = number(parts, 6, "bigint")
    return _with_fields(messages).select(
        *messages.columns,
        amount.alias("tax_amount"),
        field(parts, 1).alias("item_code"),
        field(parts, 2).alias("levy_id"),
        field(parts, 3).alias("reg_id"),
        field(parts, 4).alias("etl_date"),
        field(parts, 5).alias("op"),
        seq.alias("seq"),
        _reason(F.col("value"), parts, 7, [amount, seq]).alias("reason"),
    )


def decode_payer_messages(messages: DataFrame) -> DataFrame:
    """Payer change messages with decoded fields and a rejection ``reason``.

    Fields are ``taxpayer_id,reg_id,etl_date,op,seq``; only the sequence is
    typed, the other fields are kept exactly.
    """
    parts = F.col("_fields")
    seq = number(parts, 4, "bigint")
    return _with_fields(messages).select(
        *messages.columns,
        field(parts, 0).alias("taxpayer_id"),
        field(parts, 1).alias("reg_id"),
        field(parts, 2).alias("etl_date"),
        field(parts, 3).alias("op"),
        seq.alias("seq"),
        _reason(F.col("value"), parts, 5, [seq]).alias("reason"),
    )


def levy_changes(messages: DataFrame) -> DataFrame:
    """Decoded levy change rows, one per delivered message that decodes."""
    return (decode_levy_messages(messages).where(F.col("reason").isNull())
            .select(*S.LEVY_FIELDS, "kafka_partition", "msg_offset"))


def payer_changes(messages: DataFrame) -> DataFrame:
    """Decoded payer change rows, one per delivered message that decodes."""
    return (decode_payer_messages(messages).where(F.col("reason").isNull())
            .select(*S.PAYER_FIELDS, "kafka_partition", "msg_offset"))


def rejected(decoded: DataFrame) -> DataFrame:
    """The messages a decoder set aside, with the first reason that applies."""
    return (decoded.where(F.col("reason").isNotNull())
            .select("topic", "kafka_partition", "msg_offset", "value", "reason"))


def decode_by_schema(lines: DataFrame, columns: Mapping[str, str], value_col: str = "value",
                     strict: bool = False) -> DataFrame:
    """Decode comma-separated lines by an ordered map of column name to type name.

    Field ``i`` fills column ``i``; fields beyond the map are ignored. A string
    column takes its field exactly; any other column takes its trimmed field
    cast to that type, or NULL when the field is missing or not of that type.
    Lines whose value is NULL are skipped. Otherwise no line is rejected,
    unless ``strict``: then lines that are empty, have fewer fields than the
    map or hold a typed field not of its type are left out.
    """
    parts = split_fields(F.col(value_col))
    cols, typed = [], []
    for i, (name, type_name) in enumerate(columns.items()):
        t = type_name.strip().lower()
        if t in _STRING_TYPES:
            cols.append(field(parts, i).alias(name))
        else:
            c = number(parts, i, t)
            typed.append(c)
            cols.append(c.alias(name))
    keep = F.col(value_col).isNotNull()
    if strict:
        keep = keep & (F.col(value_col) != "") & (F.size(parts) >= len(columns))
        for c in typed:
            keep = keep & c.isNotNull()
    return lines.where(keep).select(*cols)


def decode_orders(lines: DataFrame, on_error: str = "fail", value_col: str = "value") -> DataFrame:
    """Order lines ``users,product,amount`` decoded into typed columns.

    ``users`` and ``amount`` are trimmed 32-bit integers and ``product`` is
    kept exactly. The other columns of ``lines`` are kept in front. With
    ``on_error="fail"`` an undecodable line fails the job; with
    ``on_error="keep"`` the rows carry a ``rejected`` flag, so the caller can
    split good from bad lines (see :func:`good_orders`, :func:`bad_orders`).
    """
    if on_error not in ("fail", "keep"):
        raise ValueError("on_error must be 'fail' or 'keep'")
    parts = split_fields(F.col(value_col))
    users = number(parts, 0, "int")
    amount = number(parts, 2, "int")
    bad = F.col(value_col).isNull() | (F.size(parts) < 3) | users.isNull() | amount.isNull()
    out = lines.select("*", users.alias("users"), field(parts, 1).alias("product"),
                       amount.alias("amount"), bad.alias("rejected"))
    if on_error == "fail":
        check = F.when(F.col("rejected"), F.raise_error(
            F.concat(F.lit("undecodable order line: "), F.coalesce(F.col(value_col), F.lit("NULL")))))
        out = out.where(check.isNull()).drop("rejected")
    return out


def good_orders(decoded: DataFrame) -> DataFrame:
    """Rows of :func:`decode_orders` (``on_error="keep"``) that decoded."""
    return decoded.where(~F.col("rejected")).drop("rejected")


def bad_orders(decoded: DataFrame) -> DataFrame:
    """Rows of :func:`decode_orders` (``on_error="keep"``) that did not decode."""
    return decoded.where(F.col("rejected")).drop("rejected", "users", "product", "amount")
