"""Text functions: word splitting and record formatting, as column expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A word is a run of ASCII letters, digits and underscores; everything else,
# non-ASCII letters included, separates words.
NON_WORD = r"[^a-z0-9_]+"


def words(text: Column) -> Column:
    """Array of the lower-cased words of ``text``, empty pieces dropped."""
    return F.filter(F.split(F.lower(text), NON_WORD, -1), lambda w: w != "")


def tokenize(lines: DataFrame, text_col: str = "value", keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per word occurrence: the ``keep`` columns, ``pos`` (1-based) and ``word``."""
    exploded = lines.select(*keep, F.posexplode(words(F.col(text_col))).alias("pos0", "word"))
    return exploded.select(*keep, (F.col("pos0") + 1).cast("int").alias("pos"), "word")


def format_order(users: Column, product: Column, amount: Column) -> Column:
    """``Order{user=U, product='P', amount=A}``, the labelled text form of an order."""
    return F.format_string("Order{user=%d, product='%s', amount=%d}", users, product, amount)


def join_fields(*cols: Column, sep: str = ",") -> Column:
    """Fields joined by ``sep``; a NULL field becomes an empty field instead of vanishing."""
    return F.concat_ws(sep, *[F.coalesce(c.cast("string"), F.lit("")) for c in cols])
