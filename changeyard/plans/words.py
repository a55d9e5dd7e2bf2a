"""Word counts over text lines and totals over pre-counted word frequencies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeyard.functions import text
from changeyard.operators import aggregate
from changeyard.sources import files
from changeyard.sources.tables import read_table
from changeyard.workspace import run_folder

TEXT_LINES_TABLE = "doc_lines"
TALLIES_TABLE = "word_tallies"


def count_words(lines: DataFrame, text_col: str = "value") -> DataFrame:
    """Occurrences of each word; partial counts are combined before the shuffle."""
    return text.tokenize(lines, text_col).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def vocabulary(lines: DataFrame, text_col: str = "value") -> DataFrame:
    """Number of distinct words, as one row ``n_words``."""
    return count_words(lines, text_col).agg(F.count(F.lit(1)).alias("n_words"))


def export_counts(counts: DataFrame, path: str) -> None:
    """Word counts written as lines ``word count``: space separated, newline ended, unquoted."""
    files.write_delimited(counts.select("word", "count"), path, field_sep=" ", line_sep="\n")


def tokenize_lines_job(spark: SparkSession, folder: str) -> DataFrame:
    """One row per word occurrence of every text line, with its position."""
    return text.tokenize(read_table(spark, folder, TEXT_LINES_TABLE), keep=("line_id",))


def word_count_job(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences of each word over all text lines."""
    return count_words(read_table(spark, folder, TEXT_LINES_TABLE))


def vocabulary_size_job(spark: SparkSession, folder: str) -> DataFrame:
    """Number of distinct words over all text lines."""
    return vocabulary(read_table(spark, folder, TEXT_LINES_TABLE))


def word_count_export_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write the word counts as space-delimited text and read the lines back."""
    out = run_folder(spark, "word_count_export")
    export_counts(word_count_job(spark, folder), out)
    return files.read_lines(spark, out)


def word_frequency_sum_job(spark: SparkSession, folder: str) -> DataFrame:
    """Total frequency per word over pre-counted pairs; words compare exactly."""
    return aggregate.sum_by(read_table(spark, folder, TALLIES_TABLE), ["word"], "frequency")


def word_frequency_two_job(spark: SparkSession, folder: str) -> DataFrame:
    """Words whose total frequency is exactly two."""
    return aggregate.sum_having(read_table(spark, folder, TALLIES_TABLE), ["word"], "frequency", 2)
