"""changeyard: change-data-capture warehouse jobs on Spark.

Decodes delimited change messages, backfills missing join partners from
history tables, keeps the latest version of each key, joins and totals the
results and publishes them as insert/delete changelogs, in batch and in
Structured Streaming. Every job is a function that takes and returns Spark
DataFrames.
"""

__version__ = "0.1.0"
