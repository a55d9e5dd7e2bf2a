"""From raw documents to packed training sequences.

Toxic documents go, one of each group of near duplicates stays, the sources
are mixed to their target weights, and the mix is packed into sequences.
Every stage is written to the session's shared folder before the next reads it.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeyard.llm import mixing, packing, simhash, toxicity
from changeyard.llm.shared import stored
from changeyard.sources.tables import read_table


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that score below the toxicity threshold, learnt from the labelled ones."""
    examples = toxicity.learn(docs, read_table(spark, sf_dir, "labels"))
    return toxicity.with_scores(docs, examples).where(F.col("toxicity.score") < toxicity.THRESHOLD).select(*docs.columns)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group: four-word shingles, fingerprints linked at up to four differing bits."""
    return simhash.drop_near_duplicates(docs, words=4, distance=4)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as a 3:1:2 mix of one and a half corpora takes them."""
    return mixing.mix_sources(docs, mixing.repeating_weights([3, 1, 2]))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every piece of a document, and its place in a sequence of 2048 tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    # Workers still hold memory of the stages before, so they remember fewer pieces of text here.
    return packing.pack(packing.token_pieces(docs, tokenizer, end_id=0, group_pieces=8192, keep_ids=True, remembered=150_000))


STAGES = [("toxicity", remove_toxic), ("near duplicates", remove_near_duplicates), ("source mix", mix), ("packing", pack)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages in order, from the documents in ``sf_dir`` to packed pieces."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return STAGES[-1][1](spark, docs, sf_dir)
