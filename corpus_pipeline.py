"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, folder)`` and returns a DataFrame, which is
written before the next stage reads it. ``docs`` has the columns of the
``documents`` table; ``folder`` holds the tables that a stage learns from.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from narrata.llm import mixing, packing, simhash, toxicity
from narrata.llm.queries import quality_weight, surrogate_key, vocabulary_path
from narrata.llm.storage import written
from narrata.llm.surrogates import replace_personal_data
from narrata.llm.tokens import read_added_tokens, read_ranks
from narrata.sources.inputs import read_input


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that aren't toxic, as learned from ``documents`` and ``labels``."""
    rows = toxicity.labelled_sample(read_input(spark, folder, "documents"), read_input(spark, folder, "labels"), "toxic", 8_000)
    return docs.where(toxicity.score_column(F.col("text"), toxicity.fit(rows)) < 0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return simhash.keep_one_of_each(docs, shingle_words=3, max_bits=2)


def replace_private(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with stand-ins for personal data."""
    return replace_personal_data(docs, surrogate_key())


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mixing.mixed_documents(docs, quality_weight(spark, folder)).withColumn("n_chars", F.length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The place of every document's tokens in training sequences."""
    return packing.pack(docs, read_ranks(vocabulary_path()), capacity=1024, end_id=2, added=read_added_tokens(vocabulary_path()))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("personal data", replace_private),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages applied to the ``documents`` table of ``folder``."""
    docs = read_input(spark, folder, "documents")
    for _, stage in STAGES:
        docs = written(stage(spark, docs, folder))
    return docs
