"""The operators of this subpackage applied to whole tables of a folder."""

from __future__ import annotations

import os
import secrets
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from narrata.llm import attention, html, mixing, packing, resampling, rules, simhash, toxicity, vectors, warc
from narrata.llm.surrogates import replace_personal_data
from narrata.llm.tokens import read_added_tokens, read_ranks
from narrata.session import checkpoint_dir
from narrata.sources.inputs import read_input


def vocabulary_path(folder: str | None = None) -> str:
    """The byte-level BPE vocabulary in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def surrogate_key() -> str:
    """The secret that stand-ins depend on: SURROGATE_KEY, or a new one, so that they can't be guessed."""
    return os.environ.get("SURROGATE_KEY") or secrets.token_hex(16)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best inner products for every hundredth vector of ``embeddings``."""
    return vectors.top_k(read_input(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0, k=10, scale=1024)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and group of near-duplicates of every document."""
    return simhash.near_duplicates(read_input(spark, folder, "documents"), shingle_words=3, max_bits=2)


def document_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    return rules.judge(read_input(spark, folder, "documents"))


def document_quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A learned quality score for every document."""
    return attention.score_quality(read_input(spark, folder, "documents"), read_input(spark, folder, "labels"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return html.extract_text(read_input(spark, folder, "pages"))


def quality_weight(spark: SparkSession, folder: str) -> Column:
    """The learned quality of a ``text`` in tenths, so that rounding errors can't change the order of a mix."""
    rows = toxicity.labelled_sample(read_input(spark, folder, "documents"), read_input(spark, folder, "labels"), "quality", 3_000)
    return F.round(attention.score_column(F.col("text"), attention.fit(rows)), 1)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mix with weighted sources takes from every document, those of good quality first."""
    return mixing.mix(read_input(spark, folder, "documents"), quality_weight(spark, folder))


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A learned toxicity score for every document."""
    return toxicity.score_toxicity(read_input(spark, folder, "documents"), read_input(spark, folder, "labels"))


def documents_without_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with stand-ins for personal data."""
    return replace_personal_data(read_input(spark, folder, "documents"), surrogate_key())


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every document's tokens in training sequences of 1024."""
    return packing.pack(read_input(spark, folder, "documents"), read_ranks(vocabulary_path()), capacity=1024, end_id=2, added=read_added_tokens(vocabulary_path()))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every web page as read back from web archives, with how it is stored there."""
    archives = f"{checkpoint_dir(spark)}/archives-{uuid.uuid4().hex}"
    warc.write_archives(read_input(spark, folder, "pages"), archives)
    records = warc.read_records(warc.index_archives(spark, archives))
    stored = F.when(F.col("type") == "revisit", F.substring_index("digest", ":", -1)).otherwise(F.sha1("payload"))
    return records.select(
        warc.page_of(F.col("record_id")).alias("page_id"), F.col("payload_length").alias("payload_bytes"), stored.alias("payload_digest"),
        F.col("type").alias("record_type"), warc.page_of(F.col("refers_to")).alias("refers_to"), "url",
    )


def benchmark_like_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How much every document resembles the ``benchmark`` texts, and the rank of the 5% drawn by it."""
    return resampling.resample(read_input(spark, folder, "documents"), read_input(spark, folder, "benchmark")).select(
        "doc_id", "n_features", "weight", "score", "rank"
    )
