"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that the one before kept and is written as Parquet before the next
begins, so a lost executor or a restart costs one stage at most.  All but the last return the columns
they were given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerscope.llm import mixing, packing, private_data, quality, simhash
from ledgerscope.llm.tables import read_table, settled


# Shares of all tokens by margin (source, lang, topic) and value, such as {"lang": {"en": 0.7, "de": 0.3}}; documents
# are only left out of the mixture to meet them.
MIXTURE_TARGETS: dict[str, dict[str, float]] = {}


def keep_good_texts(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drop documents that the quality classifier rejects; it learns from the labels table."""
    model = quality.fit_quality(docs, read_table(spark, base, "labels"))
    # Without a model nothing can be rejected.
    return docs if model is None else docs.where(quality.quality_score(model) >= quality.KEEP_SCORE)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash.first_of_each_group(docs)


def redact_private_data(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Replace personal data in the texts by its kind and state the new lengths."""
    return docs.withColumn("text", private_data.redacted(private_data.fit_candidates(docs))).withColumn(
        "n_chars", F.length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Sample documents so that sources, languages and topics meet ``MIXTURE_TARGETS``; without targets all stay, and
    those of small sources, languages and topics are repeated."""
    return mixing.mixture_of(docs, MIXTURE_TARGETS)


def pack_sequences(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Cut the texts into token pieces and give each its place in a training sequence."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality classifier", keep_good_texts),
    ("near-duplicates", drop_near_duplicates),
    ("personal data", redact_private_data),
    ("source mixture", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """All stages over the documents table; returns the packed pieces."""
    docs = read_table(spark, base, "documents")
    for _, stage in STAGES[:-1]:
        docs = settled(stage(spark, docs, base))
    return STAGES[-1][1](spark, docs, base)
