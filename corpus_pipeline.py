"""From raw documents to token ids, in five stages.

Each stage takes (spark, docs, data_dir) and returns a table that is written and read again
before the next one.  All but the last keep the columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crease.llm import decontamination, line_quality, near_duplicates, source_mix, token_store
from crease.sources.tables import cut_lineage, read_table, run_dir


def drop_poor_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality field takes for good text."""
    field = line_quality.fit_line_field(docs, read_table(spark, data_dir, "labels"))
    return line_quality.good_documents(docs, field)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_duplicates.without_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return decontamination.without_leaks(docs, read_table(spark, data_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return source_mix.repeat_documents(docs)


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Write the ids of all documents to a store; where each one lies in it."""
    return token_store.stored_documents(spark, docs, run_dir(spark, "tokens"))


STAGES = [
    ("quality classifier", drop_poor_text),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mix", mix_sources),
    ("token ids", tokenize),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the stored documents."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, data_dir), name.replace(" ", "_"))
    return docs
