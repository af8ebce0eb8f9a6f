"""From raw documents to token records for training, in five stages.

Each stage takes (spark, docs, folder of tables) and returns a DataFrame.  All
but the last return documents with the columns they came with.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, functions as F

from pingscope.llm import decontaminate, mixing, near_dedup, queries, toxicity
from pingscope.llm.store import keep
from pingscope.sources.tables import read_table


def _without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Documents whose id is not among ``ids``; rows without an id stay."""
    ids = ids.select(F.col("id").alias("id")).distinct().alias("gone").hint("shuffle_hash")
    return docs.alias("docs").join(ids, F.col("docs.doc_id") == F.col("gone.id"), "left_anti")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are not toxic, as learned from four fifths of the labels."""
    labels = read_table(spark, sf_dir, "labels").where(~queries.is_held_out(5, 0))
    return toxicity.drop_toxic(docs, toxicity.train(docs, labels))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares four fifths of its five-word shingles."""
    return _without(docs, near_dedup.near_duplicates(docs).where("id != component"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents of which less than a twentieth is benchmark text."""
    return _without(docs, decontaminate.contamination(docs, read_table(spark, sf_dir, "benchmark")).where(queries.is_contaminated()))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document as often as the mixture uses it: once or, in small sources, up to twice."""
    uses = mixing.mix_sources(docs).select("id").alias("mixture").hint("shuffle_hash")
    return docs.alias("docs").join(uses, F.col("docs.doc_id").eqNullSafe(F.col("mixture.id"))).select("docs.*")


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids in record files; returns each document's place and checksum."""
    return queries.token_ids(spark, docs)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("source_mixing", mix_sources),
    ("token_records", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table, each written before the next starts."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = keep(stage(spark, docs, sf_dir), name)
    return STAGES[-1][1](spark, docs, sf_dir)
