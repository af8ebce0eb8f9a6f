"""Exact deduplication against a persistent index of text digests.

The index is a table bucketed and sorted by digest.  A new batch of documents
is reduced to one row per digest, digests that the index lacks are found by a
sort-merge anti-join, which reads the index without shuffling it, and appended.
"""

from __future__ import annotations

import hashlib
import string

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from pingscope.llm.store import keep

#: Texts with more than this share of a batch's rows are joined apart; there are fewer than 1000.
HOT_SHARE = 0.001


def text_digest(text: str | Column) -> Column:
    """SHA-256 (binary) of the text with A-Z in lower case; null counts as empty."""
    text = F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))
    return F.unhex(F.sha2(F.translate(text, string.ascii_uppercase, string.ascii_lowercase), 256))


def open_index(spark: SparkSession, path: str, buckets: int, id_type: str = "bigint") -> str:
    """Name of the index table stored under ``path``, which is created if new.

    An index keeps the number of buckets it was created with.  Choose it so
    that a bucket's digests (about 50 bytes each) fit in a task's memory.
    """
    name = f"text_digests_{hashlib.md5(path.encode()).hexdigest()[:16]}"
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} (digest BINARY, keep_id {id_type}, copies BIGINT) USING parquet "
              f"CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION '{path}'")
    return name


def deduplicate(docs: DataFrame, index: str, buckets: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Deduplicate a batch against the index table and add its new texts to it.

    Returns one row per input row: ``id``, ``digest``, ``keep_id`` and
    ``copies``.  ``keep_id`` is the id of the row that stays for this text: the
    one the index already has, else the largest id of the batch.  ``copies``
    counts the text's rows in the batch that brought it.

    Texts are equal when they match after lower-casing A-Z; null counts as
    empty.  Rows without an id stay only where no equal row has one, with a
    null ``keep_id``.  An empty batch leaves the index as it is.
    """
    spark = docs.sparkSession
    rows = keep(docs.select(F.col(id_col).alias("id"), text_digest(text_col).alias("digest")), "digests")
    texts = keep(rows.groupBy("digest").agg(F.max("id").alias("keep_id"), F.count("*").alias("copies")), "texts")
    new = texts.hint("merge").join(spark.table(index).select("digest"), "digest", "left_anti")
    new.select("digest", "keep_id", "copies").repartition(buckets, "digest").write.insertInto(index)

    known = spark.table(index)
    hot = F.broadcast(texts.where(F.col("copies") > max(1, HOT_SHARE * rows.count())).select("digest"))
    few = rows.join(hot, "digest", "left_anti").join(known.hint("merge"), "digest")
    many = rows.join(F.broadcast(hot.join(known, "digest")), "digest")
    return few.unionByName(many)
