"""The operators applied to a folder of tables: (spark, folder) -> DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from pingscope.llm import decontaminate, exact_dedup, line_dedup, lm_score, mixing, near_dedup, quality, sharding, spelling, token_records, toxicity, url_filter, whitening
from pingscope.session import new_run_dir
from pingscope.sources.tables import read_table

#: Longest rule that fits a url decides.
URL_RULES = (("org/", "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block"), ("com/fr/", "allow"), ("com/de/", "block"))
SHARDS = 40
#: File of the tokenizer folder, and the id that ends each document.
TOKENIZER, END_ID = "word_bpe_49k.json", 2
#: About one word in so many loses a letter before variants are looked for, which shows how well they are found.
TYPO_EVERY = 97
#: Deliveries in which documents reach the line index.
LINE_BATCHES = 4


def source_mixture(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The training mixture of all documents: small sources up to twice, large ones once, in training order."""
    return mixing.mix_sources(read_table(spark, sf_dir, "documents")).withColumnRenamed("id", "doc_id")


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of each document is benchmark text; contaminated from one word in twenty."""
    found = decontaminate.contamination(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))
    return found.select(
        F.col("id").alias("doc_id"), "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), is_contaminated().alias("contaminated"))


def is_contaminated() -> Column:
    """A document counts as contaminated when benchmark passages hold a twentieth of its words."""
    return (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))


def exact_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which row stays for each text, worked out against a new digest index."""
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    index = exact_dedup.open_index(spark, new_run_dir(spark, "digest-index"), buckets)
    found = exact_dedup.deduplicate(read_table(spark, sf_dir, "documents"), index, buckets)
    return found.select(F.col("id").alias("doc_id"), "keep_id", F.col("copies").alias("group_size"),
                        (F.col("id") == F.col("keep_id")).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256"))


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents that share four fifths of their four-word shingles."""
    groups = near_dedup.near_duplicates(read_table(spark, sf_dir, "documents"), k=4)
    return groups.select(F.col("id").alias("doc_id"), "n_shingles", F.col("component").alias("component_id"),
                         (F.col("id") == F.col("component")).alias("kept"))


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Allow or block each page by its url."""
    model = url_filter.train(url_filter.labelled_urls(spark))
    return url_filter.judge_urls(read_table(spark, sf_dir, "pages"), model, URL_RULES).select(
        F.col("id").alias("page_id"), "host", "path", "rule", "verdict", "score")


def balanced_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Forty shards whose row counts differ by one at most."""
    rows = sharding.assign_shards(read_table(spark, sf_dir, "documents"), SHARDS)
    return rows.select(F.col("id").alias("doc_id"), "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def is_held_out(folds: int, fold: int) -> Column:
    """Rows that models never learn from: their checksum of ``doc_id`` has this remainder."""
    return F.crc32(F.col("doc_id").cast("string")) % folds == fold


def toxic_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labels."""
    docs, labels = read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    model = toxicity.train(docs, labels.where(~is_held_out(5, 0)))
    scored = toxicity.toxicity(docs, model).withColumnRenamed("id", "doc_id")
    return scored.select("doc_id", is_held_out(5, 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "direct", "misspelled", "quoted")


def token_ids(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Write the token ids of ``docs`` to record files and check what the files hold."""
    folder = new_run_dir(spark, "token-records")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    index = token_records.write_records(docs, folder, tokenizer, END_ID, by_word=True)
    records = token_records.read_records(index, folder, tokenizer, END_ID)
    return records.select(F.col("id").alias("doc_id"), "start", "n_tokens", F.crc32("ids").alias("ids_crc32"), "file", "offset")


def document_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token ids of all documents in record files: where each lies, with its checksum."""
    return token_ids(spark, read_table(spark, sf_dir, "documents"))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality of every document, learned from heuristics that vote, without any labels."""
    docs = read_table(spark, sf_dir, "documents")
    scored = quality.quality(docs, quality.train(docs))
    return scored.select(F.col("id").alias("doc_id"), "score", (F.col("score") >= 0.5).alias("kept"), "votes", "vote_score")


def text_log_probabilities(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How probable each document is under a model of six sevenths of the documents."""
    scored = lm_score.score_texts(read_table(spark, sf_dir, "documents"), ~is_held_out(7, 2)).withColumnRenamed("id", "doc_id")
    return scored.select("doc_id", is_held_out(7, 2).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def spelling_variants(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words of all documents with the more frequent word that each is a variant of."""
    words = spelling.vocabulary(read_table(spark, sf_dir, "documents"), typo_every=TYPO_EVERY)
    return spelling.spelling_variants(words).select("word", "form", "root", "n", "n_near", "form_n")


def whitened_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All embeddings along their four leading principal components, scaled to unit variance."""
    return whitening.whitened_embeddings(read_table(spark, sf_dir, "embeddings")).withColumnRenamed("id", "vec_id")


def repeated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents without the lines that one with a smaller id holds, taken in against a new line index."""
    runs = line_dedup.LineRuns(spark, new_run_dir(spark, "line-runs"), int(spark.conf.get("spark.sql.shuffle.partitions")))
    kept = line_dedup.drop_repeated_lines(read_table(spark, sf_dir, "documents"), runs, batches=LINE_BATCHES)
    return kept.select(F.col("id").alias("doc_id"), "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
