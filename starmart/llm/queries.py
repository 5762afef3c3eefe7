"""Runnable jobs over a folder of corpus tables: each takes a Spark session and the folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm import (compression_quality, decontamination, licenses, merkle, near_dups, packing, phrases, quality_rules,
                          sentence_spans, site_templates, token_counts, token_planes)
from starmart.session import new_work_path

#: Quality scores from here on count as good.
GOOD_SCORE = 0.3


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _held_out() -> F.Column:
    """A fifth of all documents, by id, from which no model learns."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def repeated_passages_removed(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the passages that stood in the corpus before."""
    return sentence_spans.remove_repeated_passages(_table(spark, folder, "documents"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, from a model that has not seen the held-out fifth."""
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels").where(~_held_out())
    model = compression_quality.fit_compression_model(docs, labels)
    return compression_quality.score_quality(docs, model).select(
        "doc_id", _held_out().alias("held_out"), "score", (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every piece of every document in training sequences of 2048 tokens."""
    return packing.pack_documents(_table(spark, folder, "documents"), _tokenizer("byte_bpe_50k.json"))


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corpus as compressed token planes and return what the files hold of each document."""
    path = new_work_path(spark, "token-planes")
    token_planes.write_token_planes(_table(spark, folder, "documents"), path, _tokenizer("byte_bpe_50k.json"))
    return token_planes.document_checksums(spark, path)


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 2048 tokens."""
    return token_counts.count_tokens(_table(spark, folder, "documents"), _tokenizer("word_bpe_49k.json"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """License phrases and notices in every document."""
    return licenses.scan_licenses(_table(spark, folder, "documents"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document stand in a passage of a benchmark item, and of which items."""
    found = decontamination.find_contamination(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", F.size("hits").cast("long").alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join(F.array_sort("items"), ","), 256).alias("items_sha256"), (F.size("hits") > 0).alias("contaminated"))


def quality_rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of every document and whether the quality rules keep it."""
    docs = _table(spark, folder, "documents")
    rules = quality_rules.fit_quality_rules(docs, _table(spark, folder, "labels").where(~_held_out()))
    return quality_rules.apply_quality_rules(docs.select("doc_id", "text"), rules).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "rule")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies (85 % of shingles in common) that each document belongs to."""
    return near_dups.near_duplicates(_table(spark, folder, "documents"), percent=85)


def record_proofs(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every document in the corpus's Merkle manifest, and what its proof says of a changed copy.

    In the copy a seventh of the documents have another ``n_chars``; exactly these should fail.
    """
    def leaf(n_chars: F.Column) -> F.Column:
        return merkle.record_hash(F.col("doc_id"), F.col("source"), F.col("lang"), n_chars, F.col("text"))

    changed = F.crc32(F.col("doc_id").cast("string")) % 7 == 0
    docs = _table(spark, folder, "documents").withColumn("copy", F.when(changed, leaf(F.col("n_chars") + 1)))
    proofs = merkle.prove_rows(docs, leaf(F.col("n_chars")), F.col("lang"), F.col("doc_id"), ["doc_id", "copy"])
    return proofs.select("doc_id", "leaf", "subroot", "root", F.sha2(F.array_join("path.node", ""), 256).alias("proof_sha256"),
                         merkle.folded(F.coalesce("copy", "leaf"), F.col("path")).alias("folded_root")).withColumn(
                             "verified", F.col("folded_root") == F.col("root"))


def page_articles(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return site_templates.extract_articles(_table(spark, folder, "pages")).select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def corpus_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The strongest collocations of each language of the corpus."""
    return phrases.find_collocations(_table(spark, folder, "documents"))
