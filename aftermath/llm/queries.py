"""The corpus operators applied to whole tables: ``(spark, tables_dir) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aftermath.llm import chat, curve_shards, decontamination, language_model, line_cleaning, middle_fill, ngram_join, packing, passages, quality, token_counts, url_rules
from aftermath.session import prepare

# Address rules of the example crawl: host and path, and what to do with pages there.
PAGE_RULES = [("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow")]


def ready(spark: SparkSession) -> None:
    """Prepare a session; texts go to Python in batches small enough for documents of any length."""
    prepare(spark)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One of the Parquet tables in a folder."""
    ready(spark)
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """A public tokenizer's file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of each document under a unigram vocabulary of 32,000 pieces."""
    return token_counts.count_tokens(table(spark, tables_dir, "documents"), tokenizer_file("piece_bpe_32k.model"))


def language_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How well the words of each document fit between their neighbours."""
    return language_model.pseudo_likelihood(table(spark, tables_dir, "documents"))


def text_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quality score for each document, learned on two thirds of the labelled ones."""
    docs, labels = table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    scores, _ = quality.quality_scores(docs, labels.where(~held_out))
    return scores.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Base figures of each document and whether line-first cleaning keeps it."""
    report = line_cleaning.line_report(table(spark, tables_dir, "documents"))
    return report.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "n_lost_words")


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold benchmark questions, also with other numbers or names."""
    return decontamination.find_questions(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place in training sequences of 2,048 tokens."""
    return packing.pack_documents(table(spark, tables_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which crawled pages the address rules allow, aliases included."""
    pages = table(spark, tables_dir, "pages")
    return url_rules.judge_pages(pages, spark.createDataFrame(PAGE_RULES, "rule string, verdict string"))


def copied_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages of each document that an earlier one holds already."""
    return passages.repeated_passages(table(spark, tables_dir, "documents"))


def training_chats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logged conversations without snapshots of longer ones, as training text."""
    return chat.render_conversations(table(spark, tables_dir, "conversations"))


def near_copy_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents grouped by 90 % similarity of their three-word shingles."""
    return ngram_join.similar_documents(table(spark, tables_dir, "documents"))


def middle_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of each document's fill-in-the-middle text and of the text rebuilt from it."""
    filled = middle_fill.with_restored(middle_fill.fill_middle(table(spark, tables_dir, "documents")))
    return filled.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"), F.sha2("restored", 256).alias("restored_sha256"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The place of each document in 40 equal shards that readers can pick by language, source and length."""
    text = F.coalesce("text", F.lit(""))
    rows = table(spark, tables_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), "lang", "source", "n_chars"
    )
    placed = curve_shards.shard_along_curve(rows, ["lang", "source", "n_chars"], 40, ties=["n_chars", "text_crc32", "doc_id"])
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
