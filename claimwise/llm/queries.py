"""The corpus operators over whole stored tables, each with one row per input row or result.

Tokenizer files are looked up in the folder named by ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimwise.llm import (
    collocations,
    language,
    licenses,
    line_quality,
    main_text,
    mixing,
    packing,
    passages,
    periodic_runs,
    simhash,
    tokens,
    top_products,
    toxicity,
)


def _table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def word_tokenizer() -> str:
    """The tokenizer file that training sequences are made with."""
    return _tokenizer("word_bpe_49k.json")


def documents_without_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of each document repeats an earlier one, and a digest of the words that stay."""
    kept = passages.remove_repeated_passages(_table(spark, base_dir, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_words", "n_removed", passages.word_digest("kept_text").alias("kept_sha256"))


def document_token_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it is longer than a context of 1024 tokens."""
    counted = tokens.count_tokens(_table(spark, base_dir, "documents"), _tokenizer("byte_bpe_50k.json"))
    return counted.select("doc_id", "n_bytes", "n_tokens", "over_limit")


def source_mixture(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words the weighted mix of sources takes from each document, and into which shards each time."""
    planned = mixing.plan_mix(_table(spark, base_dir, "documents"))
    return planned.select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("times")).alias("taken"), "times", "shards"
    )


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each document's text measures and whether the quality rules keep it."""
    judged = line_quality.judge_documents(_table(spark, base_dir, "documents"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 4096 tokens."""
    return packing.pack_documents(_table(spark, base_dir, "documents"), word_tokenizer())


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each document's fingerprint in hexadecimal and the smallest id of its near-duplicate group."""
    groups = simhash.near_duplicate_groups(_table(spark, base_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def nearest_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 embeddings with the largest inner product with every twentieth one."""
    vectors = _table(spark, base_dir, "embeddings")
    return top_products.top_products(vectors, vectors.where(F.col("vec_id") % 20 == 0))


def document_licenses(spark: SparkSession, base_dir: str) -> DataFrame:
    """The licence notices in each document."""
    found = licenses.scan_licenses(_table(spark, base_dir, "documents"))
    return found.select(
        "doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"
    )


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of each document, by a model that has not seen the fifth of them held out."""
    docs = _table(spark, base_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = language.train_language_model(docs.where(~held_out))
    found = language.identify_language(docs, model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "trusted")


def page_main_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main text of each web page."""
    pages = _table(spark, base_dir, "pages")
    found = main_text.extract_main_text(pages, main_text.train_extractor(pages))
    return found.select("page_id", "url", "text", "n_chars")


def run_summary(docs: DataFrame) -> DataFrame:
    """How many runs of repeated passages each document has, its strongest one, and digests of all and of what stays."""
    found = periodic_runs.collapse_runs(docs).withColumn("best", periodic_runs.strongest_run("runs"))
    lines = F.transform("runs", lambda x: F.concat(F.concat_ws(",", x.start, x.length, x.period), F.lit("\n")))
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"),
        passages.word_digest("collapsed_text").alias("collapsed_sha256"),
    )


def word_collocations(spark: SparkSession, base_dir: str) -> DataFrame:
    """The phrases of each language whose words attract each other most."""
    return collocations.find_collocations(_table(spark, base_dir, "documents"))


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """How toxic each document is, by a model that has not seen the labels of the quarter held out."""
    docs = _table(spark, base_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = toxicity.train_toxicity_model(docs, _table(spark, base_dir, "labels").where(~held_out))
    found = toxicity.score_toxicity(docs, model)
    return found.select("doc_id", held_out.alias("held_out"), "score", "predicted")
