"""Jobs that apply the operators to whole tables and return what they found as digests."""

from __future__ import annotations

import os
import zlib

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import (
    alignment, language_model, lines, mixing, packing, passages, repetition, search, simhash, token_counts,
    toxicity,
)
from strata.session import new_lake_root


def _documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/documents.parquet")


def _in_fold(column: str, folds: int, fold: int) -> Column:
    """Whether crc32 of the id, as text, leaves ``fold`` when divided by ``folds``."""
    return F.crc32(F.col(column).cast("string")) % folds == fold


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, by a model that never saw a quarter of the labels."""
    docs = _documents(spark, root)
    labels = spark.read.parquet(f"{root.rstrip('/')}/labels.parquet")
    held_out = F.coalesce(_in_fold("doc_id", 4, 2), F.lit(False))
    model = toxicity.fit_labelled(docs, labels.filter(~held_out))
    return toxicity.score_documents(docs, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def language_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """Log10 probability of every document, by a model that never saw a seventh of them."""
    held_out = F.coalesce(_in_fold("doc_id", 7, 2), F.lit(False))
    found = language_model.score_texts(_documents(spark, root), ~held_out)
    return found.select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Every piece of every document in sequences of at most 1,024 tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")

    @F.pandas_udf("long")
    def crc_of_ids(ids: pd.Series) -> pd.Series:
        return ids.map(lambda x: zlib.crc32(x.astype("<u4").tobytes())).astype("int64")

    return packing.pack_documents(_documents(spark, root), tokenizer, control={"<|endoftext|>": 50256}).select(
        "doc_id", "start", "length", crc_of_ids("input_ids").alias("ids_crc32"),
        "doc_tokens", "sequence_id", "offset",
    )


def simhash_components(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate group of every document, with its fingerprint in hex."""
    found = simhash.near_duplicates(_documents(spark, root))
    return found.select("doc_id", simhash.hex_fingerprint().alias("fingerprint"), "component_id")


def mixed_sources(spark: SparkSession, root: str) -> DataFrame:
    """The documents of a mix in which all sources weigh the same: one row per copy."""
    docs = _documents(spark, root)
    return mixing.mix_sources(docs).select("doc_id", "source", "lang", "n_chars", F.sha2("text", 256).alias("text_sha256"))


def repetition_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Repetition counts and verdict of every document."""
    return repetition.judge_repetition(_documents(spark, root)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "n_passage_words", "longest_repeat",
    )


def deduplicated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document without its repeated lines: how many it lost and a digest of the rest."""
    out = lines.dedup_lines(_documents(spark, root))
    return out.select(
        "doc_id", "removed_lines", F.size("removed_lines").cast("long").alias("n_removed"),
        F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"),
    )


def deduplicated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the passages that a smaller document also holds."""
    out = passages.mark_repeats(_documents(spark, root))
    removed = F.aggregate("repeats", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return out.select(
        "doc_id",
        F.octet_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_bytes"),
        removed.alias("n_removed"),
        F.size("repeats").cast("long").alias("n_spans"),
        F.sha2(passages.without_repeats(F.col("text"), F.col("repeats")), 256).alias("kept_sha256"),
    )


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it is over a budget of 1,024 tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    text = F.coalesce("text", F.lit(""))
    tokens = token_counts.tokens_in(token_counts.prefix_tokens(text, tokenizer)).cast("long")
    found = _documents(spark, root).select(
        "doc_id", F.octet_length(text).cast("long").alias("n_bytes"), tokens.alias("n_tokens")
    )
    return found.withColumn("over_limit", F.col("n_tokens") > 1024)


def aligned_tokenizers(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of two tokenizers line up in every document, and how common their links are."""
    folder = os.environ["TOKENIZER_DIR"]
    aligned = alignment.align_tokens(
        _documents(spark, root),
        os.path.join(folder, "byte_bpe_50k.tiktoken"), os.path.join(folder, "piece_bpe_32k.model"),
    )
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    stored = f"{new_lake_root(spark)}/aligned"
    aligned.withColumn("groups_sha256", digest).drop("groups").write.parquet(stored)
    return alignment.rate_links(spark.read.parquet(stored)).select(
        "doc_id", "n_a", "n_b", "n_groups", F.size("links").cast("long").alias("n_links"),
        "n_best", "count_sum", "groups_sha256",
    )


def benchmark_documents(spark: SparkSession, root: str) -> DataFrame:
    """The ten documents closest to every benchmark item, which may quote it."""
    items = spark.read.parquet(f"{root.rstrip('/')}/benchmark.parquet")
    return search.rank_documents(_documents(spark, root), items)
