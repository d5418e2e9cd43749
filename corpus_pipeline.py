"""From raw documents to packed training sequences.

Stages run in order; each reads what the stage before it has written as Parquet. All but the last
return documents with the columns they came with.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import lines, mixing, packing, simhash, toxicity
from strata.session import new_lake_root


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity score stays under the threshold; empty texts stay."""
    labels = spark.read.parquet(f"{sf_dir.rstrip('/')}/labels.parquet")
    model = toxicity.fit_labelled(docs, labels)
    return docs.filter(toxicity.toxicity_score(model, F.col("text")) < toxicity.THRESHOLD)


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without repeated lines; those of which nothing is left go.

    Null and repeated ids are kept apart by row, and no column but text and n_chars changes.
    """
    others = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"])
    out = lines.dedup_lines(docs.select("doc_id", "text", others.alias("others")))
    has_word = F.coalesce(F.col("text").rlike(r"[^\x20\x09-\x0D]"), F.lit(False))
    out = out.filter((F.size("removed_lines") == 0) | has_word)
    changed = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return out.select(*[changed.get(c, F.col("others")[c]).alias(c) for c in docs.columns])


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of each near-duplicate group, whatever the ids; texts without words are
    one group."""
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"))
    groups = simhash.near_duplicates(rows.select("row", "doc.text"), "row")
    stays = groups.filter("doc_id = component_id").select(F.col("doc_id").alias("row"))
    return rows.join(stays, "row", "left_semi").select("doc.*")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated so that all sources weigh the same, in random order."""
    return mixing.mix_sources(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token sequences of at most 1,024 ids, none of which crosses documents."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents under ``sf_dir`` and return the packed sequences."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    folder = f"{new_lake_root(spark)}/corpus-{uuid.uuid4().hex[:8]}"
    for name, stage in STAGES:
        path = f"{folder}/{name}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
