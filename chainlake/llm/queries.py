"""The corpus operators applied to the tables of a folder; each query takes (spark, tables_dir)."""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainlake.llm import alignment, chat, exact_dedup, html_text, licenses, mixing, near_dedup, packing, passages, quality, sharding
from chainlake.llm import pseudonyms as naming


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    return quality.quality_report(table(spark, tables_dir, "documents"))


def best_fit_packing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's token pieces, packed into sequences of 4,096 tokens."""
    return packing.pack_documents(table(spark, tables_dir, "documents"))


def tree_sharding(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's shard and place in it, with 40 shards of near equal bytes."""
    placed = sharding.shard_documents(table(spark, tables_dir, "documents"))
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the one that stays of those with the same text."""
    return exact_dedup.exact_duplicates(table(spark, tables_dir, "documents"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that the mix takes from every document."""
    return mixing.mix_sources(table(spark, tables_dir, "documents"))


def chat_perspectives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every conversation as a training example from each speaker's side."""
    return chat.perspectives(table(spark, tables_dir, "conversations"))


def pseudonyms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its personal numbers, dates and addresses replaced.

    The key comes from ``spark.chainlake.pseudonym.key``; set one that is kept secret. Without it a random key is drawn, and
    the pseudonyms can't be linked with those of another run.
    """
    key = spark.conf.get("spark.chainlake.pseudonym.key", None) or secrets.token_hex(32)
    return naming.pseudonymise(table(spark, tables_dir, "documents"), key)


def main_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    return html_text.main_texts(table(spark, tables_dir, "pages"))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the group of near copies that it belongs to."""
    return near_dedup.near_duplicates(table(spark, tables_dir, "documents"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the words that are left once passages of earlier documents are gone."""
    return passages.remove_repeats(table(spark, tables_dir, "documents"))


def license_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices of every document, and how far they restrict its reuse."""
    return licenses.notice_summary(licenses.license_notices(table(spark, tables_dir, "documents")))


def token_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of two tokenizers line up in every document."""
    return alignment.align_tokenizers(table(spark, tables_dir, "documents"))
