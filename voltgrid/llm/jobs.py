"""The corpus operators as jobs over a folder of Parquet tables: ``fn(spark, root) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltgrid.llm import (clustering, decontamination, embeddings, licenses, packing, quality, secrets, sharding, simhash, token_files,
                          warc)
from voltgrid.llm.common import new_folder
from voltgrid.llm.tokens import tokenizer_json


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def pack_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Every piece of every document, placed in training sequences of 2048 tokens."""
    sequences = packing.pack_documents(_table(spark, root, "documents"), tokenizer_json("byte_bpe_50k.json"))
    return packing.piece_placements(sequences)


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Each document's SimHash and the group of near duplicates it belongs to."""
    found = simhash.near_duplicates(_table(spark, root, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def archive_pages(spark: SparkSession, root: str) -> DataFrame:
    """All pages written to WARC archives, as read back from them."""
    return warc.archive_pages(_table(spark, root, "pages"))


def balanced_shards(spark: SparkSession, root: str) -> DataFrame:
    """All documents in 40 shards of nearly equal bytes, equal texts together."""
    return sharding.balance_shards(_table(spark, root, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def find_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Passwords, access keys and other secrets in every document."""
    return secrets.secret_report(_table(spark, root, "documents"))


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Which documents hold passages of the benchmark, and how much of them."""
    return decontamination.contamination_report(_table(spark, root, "documents"), _table(spark, root, "benchmark"))


def tokenized_files(spark: SparkSession, root: str) -> DataFrame:
    """All documents' token ids written to compressed files, as read back from them."""
    folder = new_folder(spark, "token-files")
    token_files.write_token_files(_table(spark, root, "documents"), folder, tokenizer_json("word_bpe_49k.json"))
    return token_files.read_token_files(spark, folder)


def near_duplicate_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Each embedding's close neighbours and the group it belongs to."""
    return embeddings.near_vectors(_table(spark, root, "embeddings"))


def find_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Licence notices in every document."""
    return licenses.license_report(_table(spark, root, "documents"))


def classify_quality(spark: SparkSession, root: str) -> DataFrame:
    """Every document's quality score, learned from the labelled ones."""
    return quality.score_quality(_table(spark, root, "documents"), _table(spark, root, "labels"))


def cluster_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The embeddings of 64 components in eight clusters."""
    return clustering.cluster_vectors(_table(spark, root, "embeddings"))
