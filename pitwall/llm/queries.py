"""The text operators applied to whole tables of a storage folder.

Each job takes a session and the folder holding the tables as Parquet datasets, and
returns one row per document, page or piece with counts and checksums of what
the operator made.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm import (decontamination, exact_dedup, licences, line_dedup, packing, repeats, simhash,
                         token_store, toxicity, warc)
from pitwall.session import scratch_path

SHINGLE, DISTANCE = 3, 2


def table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base}/{name}.parquet")


def tokenizer(name: str) -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def repeated_passages(spark: SparkSession, base: str) -> DataFrame:
    """What stays of each document without passages of 400 bytes that also stand elsewhere."""
    cut = repeats.remove_repeats(table(spark, base, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def repeated_lines(spark: SparkSession, base: str) -> DataFrame:
    """What stays of each document without runs of three lines or fifty words that stand earlier in the corpus."""
    cut = line_dedup.drop_repeated_lines(table(spark, base, "documents"))
    return cut.select("doc_id", "n_lines", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def web_archive(spark: SparkSession, base: str) -> DataFrame:
    """Pages written as WARC records and read back."""
    path = scratch_path(spark, "archives")
    warc.write_archives(table(spark, base, "pages"), path)
    return warc.read_archives(spark, path)


def held_out(doc_id: str = "doc_id"):
    """True for the fifth of the documents that no classifier learns from."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def toxic_documents(spark: SparkSession, base: str) -> DataFrame:
    """Each document's toxicity, by a classifier fitted to the labels outside the held-out fifth."""
    docs, labels = table(spark, base, "documents"), table(spark, base, "labels")
    model = toxicity.train(docs, labels.filter(~held_out()))
    return (docs.select("doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"),
                        toxicity.toxicity(model).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def licence_notices(spark: SparkSession, base: str) -> DataFrame:
    """Licence phrases and notices in each document."""
    return licences.licence_scan(table(spark, base, "documents"))


def benchmark_leaks(spark: SparkSession, base: str) -> DataFrame:
    """Which benchmark items each document holds ten words or more of."""
    found = decontamination.benchmark_hits(table(spark, base, "documents"), table(spark, base, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), "contaminated")


def near_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Each document's SimHash fingerprint and group."""
    groups = simhash.near_duplicate_groups(table(spark, base, "documents"), SHINGLE, DISTANCE)
    return groups.select("doc_id", "fingerprint", "component_id")


def exact_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Each document's group of equal texts and the one that stays."""
    groups = exact_dedup.duplicate_groups(table(spark, base, "documents"))
    return groups.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def token_files(spark: SparkSession, base: str) -> DataFrame:
    """Documents encoded into token files and read back."""
    files = token_store.write_token_files(table(spark, base, "documents"), scratch_path(spark, "tokens"),
                                          tokenizer("byte_bpe_50k.json"), end_id=0)
    return token_store.read_token_files(files).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def packed_windows(spark: SparkSession, base: str, docs: DataFrame | None = None) -> DataFrame:
    """Documents encoded and packed into windows of 2,048 tokens."""
    docs = table(spark, base, "documents") if docs is None else docs
    packed = packing.pack_documents(docs, tokenizer("word_bpe_49k.json"), end_id=1)
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")
