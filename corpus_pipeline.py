"""From raw documents to packed training sequences.

Each stage takes (spark, docs, data_dir), where ``docs`` is what the stage before
kept, and is written as Parquet before the next one reads it.  ``data_dir`` holds
the other tables, such as the benchmark.  doc_id must be unique.  Documents without
one are compared by exact text only and otherwise kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from framelake.llm import decontamination, exact_dedup, language_id, near_duplicates, packing, tokens
from framelake.llm.store import save
from framelake.sources.tables import read_table


def clear_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose text is clearly in one of the corpus's languages."""
    return language_id.keep_clear(docs, language_id.fit(docs))


def without_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each text."""
    return exact_dedup.drop_copies(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group with nearly the same wording."""
    kept = near_duplicates.near_duplicate_components(docs).where("doc_id = component_id").select("doc_id")
    return docs.join(save(kept, "kept"), "doc_id", "left_semi").unionByName(docs.where("doc_id is null"))


def without_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that do not repeat passages of the benchmark."""
    found = decontamination.contamination(docs, read_table(spark, data_dir, "benchmark"))
    return docs.join(save(found.where("contaminated").select("doc_id"), "contaminated"), "doc_id", "left_anti")


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of all documents' pieces with their places in training sequences."""
    pieces = save(packing.cut_pieces(docs, tokens.vocabulary_path()).withColumn("piece", F.monotonically_increasing_id()), "pieces")
    # Only lengths are packed; the ids join their places afterwards, so no task holds a group's ids.
    placed = packing.pack(pieces.drop("ids"), docs.count()).select("piece", "sequence_id", "offset")
    return pieces.join(placed, "piece").drop("piece")


STAGES = [
    ("language", clear_language),
    ("exact copies", without_copies),
    ("near copies", without_near_copies),
    ("benchmark", without_benchmark),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = save(stage(spark, docs, data_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
