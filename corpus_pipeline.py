"""From raw documents to packed training sequences.

Repetitive documents go first, since every later step is cheaper without them;
then near duplicates, passages that occurred earlier, and documents that hold a
benchmark passage. What is left is packed into sequences of token ids. Each
stage is written before the next one reads it, so a lost executor never costs
more than the stage at hand.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffgrid.llm.decontamination import drop_contaminated
from staffgrid.llm.packing import pack
from staffgrid.llm.repetition import drop_repetitive
from staffgrid.llm.shared import stored
from staffgrid.llm.simhash import drop_near_duplicates
from staffgrid.llm.substring_dedup import drop_repeated_substrings


def quality_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the repetition rules."""
    return drop_repetitive(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return drop_near_duplicates(docs, shingle=4, max_distance=4)


def repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the passages that an earlier one has; ``n_chars``, if there, follows the text."""
    shorter = drop_repeated_substrings(docs)
    if "n_chars" not in docs.columns:
        return shorter
    length = F.when(F.col("n_chars").isNotNull(), F.char_length("text")).cast(shorter.schema["n_chars"].dataType)
    return shorter.withColumn("n_chars", length)


def decontamination(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without a passage of the benchmark."""
    return drop_contaminated(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def packing(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token pieces of all documents and their places in sequences of 2,048."""
    return pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("quality_rules", quality_rules),
    ("near_duplicates", near_duplicates),
    ("repeated_passages", repeated_passages),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of ``tables_dir``."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name)
    return docs
