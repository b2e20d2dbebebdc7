"""The text operators applied to a folder of tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffgrid.llm import (chat, collocations, decontamination, jaccard_join, language_model, licences, packing, quality, repetition, simhash,
                           substring_dedup, token_alignment, urls)


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def comma_joined(values) -> F.Column:
    return F.array_join(values, ",")


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which words of each document are a benchmark passage, and of which items."""
    found = decontamination.contamination(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))
    n_hit = decontamination.words_hit(F.col("spans"))
    return found.select("doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(comma_joined("items"), 256).alias("items_sha256"), (F.size("spans") > 0).alias("contaminated"))


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block each page by its URL. A page's label is that of the document of the same id."""
    pages, labels = table(spark, tables_dir, "pages"), table(spark, tables_dir, "labels")
    bad = (F.col("quality") == 0) | (F.col("toxic") == 1)
    labelled = pages.join(labels, F.col("page_id") == F.col("doc_id")).select("url", F.coalesce(bad, F.lit(False)).alias("bad"))
    return urls.judge_urls(pages, labelled)


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document's token pieces go in training sequences of 2,048."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return packing.pack(table(spark, tables_dir, "documents"), vocabulary, with_ids=False)


def repetition_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How repetitive each document is, and whether it is kept."""
    return repetition.repetition_report(table(spark, tables_dir, "documents"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's fingerprint and the smallest id among its near duplicates."""
    grouped = simhash.near_duplicates(table(spark, tables_dir, "documents"))
    return grouped.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log10 probability of each document under a model of the corpus."""
    return language_model.score_documents(table(spark, tables_dir, "documents"))


def licence_mentions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences that each document names or quotes."""
    found = licences.scan_licences(table(spark, tables_dir, "documents"))
    names = F.filter("found", lambda x: x["name"])
    labels = lambda notices: comma_joined(F.array_sort(F.array_distinct(F.transform(notices, lambda x: x["label"]))))
    at = F.transform(names, lambda x: x["at"].cast("long"))
    return found.select("doc_id", "n_words", F.size(names).cast("long").alias("n_base"), F.array_min(at).alias("first_word"),
                        F.array_max(at).alias("last_word"), labels(names).alias("base_labels"), labels(F.col("found")).alias("labels"),
                        F.coalesce(F.array_max(F.transform("found", lambda x: x["score"])), F.lit(0.0)).alias("score"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document repeats earlier text, and what is left of it."""
    found = substring_dedup.repeated_substrings(table(spark, tables_dir, "documents"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"),
                        F.sha2("kept", 256).alias("kept_sha256"))


def chat_turns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each conversation's turns with the role found from its text, in canonical form."""
    turns = table(spark, tables_dir, "conversations")
    return chat.format_chats(turns.select("conv_id", "turn", "text"), turns)


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is of low quality or toxic, by its text and its source."""
    labels = table(spark, tables_dir, "labels").groupBy("doc_id").agg(
        F.coalesce(F.max((F.col("quality") == 0) | (F.col("toxic") == 1)), F.lit(False)).alias("bad"))
    return quality.classify(table(spark, tables_dir, "documents"), labels)


def aligned_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of two vocabularies cover each document."""
    folder = os.environ["TOKENIZER_DIR"]
    aligned = token_alignment.align_tokens(table(spark, tables_dir, "documents"), os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))
    return aligned.drop("groups")


def phrase_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each language's phrases whose words belong together."""
    return collocations.collocations(table(spark, tables_dir, "documents"))


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's number of shingles and the smallest id among documents nearly equal to it."""
    return jaccard_join.similar_documents(table(spark, tables_dir, "documents"))
