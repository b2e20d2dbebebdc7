"""Benchmark decontamination: find test passages in training documents.

A benchmark item gives one window for each run of ten consecutive words; an
item of fewer words is one window. The windows are a hash set that goes to every
task, and each document's word windows are looked up in it during the scan. A
set too large to send goes in parts of bounded size, each with a scan of its
own. A hit counts only when the words themselves are equal.
Everything runs in the JVM, and only hits and one row per document are shuffled.

A null or empty text has no words and is clean; so is every document when the
benchmark has no words. Each row is judged on its own, also when ids repeat or
are null. An item without an id marks words but isn't listed.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staffgrid.llm.shared import stored
from staffgrid.llm.words import BREAKS, places, words

WINDOW = 10
#: Windows that are sent to every task at once, about 200 bytes each.
BROADCAST_WINDOWS = 500_000


def window_hash(of: Column, at: Column, length: int) -> Column:
    return F.xxhash64(*(F.get(of, at + i) for i in range(length)))


def benchmark_windows(benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Distinct windows: hash, length, window (words) and the ids of the items that have it."""
    items = benchmark.select("item_id", words(F.col("text")).alias("words")).where(F.size("words") > 0)
    length = F.least(F.size("words"), F.lit(window))
    starts = items.select("item_id", "words", length.alias("length"),
                          F.explode(F.sequence(F.lit(0), F.size("words") - length)).alias("at"))
    return (starts.select("item_id", "length", F.slice("words", F.col("at") + 1, F.col("length")).alias("window"))
            .groupBy("length", "window").agg(F.collect_set(F.col("item_id").cast("string")).alias("items"))
            .withColumn("hash", F.xxhash64(*(F.get("window", F.lit(i)) for i in range(window)))))


def hits(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """``docs`` (with a column ``words``) by window: ``at`` (first word), ``length``, ``items``.

    A document without a hit has one row with a null ``length``.
    """
    windows = benchmark_windows(benchmark, window)
    sizes = {r["length"]: r["count"] for r in windows.groupBy("length").count().collect()}   # at most ``window`` rows
    parts = max(1, math.ceil(sum(sizes.values()) / BROADCAST_WINDOWS))
    if parts > 1:
        docs, windows = stored(docs, "document_words"), stored(windows, "benchmark_windows")
    at = F.col("at")
    lengths = F.array(*(F.struct(F.lit(n).alias("n"), window_hash(F.col("words"), at, n).alias("h")) for n in sorted(sizes) or [window]))
    scanned = docs.withColumn("at", F.explode_outer(places(F.col("words"))))
    if len(sizes) > 1:
        scanned = scanned.withColumn("key", F.explode(lengths)).withColumns({"n": F.col("key.n"), "h": F.col("key.h")}).drop("key")
    else:
        only = next(iter(sizes), window)
        scanned = scanned.withColumns({"n": F.lit(only), "h": window_hash(F.col("words"), at, only)})
    equal = F.slice("words", F.coalesce(at, F.lit(0)) + 1, F.col("n")) == F.col("window")
    same = (F.col("n") == F.col("length")) & (F.col("h") == F.col("hash")) & equal
    part = lambda i: F.broadcast(windows.where(F.pmod("hash", F.lit(parts)) == i) if parts > 1 else windows)
    # The first part also keeps documents without a hit.
    found = scanned.join(part(0), same, "left").where(F.col("length").isNotNull() | (F.coalesce(at, F.lit(0)) == 0))
    return reduce(DataFrame.union, (scanned.join(part(i), same) for i in range(1, parts)), found).drop("n", "h", "hash", "window")


def contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """One row per document: doc_id, text_hash, n_words, spans (word ranges hit), items (ids)."""
    own = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", F.xxhash64("text").alias("text_hash"),
                      words(F.col("text")).alias("words"))
    at = F.coalesce("at", F.lit(0))
    found = hits(own, benchmark, window).select("row", "doc_id", "text_hash", F.size("words").cast("long").alias("n_words"), "items",
                                                at.alias("at"), (at + F.coalesce("length", F.lit(0))).alias("end"))
    # A hit that begins beyond the end of all earlier ones begins a span.
    so_far = Window.partitionBy("row").orderBy("at", "end")
    apart = F.coalesce(F.col("at") > F.max("end").over(so_far.rowsBetween(Window.unboundedPreceding, -1)), F.lit(True))
    spans = (found.withColumn("apart", apart.cast("int")).withColumn("span", F.sum("apart").over(so_far.rowsBetween(Window.unboundedPreceding, 0)))
             .groupBy("row", "span").agg(*(F.first(c).alias(c) for c in ("doc_id", "text_hash", "n_words")), F.min("at").alias("at"),
                                         F.max("end").alias("end"), F.flatten(F.collect_set("items")).alias("items")))
    return (spans.groupBy("row").agg(*(F.first(c).alias(c) for c in ("doc_id", "text_hash", "n_words")),
                                     F.array_sort(F.collect_list(F.when(F.col("end") > F.col("at"), F.struct("at", "end")))).alias("spans"),
                                     F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items")).drop("row"))


def words_hit(spans: Column) -> Column:
    return F.aggregate(spans, F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["at"])


def with_hits(docs: DataFrame, benchmark: DataFrame, window: int, how: str) -> DataFrame:
    """Each document as a struct ``document``, joined with the ``spans`` of contaminated texts by id and hash."""
    found = (contamination(docs, benchmark, window).where(F.size("spans") > 0)
             .select(F.col("doc_id").alias("of_id"), F.col("text_hash").alias("of_text"), "spans").dropDuplicates(["of_id", "of_text"]))
    same = F.col("document.doc_id").eqNullSafe(F.col("of_id")) & (F.xxhash64("document.text") == F.col("of_text"))
    return docs.select(F.struct("*").alias("document")).join(found, same, how)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """``docs`` without the documents that hold a window of the benchmark."""
    return with_hits(docs, benchmark, window, "left_anti").select("document.*")


def cut_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """``docs`` with the words of benchmark windows cut out of their texts."""
    text = F.col("document.text")
    # Words and separators alternate; word n is piece 2 n, or 2 n + 1 if the text begins with a separator.
    split = with_hits(docs, benchmark, window, "left").select(
        "document", "spans", F.regexp_extract_all(text, F.lit(f"[^{BREAKS}]+|[{BREAKS}]+"), F.lit(0)).alias("pieces"),
        F.when(text.rlike(f"^[{BREAKS}]"), 1).otherwise(0).alias("shift"))
    span, n = lambda i: F.get("spans", i), F.size("spans")

    def kept(i: Column) -> Column:
        """The pieces between two spans, and the separators in the second."""
        begin = F.when(i == 0, 0).otherwise(2 * span(i - 1)["end"] + F.col("shift") - 1)
        end = F.when(i == n, F.size("pieces")).otherwise(2 * span(i)["at"] + F.col("shift"))
        inner = F.slice("pieces", end + 1, F.when(i == n, 0).otherwise(2 * (span(i)["end"] - span(i)["at"]) - 1))
        return F.concat(F.slice("pieces", begin + 1, end - begin), F.filter(inner, lambda _, j: j % 2 == 1))

    shorter = F.when(F.col("spans").isNull(), text).otherwise(F.array_join(F.flatten(F.transform(F.sequence(F.lit(0), n), kept)), ""))
    return split.withColumn("shorter", shorter).select(*(F.col("shorter" if c == "text" else f"document.{c}").alias(c) for c in docs.columns))
