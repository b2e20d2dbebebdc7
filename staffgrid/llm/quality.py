"""Quality classifier: what a text looks like, and where it comes from.

A logistic model judges the text alone: its shape, and words that mark bad
documents. Its source adds a prior. Labelled documents give each host, and each
section of a host, a rate of bad documents, and few labels say little: a
section's rate is drawn toward its host's, and a host's toward that of all
(empirical Bayes; how strongly follows from how much the rates differ). The
document's log-odds are the sum of both.

The model is fitted on an even sample of about ``SAMPLE`` labelled documents, or all if fewer; the
rates count every label. A null or empty text is judged by its shape, a null
host or section is one of its own, and a source without labels has the rate
above it. Without labels of both kinds every document has the prior 0.5.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staffgrid.llm.shared import ship, stored
from staffgrid.llm.words import words

ship(__name__)

SAMPLE = 20_000
#: Marking words: how many at most, in how many sampled documents at least.
MARKING_WORDS, MIN_DOCUMENTS = 200, 8
TABLE_MARKS, NOISE_MARKS = "|", "#*$%&<>"


def shape(text: str | None, marking: dict[str, float]) -> list[float]:
    """Features of one text, all of moderate size."""
    text = text or ""
    tokens = text.split()
    n = max(len(tokens), 1)
    lines = [x for x in text.split("\n") if x.strip()]
    distinct = set(tokens)
    found = [marking[w] for w in {t.strip(".,;:!?\"'()").lower() for t in distinct} if w in marking]
    return [1.0, math.log1p(len(tokens)) / 5, float(len(tokens) < 10), min(text.count(TABLE_MARKS) / n, 2.0),
            min(sum(map(text.count, NOISE_MARKS)) / n, 3.0), len(distinct) / n,
            1 - len(set(lines)) / max(len(lines), 1), sum(a == b for a, b in zip(tokens, tokens[1:])) / n,
            sum(map(len, tokens)) / n / 10, min(sum(found), 20.0) / 5, float(bool(found))]


def marking_words(sample: DataFrame) -> dict[str, float]:
    """Words far more frequent in bad documents, with their log ratio; at most ``MARKING_WORDS``."""
    totals = sample.agg(F.count("*"), F.sum(F.col("bad").cast("long"))).first()
    n_bad, n_good = totals[1] or 0, totals[0] - (totals[1] or 0)
    by_word = (sample.select("bad", F.explode(F.array_distinct(words(F.col("text")))).alias("word")).groupBy("word")
               .agg(F.sum(F.col("bad").cast("long")).alias("bad"), F.count("*").alias("all")).where(F.col("bad") >= MIN_DOCUMENTS))
    ratio = F.log((F.col("bad") + 0.5) / (n_bad + 1) / ((F.col("all") - F.col("bad") + 0.5) / (n_good + 1)))
    top = by_word.select("word", ratio.alias("ratio")).where("ratio > 2").orderBy(F.desc("ratio"), "word").limit(MARKING_WORDS)
    return {r["word"]: r["ratio"] for r in top.collect()}


def fit_weights(x: np.ndarray, bad: np.ndarray, ridge: float = 1.0) -> np.ndarray:
    """Logistic regression by Newton's method."""
    weights = np.zeros(x.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        weights -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(weights)), x.T @ (p - bad) + ridge * weights)
    return weights


def text_evidence(docs: DataFrame, labels: DataFrame):
    """A function of a text column: log-odds that a text is bad, beyond the sample's rate."""
    share = min(1.0, SAMPLE / max(labels.count(), 1))
    chosen = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < round(1_000_000 * share))
    sample = stored(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"), "labelled_texts")
    marking = marking_words(sample)
    features = F.pandas_udf(lambda texts: pd.Series([shape(t, marking) for t in texts]), "array<double>")
    rows = sample.select(features("text").alias("x"), "bad").toPandas()
    bad = rows["bad"].to_numpy(float)
    if len(set(bad)) < 2:
        return lambda text: F.lit(0.0)
    weights, base = fit_weights(np.stack(rows["x"]), bad), math.log(bad.mean() / (1 - bad.mean()))
    return F.pandas_udf(lambda texts: pd.Series([float(np.dot(shape(t, marking), weights)) - base for t in texts], dtype="float64"), "double")


def strength(rates: DataFrame, toward: Column) -> float:
    """How many labels the rate above is worth, from the spread of ``bad / n`` beyond chance."""
    p = F.col("bad") / F.col("n")
    r = rates.agg(F.sum(F.col("n") * (p - toward) ** 2).alias("spread"), F.sum(toward * (1 - toward)).alias("chance"),
                  F.sum(F.col("n") * toward * (1 - toward)).alias("all"), F.sum("n").alias("n"), F.count("*").alias("k")).first()
    if not r["n"] or not r["all"]:
        return 1.0
    between = max((r["spread"] - r["chance"]) / r["n"], 0.0)
    return float(min(max(r["all"] / r["n"] / between - 1, 1.0), 1e6)) if between else 1e6


def source_rates(docs: DataFrame, labels: DataFrame, host: str, section: str) -> tuple[DataFrame, DataFrame, float]:
    """Shrunk rates of bad documents of each (host, section) and of each host, and the rate of all."""
    counts = stored(docs.select("doc_id", F.col(host).alias("of_host"), F.col(section).alias("of_section")).join(labels, "doc_id").groupBy("of_host", "of_section")
                    .agg(F.count("*").alias("n"), F.sum(F.col("bad").cast("long")).alias("bad")), "source_labels")
    total = counts.agg(F.sum("n"), F.sum("bad")).first()
    overall = ((total[1] or 0) + 1) / ((total[0] or 0) + 2)
    hosts = counts.groupBy(F.col("of_host").alias("host")).agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
    m = strength(hosts, F.lit(overall))
    hosts = stored(hosts.select("host", ((F.col("bad") + m * overall) / (F.col("n") + m)).alias("host_rate")), "host_rates")
    sections = counts.join(hosts, F.col("of_host").eqNullSafe(F.col("host")))
    m = strength(sections, F.col("host_rate"))
    sections = sections.select("of_host", "of_section", ((F.col("bad") + m * F.col("host_rate")) / (F.col("n") + m)).alias("rate"))
    return stored(sections, "section_rates"), hosts, overall


def classify(docs: DataFrame, labels: DataFrame, host: str = "source", section: str = "lang") -> DataFrame:
    """One row per document: doc_id, text_evidence, source_rate, bad_probability, kept.

    ``labels`` has distinct doc_id and a boolean ``bad``. ``host`` and
    ``section`` name the columns that say where a document is from. For tables
    with URLs these are the host and the beginning of the path; without, a
    document's source stands for the host and its language for the path.
    """
    evidence = text_evidence(docs, labels)
    sections, hosts, overall = source_rates(docs, labels, host, section)
    own = docs.select("doc_id", F.col(host).alias("own_host"), F.col(section).alias("own_section"), evidence(F.col("text")).alias("text_evidence"))
    known = (own.join(sections, F.col("own_host").eqNullSafe(F.col("of_host")) & F.col("own_section").eqNullSafe(F.col("of_section")), "left")
             .join(hosts, F.col("own_host").eqNullSafe(F.col("host")), "left"))
    rate = F.coalesce("rate", "host_rate", F.lit(overall))
    odds = F.col("text_evidence") + F.log(rate / (1 - rate))
    bad = 1 / (1 + F.exp(-odds))
    return known.select("doc_id", "text_evidence", rate.alias("source_rate"), bad.alias("bad_probability"), (bad < 0.5).alias("kept"))
