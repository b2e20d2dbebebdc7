"""Quality rules: how much of a text lies inside repeated n-grams and lines.

Each text is measured on its own, so the job is one scan with no shuffle.
Rolling hashes over the word sequence give every window of several lengths a
64-bit number; windows whose number occurs twice are repeated, and the
characters of all words under a repeated window are its coverage.

Words are runs of anything but space, tab and line-break characters. A null or
blank text has no words and fails. Rows are judged independently: repeated
rows get equal verdicts, and a null id changes nothing.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staffgrid.llm.shared import ship

ship(__name__)

MEASURES = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, "
            "n_repeat_words long, base_failed boolean, repeated_chars double, "
            "top_chars double, dup_line_chars double, kept boolean")
SYMBOLS = "#*$%&|<>"
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Limits:
    """Largest share a kept text may have; shares of characters unless named."""

    min_words: int = 10
    repeat_words_pct: int = 20        # words inside repeated 5-word windows
    #: window length -> share inside windows that occur twice or more
    repeated: tuple = ((5, .25), (6, .24), (7, .23), (8, .22), (9, .21), (10, .20))
    #: window length -> share inside the most frequent window
    top: tuple = ((2, .20), (3, .18), (4, .16))
    dup_lines: float = 0.30           # inside lines equal to an earlier one
    symbols_per_word: float = 0.50


def covered(marks: np.ndarray, length: int, n_words: int) -> np.ndarray:
    """Which words lie under a marked window of ``length`` words."""
    edge = np.zeros(n_words + 1, np.int64)
    starts = np.flatnonzero(marks)
    np.add.at(edge, starts, 1)
    np.add.at(edge, starts + length, -1)
    return np.cumsum(edge[:-1]) > 0


def repetition(words: list[bytes], limits: Limits) -> tuple[int, float, float]:
    """Words under repeated 5-grams, and the largest excess of either coverage.

    The coverages are given relative to their limit: over 1 fails.
    """
    n = len(words)
    ids = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, n)
    chars = np.fromiter((len(w.decode("utf-8", "replace")) for w in words), np.int64, n)
    total, repeated, top, n_repeat = max(int(chars.sum()), 1), dict(limits.repeated), dict(limits.top), 0
    worst_repeated = worst_top = 0.0
    rolling = ids.copy()
    for length in range(2, max([5, *repeated, *top]) + 1):
        if n < length:
            break
        rolling = rolling[:-1] * MULTIPLIER + ids[length - 1:]
        _, which, counts = np.unique(rolling, return_inverse=True, return_counts=True)
        if counts.max() < 2:
            break                     # no longer window can repeat either
        if length == 5 or length in repeated:
            under = covered(counts[which] > 1, length, n)
            if length == 5:
                n_repeat = int(under.sum())
            if length in repeated:
                worst_repeated = max(worst_repeated, chars[under].sum() / total / repeated[length])
        if length in top:
            under = covered(which == counts.argmax(), length, n)
            worst_top = max(worst_top, chars[under].sum() / total / top[length])
    return n_repeat, worst_repeated, worst_top


def measure(text: str | None, limits: Limits) -> tuple:
    """All measures of one text, in the order of ``MEASURES``."""
    data = (text or "").encode("utf-8", "replace")
    words = data.split()              # bytes split at ASCII white space only
    n = len(words)
    word_chars = len(b"".join(words).decode("utf-8", "replace"))
    n_symbols = sum(map((text or "").count, SYMBOLS))
    seen: set[bytes] = set()
    n_dup_lines = dup_chars = 0
    for line in data.split(b"\n"):
        if line.strip():
            if line in seen:
                n_dup_lines += 1
                dup_chars += len(b"".join(line.split()).decode("utf-8", "replace"))
            seen.add(line)
    n_repeat, repeated, top = repetition(words, limits) if n else (0, 0.0, 0.0)
    failed = n < limits.min_words or 100 * n_repeat > limits.repeat_words_pct * n
    dup_share = dup_chars / max(word_chars, 1)
    kept = (not failed and repeated <= 1 and top <= 1 and dup_share <= limits.dup_lines
            and n_symbols <= limits.symbols_per_word * n)
    return n, word_chars, n_symbols, n_dup_lines, n_repeat, failed, repeated, top, dup_share, kept


def repetition_measures(text: Column, limits: Limits = Limits()) -> Column:
    """A struct of ``MEASURES`` for each text."""
    names = [m.split()[0] for m in MEASURES.split(", ")]

    @F.pandas_udf(MEASURES)
    def of(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([measure(t, limits) for t in texts], columns=names)

    return of(text)


def repetition_report(docs: DataFrame, limits: Limits = Limits()) -> DataFrame:
    """One row per document: its id and every measure."""
    return docs.select("doc_id", repetition_measures(F.col("text"), limits).alias("m")).select("doc_id", "m.*")


def drop_repetitive(docs: DataFrame, limits: Limits = Limits()) -> DataFrame:
    """``docs`` without the documents that fail a rule; all columns kept."""
    return docs.where(repetition_measures(F.col("text"), limits)["kept"])
