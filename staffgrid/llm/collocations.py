"""Phrases whose words stand together more often than chance would have it.

Counting is one multikey quicksort of suffix pointers. Each word of the corpus
begins a suffix of up to five words; suffixes with equal first words form a
partition, and its size is the number of times that those words occur in a row.

1. Blocks of text send their distinct words, hashed, to key ranges, which
   number the frequent words. No phrase goes on past an infrequent word.
2. Suffixes are routed by their leading words, in order, to ranges of about
   equal size; their borders come from a sample. A block sends equal suffixes
   once, with their number. A common first word is split by the words after it.
3. Each range sorts its suffix pointers: three-way partitions by one word after
   the other. Partitions that are too small are given up at once, but for those
   at the range's borders, which may go on in the next range.

Everything is counted for each language. Null and blank texts have no words, a
null language is ``und``, and repeated rows count once each.
"""

from __future__ import annotations

import itertools
import math
from collections import defaultdict

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staffgrid.llm.shared import packed, ship, stored, unpacked
from staffgrid.llm.substring_dedup import by_range

ship(__name__)

WORDS = 5                         # most words of a phrase
BLOCK_BYTES = 16_000_000
#: Suffixes in a range, and the distance of the sampled ones.
RANGE_SUFFIXES = 4_000_000
SAMPLED = 50_000
#: Most sampled suffixes that are brought together to choose borders.
BORDER_SAMPLE = 500_000
ENDS = b".,;:!?\n\v\f\r"
FOLD = bytes(10 if c in ENDS else c + 32 if 65 <= c <= 90 else c for c in range(256))


def read_words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
    """Tokens as numbers, from 1 in order of the words' hashes and 0 between pieces; the hashes; the words."""
    known: defaultdict = defaultdict()
    known.default_factory = known.__len__
    known[b"."]
    tokens, first = [], 0
    while first < len(texts):
        last, size = first, 0
        while last < len(texts) and size < 2_000_000:
            size, last = size + len(texts[last]), last + 1
        found = (b"\n".join(texts[first:last]) + b"\n").translate(FOLD).replace(b"\n", b" . ").split()
        tokens.append(np.fromiter(map(known.__getitem__, found), np.int32, len(found)))
        first = last
    words = list(known)[1:]
    keys = np.fromiter(map(xxhash.xxh64_intdigest, words, itertools.repeat(42)), np.uint64, len(words))      # as xxhash64() in SQL
    order = np.argsort(keys)
    rank = np.zeros(len(words) + 1, np.int32)
    rank[order + 1] = np.arange(1, len(words) + 1)
    return rank[np.concatenate(tokens)], keys[order], [words[i] for i in order]


def suffixes(tokens: np.ndarray) -> list[np.ndarray]:
    """The words from each place on, 0 after the end of its piece."""
    padded = np.append(tokens, np.zeros(WORDS - 1, tokens.dtype))
    columns = [tokens]
    for i in range(1, WORDS):
        columns.append(np.where(columns[-1] == 0, 0, padded[i: i + len(tokens)]))
    return columns


def read_blocks(batches):
    """Texts of one language as word numbers, with a sample of their suffixes as hashes."""
    block = TaskContext.get().partitionId() << 32
    for batch in batches:
        by_language = defaultdict(list)
        for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").cast(pa.binary()).to_pylist()):
            by_language[lang].append(text or b"")
        for lang, texts in by_language.items():
            part = np.cumsum([len(t) for t in texts]) // BLOCK_BYTES
            cuts = np.flatnonzero(np.diff(part)) + 1
            for a, b in zip([0, *cuts], [*cuts, len(texts)]):
                tokens, keys, words = read_words(texts[a:b])
                hashes, n = np.append(np.zeros(1, np.uint64), keys), int(np.count_nonzero(tokens))
                sample = np.stack([hashes[c] for c in suffixes(tokens)], 1)[block % 997 * 50 % SAMPLED:: SAMPLED]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([block]), pa.array([lang]), pa.array([n]), pa.array([packed(tokens=tokens)], pa.binary()),
                     pa.array([packed(keys=keys, times=np.bincount(tokens, minlength=len(hashes))[1:].astype(np.int32))], pa.binary()),
                     pa.array([[w.decode("utf-8", "replace") for w in words]], pa.list_(pa.string())), pa.array([sample.tobytes()], pa.binary())],
                    ["block", "lang", "n_words", "tokens", "vocabulary", "words", "sample"])
                block += 1


def ask(bits: int):
    def run(batches):
        for batch in batches:
            for block, lang, vocabulary in zip(*(batch.column(c).to_pylist() for c in ("block", "lang", "vocabulary"))):
                v = unpacked(vocabulary)
                if rows := [(lang, r, block, v["keys"][a:b].tobytes(), v["times"][a:b].tobytes()) for r, a, b in by_range(v["keys"], bits)]:
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], ["lang", "range", "block", "keys", "times"])
    return run


def number_frequent(least: int):
    """Number a range's frequent words from 0 in order; others get -1. A row without block lists their hashes."""
    def run(table: pa.Table) -> pa.Table:
        asked = table.column("keys").to_pylist()
        keys, at = np.unique(np.frombuffer(b"".join(asked), np.uint64), return_inverse=True)
        total = np.zeros(len(keys), np.int64)
        np.add.at(total, at, np.frombuffer(b"".join(table.column("times").to_pylist()), np.int32))
        frequent = total >= least
        number = np.where(frequent, np.cumsum(frequent) - 1, -1).astype(np.int32)
        answers = [x.tobytes() for x in np.split(number[at], np.cumsum([len(k) // 8 for k in asked])[:-1])]
        n = table.num_rows + 1
        return pa.table({"block": [*table.column("block").to_pylist(), None], "lang": [table.column("lang")[0].as_py()] * n,
                         "range": [table.column("range")[0].as_py()] * n, "answer": pa.array([*answers, keys[frequent].tobytes()], pa.binary()),
                         "n": [int(frequent.sum())] * n})
    return run


def place_of(border: np.ndarray, columns: list[np.ndarray], keys: np.ndarray, numbers: np.ndarray) -> int:
    """Where the suffix ``border``, given as hashes, stands among sorted ones; ``keys`` are the hashes of ``numbers``."""
    low, high = 0, len(columns[0])
    for key, column in zip(border, columns):
        at = int(np.searchsorted(keys, key)) if key else 0
        exact = not key or (at < len(keys) and keys[at] == key)
        word = 0 if not key else numbers[at] if at < len(keys) else np.iinfo(np.int32).max
        left = low + int(np.searchsorted(column[low:high], word))
        if not exact:
            return left
        low, high = left, low + int(np.searchsorted(column[low:high], word, "right"))
    return low


def route(borders: np.ndarray, width: int):
    """Send each block's distinct suffixes of frequent words, in order, to the ranges between ``borders``."""
    def run(blocks: pa.Table, answers: pa.Table) -> pa.Table:
        rows = []
        for lang, tokens, vocabulary in zip(*(blocks.column(c).to_pylist() for c in ("lang", "tokens", "vocabulary"))):
            numbers = [np.zeros(1, np.int32)]
            for r, answer in sorted(zip(answers.column("range").to_pylist(), answers.column("answer").to_pylist())):
                own = np.frombuffer(answer, np.int32)
                numbers.append(np.where(own < 0, 0, (r << width | own) + 1).astype(np.int32))
            numbers = np.concatenate(numbers)
            columns = suffixes(numbers[unpacked(tokens)["tokens"]])
            columns = [c[columns[0] > 0] for c in columns]
            wide = [c.astype(np.uint64) for c in columns]
            order = np.lexsort((wide[4], wide[2] << np.uint64(32) | wide[3], wide[0] << np.uint64(32) | wide[1]))
            columns = [c[order] for c in columns]
            new = np.append(True, np.any([c[1:] != c[:-1] for c in columns], axis=0))[: len(order)]
            first = np.flatnonzero(new)
            times, columns = np.diff(np.append(first, len(order))).astype(np.int32), [c[first] for c in columns]
            known = numbers[1:] > 0
            keys = unpacked(vocabulary)["keys"][known]
            cuts = [0, *(place_of(b, columns, keys, numbers[1:][known]) for b in borders), len(first)]
            rows += [(lang, r, packed(times=times[a:b], **{f"word{i}": c[a:b] for i, c in enumerate(columns)}))
                     for r, (a, b) in enumerate(zip(cuts, cuts[1:])) if a < b]
        langs, ranges, parts = zip(*rows) if rows else ([], [], [])
        return pa.table({"lang": pa.array(langs, pa.string()), "range": pa.array(ranges, pa.int64()), "suffixes": pa.array(parts, pa.binary())})
    return run


def count_phrases(columns: list[np.ndarray], times: np.ndarray, least: int) -> dict[bytes, int]:
    """Phrases that occur ``least`` times, as big-endian word numbers, by multikey quicksort of suffix pointers."""
    found = {}
    open_ = [(np.arange(len(times)), 0, b"")]
    while open_:
        pointers, depth, phrase = open_.pop()
        if times[pointers].sum() < least:
            continue
        words = columns[depth][pointers]
        pivot = words[len(words) // 2]
        less, same = words < pivot, words == pivot
        open_ += [(pointers[less], depth, phrase), (pointers[~(less | same)], depth, phrase)]
        equal = pointers[same]
        if pivot and (n := int(times[equal].sum())) >= least:
            longer = phrase + int(pivot).to_bytes(4)
            found[longer] = n
            if depth + 1 < len(columns):
                open_.append((equal, depth + 1, longer))
    # The first and last suffix's partitions may go on in the next range.
    for edge in (np.min, np.max):
        pointers, phrase = np.arange(len(times)), b""
        for column in columns:
            word = edge(column[pointers])
            if not word:
                break
            pointers, phrase = pointers[column[pointers] == word], phrase + int(word).to_bytes(4)
            found[phrase] = int(times[pointers].sum())
    return found


def sort_range(least: int):
    def run(table: pa.Table) -> pa.Table:
        parts = [unpacked(p) for p in table.column("suffixes").to_pylist()]
        times = np.concatenate([p["times"] for p in parts]).astype(np.int64)
        found = count_phrases([np.concatenate([p[f"word{i}"] for p in parts]) for i in range(WORDS)], times, least)
        return pa.table({"lang": pa.array([table.column("lang")[0].as_py()] * len(found), pa.string()),
                         "phrase": pa.array(list(found), pa.binary()), "times": pa.array(list(found.values()), pa.int64())})
    return run


def list_frequent(width: int):
    """The number and hash of each frequent word."""
    def run(batches):
        for batch in batches:
            for lang, r, keys in zip(*(batch.column(c).to_pylist() for c in ("lang", "range", "answer"))):
                keys = np.frombuffer(keys, np.int64)
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(keys), pa.string()), pa.array((r << width) + np.arange(len(keys)) + 1), pa.array(keys)], ["lang", "number", "key"])
    return run


def choose_borders(blocks: DataFrame) -> np.ndarray:
    """Sampled suffixes, as hashes, that cut the corpus into ranges of about equal size."""
    n_words, n_blocks = blocks.agg(F.sum("n_words"), F.count("*")).first()
    n_words = n_words or 0
    share = max(1, math.ceil(n_words / SAMPLED / BORDER_SAMPLE))
    rows = blocks.where(F.pmod(F.hash("block"), F.lit(share)) == 0).select("sample").collect()
    sample = np.frombuffer(b"".join(r.sample for r in rows), np.uint64).reshape(-1, WORDS)
    sample = sample[np.lexsort(sample.T[::-1])]
    n = min(len(sample), math.ceil(n_words / RANGE_SUFFIXES))
    return np.unique(sample[np.arange(1, n) * len(sample) // n], axis=0) if n > 1 else sample[:0]


def frequent_phrases(blocks: DataFrame, least: int) -> tuple[DataFrame, DataFrame]:
    """(lang, phrase, times) of all frequent phrases, single words included, and (lang, number, key) of their words."""
    bits = max(0, math.ceil(math.log2(max(1, blocks.count()) / 8)))
    asked = blocks.select("block", "lang", "vocabulary").mapInArrow(ask(bits), "lang string, range long, block long, keys binary, times binary")
    answers = stored(asked.groupBy("lang", "range").applyInArrow(
        number_frequent(least), "block long, lang string, range long, answer binary, n long"), "frequent_words")
    width = max(1, (answers.agg(F.max("n")).first()[0] or 0).bit_length())
    if bits + width > 31:
        raise ValueError("over a billion frequent words: raise the least number of occurrences")
    routed = (blocks.select("block", "lang", "tokens", "vocabulary").groupBy("block")
              .cogroup(answers.where("block IS NOT NULL").select("block", "range", "answer").groupBy("block"))
              .applyInArrow(route(choose_borders(blocks), width), "lang string, range long, suffixes binary"))
    counted = routed.groupBy("lang", "range").applyInArrow(sort_range(least), "lang string, phrase binary, times long")
    phrases = counted.groupBy("lang", "phrase").agg(F.sum("times").alias("times")).where(F.col("times") >= least)
    words = answers.where("block IS NULL").mapInArrow(list_frequent(width), "lang string, number long, key long")
    return stored(phrases, "frequent_phrases"), words


def collocations(docs: DataFrame, least: int = 100, top: int = 2000) -> DataFrame:
    """The best ``top`` phrases of each language: lang, rank, phrase, a, l, r, n, score.

    A phrase of 2 to 5 words that occurs ``a`` times, ``least`` or more, is cut
    into two parts with ``l`` and ``r`` occurrences. Its score is how many times
    a exceeds what chance gives ``n`` words, in thousandths; the cut that
    explains it best counts. Phrases that occur only within a longer one are
    left out.
    """
    blocks = stored(docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text").mapInArrow(
        read_blocks, "block long, lang string, n_words long, tokens binary, vocabulary binary, words array<string>, sample binary"), "word_blocks")
    phrases, words = frequent_phrases(blocks, least)
    size = lambda c: F.octet_length(c) / 4
    long_ones = phrases.where(size("phrase") > 1).select("lang", "phrase", F.col("times").alias("a"), size("phrase").cast("int").alias("words"))
    cuts = long_ones.select("*", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k")).selectExpr(
        "*", "substring(phrase, 1, 4 * k) AS left", "substring(phrase, 4 * k + 1) AS right")
    part = lambda side, n: phrases.select(F.col("lang").alias(f"{side}_lang"), F.col("phrase").alias(f"{side}_phrase"), F.col("times").alias(n))
    cuts = stored(cuts.join(part("left", "l"), F.expr("lang = left_lang AND left = left_phrase"))
                  .join(part("right", "r"), F.expr("lang = right_lang AND right = right_phrase"))
                  .select("lang", "phrase", "a", "words", "k", "l", "r", "left", "right"), "phrase_cuts")
    inner = cuts.where("k = words - 1 AND l = a").select("lang", F.col("left").alias("phrase")).union(
        cuts.where("k = 1 AND r = a").select("lang", F.col("right").alias("phrase")))
    n_words = blocks.groupBy("lang").agg(F.sum("n_words").alias("n"))
    score = F.expr("(CAST(a AS DECIMAL(19, 0)) * 1000 * n) DIV (CAST(l AS DECIMAL(19, 0)) * r)")
    scored = (cuts.join(n_words, "lang").groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
              .join(inner, ["lang", "phrase"], "left_anti").select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score"))
    # Ties at the end are settled by the phrases' text.
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"))
    chosen = stored(scored.withColumn("place", F.rank().over(best)).where(F.col("place") <= top), "best_phrases")
    numbers = chosen.select("lang", "phrase", F.posexplode(F.expr("transform(sequence(1, octet_length(phrase), 4), i -> CAST(conv(hex(substring(phrase, i, 4)), 16, 10) AS BIGINT))")).alias("at", "number"))
    keyed = numbers.join(words, ["lang", "number"])
    named = (blocks.select("lang", F.explode("words").alias("word")).withColumn("key", F.expr("xxhash64(word)"))
             .join(keyed.select("lang", "key").distinct(), ["lang", "key"], "left_semi").groupBy("lang", "key").agg(F.first("word").alias("word")))
    texts = keyed.join(named, ["lang", "key"]).groupBy("lang", "phrase").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("at", "word"))), lambda x: x["word"]), " ").alias("text"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "text")
    return (chosen.join(texts, ["lang", "phrase"]).withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= top)
            .select("lang", "rank", F.col("text").alias("phrase"), "a", "l", "r", "n", "score"))
