"""Packing of tokenised documents into sequences of a fixed length.

Which lengths share a sequence is planned on the length histogram, which has
at most one entry per possible length whatever the corpus. The configuration
linear program asks for the fewest sequences whose fillings (configurations)
hold every piece. Multiplicative weights solve it: lengths that lag behind
gain weight, and a knapsack by dynamic programming finds the filling of the
greatest weight. Rounding uses whole numbers of each filling while pieces last
and puts the few left over where they fit best.

The plan gives each length its places in order. Spark numbers the pieces of a
length in salted groups, so a length that many documents share is not one
task, and each piece looks its place up by its number.

A null or empty text is one piece that holds the closing id alone. Rows that
repeat an id are packed as documents of their own.
"""

from __future__ import annotations

import os
import re
from array import array
from collections import defaultdict
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staffgrid.llm.shared import ship, stored

ship(__name__)

CLOSING_ID = 0
CAPACITY = 2048
#: Words that a task remembers with their ids.
REMEMBERED = 400_000
#: Pieces numbered in one group.
GROUP_ROWS = 5_000
#: Bytes of texts tokenised together.
CHUNK = 2_000_000
SPACE, NEWLINE, APOSTROPHE = b" \n'"
PIECES = "doc_id long, copy long, piece int, start long, length long, ids_crc32 long, ids binary"


def byte_kinds() -> np.ndarray:
    """What each byte says of its character: 1 letter, 2 digit, 3 sign, 4 visible; 0 unknown or white space.

    Only characters led by C2, E1, E2 or E3 can be white space beyond ASCII.
    """
    kinds = np.zeros(256, np.uint8)
    kinds[0x21:0x7F] = [1 if chr(c).isalpha() else 2 if chr(c).isdigit() else 3 for c in range(0x21, 0x7F)]
    kinds[0xC3:0xF5] = 4
    kinds[0xE1:0xE4] = 0
    return kinds


KINDS = byte_kinds()


def word_starts(text: np.ndarray) -> np.ndarray:
    """Marks bytes of UTF-8 ``text`` where a token begins whatever stands around.

    That is so at a single space or line break between visible characters, after
    such a line break, and where letters, digits and signs meet. An apostrophe
    may belong to the letters after it.
    """
    kinds = KINDS[text]
    inner = (text & 0xC0) == 0x80
    for _ in range(3):                                          # a character has up to three more bytes
        kinds[1:] = np.where(inner[1:], kinds[:-1], kinds[1:])
    visible, starts = kinds > 0, np.zeros(len(text), bool)
    between = visible[:-2] & visible[2:]
    broken = between & (text[1:-1] == NEWLINE)
    starts[1:-1] = broken | between & (text[1:-1] == SPACE)
    starts[2:] |= broken
    known = visible & (kinds < 4)
    starts[1:] |= known[:-1] & known[1:] & (kinds[:-1] != kinds[1:]) & (text[:-1] != APOSTROPHE)
    return starts


class WordEncoder:
    """Token ids of texts, each distinct word encoded once.

    The vocabulary splits text before it merges, so what lies between two sure
    starts of tokens can be encoded apart. Its added tokens, such as
    ``<|endoftext|>``, are words of their own wherever a text has them.
    """

    def __init__(self, vocabulary: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.added = [t.content.encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.any_added = re.compile(b"|".join(map(re.escape, sorted(self.added, key=len, reverse=True))))
        self.known: dict[str, bytes] = {}

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """Little-endian unsigned 32-bit ids of each UTF-8 text."""
        joined = b"".join(texts)
        if not joined:
            return [b""] * len(texts)
        ends = np.cumsum([0, *map(len, texts)])
        starts = word_starts(np.frombuffer(joined, np.uint8))
        if any(token in joined for token in self.added):
            for begin, text in zip(ends.tolist(), texts):
                for found in self.any_added.finditer(text):
                    a, b = begin + found.start(), begin + found.end()
                    starts[a:b] = False
                    starts[a] = starts[b: b + 1] = True
        starts[ends[ends < len(joined)]] = True
        bounds = np.append(np.flatnonzero(starts), len(joined))
        words = pa.LargeStringArray.from_buffers(len(bounds) - 1, pa.py_buffer(bounds), pa.py_buffer(joined)).dictionary_encode()
        distinct = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        if len(self.known) > REMEMBERED:
            self.known.clear()
        new = [w for w in distinct if w not in self.known]
        self.known.update((w, array("I", e.ids).tobytes())
                          for w, e in zip(new, self.tokenizer.encode_batch_fast(new, add_special_tokens=False)))
        ids = pa.array([self.known[w] for w in distinct], pa.large_binary()).take(words.indices)
        _, offsets, data = ids.buffers()
        at = np.frombuffer(offsets, np.int64)[np.searchsorted(bounds, ends)].tolist()
        return [data[a:b].to_pybytes() for a, b in zip(at, at[1:])]


def cut(vocabulary, capacity: int, with_ids: bool):
    """Tokenise documents and cut those over ``capacity`` ids; ``ids`` is null unless wanted."""

    def run(batches):
        encoder = WordEncoder(vocabulary)
        for batch in batches:
            ids, copies = batch.column("doc_id").to_pylist(), batch.column("copy").to_pylist()
            texts = [t or b"" for t in batch.column("text").cast(pa.binary()).to_pylist()]
            first = 0
            while first < len(texts):
                last, size = first + 1, len(texts[first])
                while last < len(texts) and size < CHUNK:
                    size += len(texts[last])
                    last += 1
                rows = []
                for doc, copy, data in zip(ids[first:last], copies[first:last], encoder.encode(texts[first:last])):
                    data += np.array([CLOSING_ID], "<u4").tobytes()
                    n = len(data) // 4
                    ends = range((n - 1) % capacity + 1, n + 1, capacity)
                    starts = [0, *ends[:-1]]
                    for i, (a, b) in enumerate(zip(starts, ends)):
                        part = data[4 * a: 4 * b]
                        rows.append((doc, copy, i, a, b - a, crc32(part), part if with_ids else None))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary()))],
                    ["doc_id", "copy", "piece", "start", "length", "ids_crc32", "ids"])
                first = last
    return run


def knapsack(values: np.ndarray) -> list[int]:
    """The longest piece in the most valuable filling of each room up to the capacity.

    ``values`` has the value of a piece of each length from 0 to the capacity;
    a zero ends the filling.
    """
    capacity = len(values) - 1
    best, longest = np.zeros(capacity + 1), [0] * (capacity + 1)
    for room in range(1, capacity + 1):
        tried = values[room:0:-1] + best[:room]
        at = int(tried.argmax())
        best[room] = tried[at]
        longest[room] = room - at if best[room] > 0 else 0
    return longest


def filling_with(length: int, longest: list[int]) -> dict[int, int]:
    """The most valuable filling {length: pieces} that holds a piece of ``length``."""
    filling, room = {length: 1}, len(longest) - 1 - length
    while longest[room]:
        filling[longest[room]] = filling.get(longest[room], 0) + 1
        room -= longest[room]
    return filling


def fractional_plan(counts: np.ndarray, step: float) -> dict[tuple, float]:
    """Amounts of fillings that together hold ``counts`` pieces of each length.

    Multiplicative weights: a piece is worth its tokens, and less the further
    its length is ahead of the others; a length that is fully placed is worth
    nothing. One knapsack prices the fillings of all lengths. They are taken
    until a length in them has advanced by ``step`` of its pieces, then priced
    anew.
    """
    lengths = np.arange(len(counts))
    placed, amounts = np.where(counts > 0, 0.0, 1.0), defaultdict(float)
    while (open_ := np.flatnonzero(placed < 1 - 1e-6)).size:
        lead = placed - placed[open_].min()
        longest = knapsack(np.where(placed < 1 - 1e-6, lengths * np.exp(-lead), 0))
        limit = np.minimum(placed + step, 1)
        for length in open_[::-1].tolist():
            filling = filling_with(length, longest)
            amount = min((limit[x] - placed[x]) * counts[x] / held for x, held in filling.items())
            if amount > 1e-6:
                for x, held in filling.items():
                    placed[x] += amount * held / counts[x]
                amounts[tuple(sorted(filling.items(), reverse=True))] += amount
    return amounts


def best_fit(counts: np.ndarray) -> dict[tuple, int]:
    """Place pieces, longest first, each where it leaves the least room."""
    capacity = len(counts) - 1
    open_: dict[int, dict[tuple, int]] = defaultdict(dict)      # room left -> filling -> sequences
    open_[capacity][()] = int(counts.sum())
    rooms = np.zeros(capacity + 1, bool)
    rooms[capacity] = True
    for length in np.flatnonzero(counts)[::-1].tolist():
        left = int(counts[length])
        while left:
            room = length + int(rooms[length:].argmax())
            filling, times = next(iter(open_[room].items()))
            each = min(room // length, left)
            used = min(times, left // each)
            del open_[room][filling]
            if times > used:
                open_[room][filling] = times - used
            rooms[room] = bool(open_[room])
            rest, grown = room - each * length, (*filling, (length, each))
            open_[rest][grown] = open_[rest].get(grown, 0) + used
            rooms[rest] = True
            left -= each * used
    return {f: n for same in open_.values() for f, n in same.items() if f}


def plan_sequences(counts: np.ndarray, step: float = 0.5) -> list[tuple[tuple, int]]:
    """Fillings, as ((length, pieces), ...), and how many sequences have each.

    ``counts`` has the number of pieces of each length from 0 to the capacity.
    """
    left, plan = counts.copy(), []
    capacity = len(counts) - 1
    plan.append((((capacity, 1),), int(left[capacity])))
    left[capacity] = 0
    for filling, amount in sorted(fractional_plan(left, step).items(), key=lambda x: -x[1]):
        if sum(length * held for length, held in filling) == capacity:
            times = min(int(np.ceil(amount)), *(int(left[length]) // held for length, held in filling))
            for length, held in filling:
                left[length] -= times * held
            plan.append((filling, times))
    return [x for x in [*plan, *best_fit(left).items()] if x[1]]


def places(plan: list[tuple[tuple, int]]) -> pd.DataFrame:
    """Where the pieces of each length go, as runs of their numbers."""
    rows, numbered, sequence = [], defaultdict(int), 0
    for filling, times in plan:
        offset = 0
        for length, held in filling:
            rows.append((length, numbered[length], held, sequence, offset))
            numbered[length] += times * held
            offset += length * held
        sequence += times
    return pd.DataFrame(rows, columns=["length", "number", "held", "sequence", "offset"]).sort_values(["length", "number"], ignore_index=True)


def place_of(runs: pd.DataFrame):
    """A function of (length, number) that gives each piece its sequence and offset."""
    numbers, held, sequence, offset = (runs[c].to_numpy(np.int64) for c in ("number", "held", "sequence", "offset"))
    wide = (runs["length"].to_numpy(np.int64) << 48) + numbers

    @F.pandas_udf("sequence_id long, offset long")
    def look_up(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        at = np.searchsorted(wide, (length.to_numpy(np.int64) << 48) + number.to_numpy(np.int64), "right") - 1
        past = number.to_numpy(np.int64) - numbers[at]
        return pd.DataFrame({"sequence_id": sequence[at] + past // held[at],
                             "offset": offset[at] + past % held[at] * length.to_numpy(np.int64)})
    return look_up


def numbered_by_length(pieces: DataFrame) -> DataFrame:
    """Add ``number``: each piece's place, from 0, among those of its length."""
    groups = max(1, pieces.count() // GROUP_ROWS)
    dealt = pieces.withColumn("salt", F.pmod(F.xxhash64("copy", "piece"), F.lit(groups)))
    earlier = Window.partitionBy("size").orderBy("salt_of").rowsBetween(Window.unboundedPreceding, -1)
    before = dealt.groupBy(F.col("length").alias("size"), F.col("salt").alias("salt_of")).count().select(
        "size", "salt_of", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    inner = Window.partitionBy("length", "salt").orderBy("copy", "piece")
    return (dealt.withColumn("within", F.row_number().over(inner) - 1)
            .join(before, (F.col("length") == F.col("size")) & (F.col("salt") == F.col("salt_of")))
            .withColumn("number", F.col("before") + F.col("within")))


def pack(docs: DataFrame, vocabulary_path: str, capacity: int = CAPACITY, with_ids: bool = True) -> DataFrame:
    """One row per piece: doc_id, piece, start, length, ids, ids_crc32, sequence_id, offset.

    ``ids`` holds the piece's token ids as little-endian unsigned 32-bit
    numbers, ``ids_crc32`` their checksum. Without ``with_ids``, a plan alone
    is wanted, and the ids are neither stored nor returned. ``offset`` is its place in its sequence, without gaps.
    ``vocabulary_path`` names a file of the driver; tasks get its content.
    """
    with open(vocabulary_path, encoding="utf-8") as f:
        vocabulary = f.read()
    texts = docs.select("doc_id", F.monotonically_increasing_id().alias("copy"), "text")
    pieces = texts.mapInArrow(cut(vocabulary, capacity, with_ids), PIECES)
    pieces = stored(pieces if with_ids else pieces.drop("ids"), "token_pieces")
    counts = np.zeros(capacity + 1, np.int64)
    for length, n in pieces.groupBy("length").count().collect():   # at most one row for each length
        counts[length] = n
    look_up = place_of(places(plan_sequences(counts)))
    # Pieces are numbered without their ids, which then travel once at most.
    placed = numbered_by_length(pieces.select("copy", "piece", "length")).select(
        F.col("copy").alias("of"), F.col("piece").alias("part"), look_up("length", "number").alias("place"))
    return (pieces.join(placed, (F.col("copy") == F.col("of")) & (F.col("piece") == F.col("part")))
            .select("doc_id", "piece", "start", "length", *["ids"] * with_ids, "ids_crc32", "place.sequence_id", "place.offset"))
