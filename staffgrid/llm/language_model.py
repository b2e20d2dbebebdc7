"""Language-model scoring with a weighted backoff automaton.

The states are the n-grams of one and two words, and a root. From state ``uv``
an arc for every word ``w`` seen after it has weight ``log P(w | uv)``. Any
other word takes the failure arc to state ``v``, at the price of the mass that
``uv`` leaves to unseen words, from there perhaps the next one to the root,
whose arcs are the word frequencies. Each probability is smoothed toward that of
the next shorter state. A text is read once from left to right: the state is
the two words just read, and the weights of the arcs taken add up.

The model is as large as the corpus, so no machine holds it. Texts are read into
blocks of bounded size; a long text continues in several pieces, each of which
carries the two words before it. Each block lists its distinct n-grams in order,
with their training counts, and sends each key range to the task that sums it;
the answer is the list of totals in the same order. A block then has the part of
the automaton that its own texts can reach. A frequent n-gram is one entry per
block, however often it occurs.

Words are lower-cased (A-Z) runs of anything but white space; an end token
closes each text. Null and blank texts hold the end token alone. Repeated rows
count, and are scored, once each. A row with a null id takes part in training.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staffgrid.llm.shared import packed, ship, stored, stored_by, unpacked

ship(__name__)

#: Bytes of text in a block, and in a piece of a longer text.
BLOCK_BYTES = 8_000_000
#: Virtual observations that each state gives to its failure arc.
STRENGTH = 20.0
END = np.uint64(xxhash.xxh64_intdigest(b" end"))
#: Stands before the first word's state, where there is no state of two words yet.
NOTHING = np.uint64(xxhash.xxh64_intdigest(b" nothing"))
MIX = np.uint64(0x9E3779B97F4A7C15)
ORDERS = (0, 1, 2)
#: Blocks' worth of n-grams in a key range.
RANGE_BLOCKS = 2
#: Bits of an n-gram's hash beyond those that number the blocks. A block has up to 2**20 n-grams of an order, so
#: in a corpus of any size one in 2**16 shares its hash with another and is counted with it. Words have all 64 bits.
SPARE_BITS = 36
BLOCK = "row array<long>, doc_id array<long>, held_out array<boolean>, tokens binary"
SCORES = "row long, doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, score double"


def held_out(doc_id: Column) -> Column:
    """The fixed seventh of all ids that the model doesn't learn from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 7 == 2, F.lit(False))


def by_byte(numbers: np.ndarray) -> np.ndarray:
    """All first bytes of the numbers, then all second ones and so on: small numbers then compress well."""
    return np.ascontiguousarray(numbers).view(np.uint8).reshape(-1, numbers.itemsize).T.ravel()


def from_bytes(data: np.ndarray, kind: type) -> np.ndarray:
    """The numbers that :func:`by_byte` was given."""
    return data.reshape(np.dtype(kind).itemsize, -1).T.copy().view(kind).ravel()


def squeezed(numbers: np.ndarray) -> bytes:
    """64-bit numbers, compressed, after their count."""
    return len(numbers).to_bytes(4, "little") + pa.compress(by_byte(numbers), codec="zstd", asbytes=True)


def unsqueezed(data: bytes, kind: type = np.int64) -> np.ndarray:
    """The numbers that :func:`squeezed` was given."""
    size = 8 * int.from_bytes(data[:4], "little")
    return from_bytes(np.frombuffer(pa.decompress(data[4:], size, codec="zstd"), np.uint8), kind)


def pieces(text: str | None) -> Iterator[np.ndarray]:
    """The tokens of a text in parts of bounded size, each after the two tokens before it."""
    data = (text or "").encode("utf-8", "replace").lower()
    before, start = np.array([NOTHING, END]), 0
    while start is not None:
        cut = re.compile(rb"[ \t-\r]").search(data, start + BLOCK_BYTES)
        words = data[start:cut.start() if cut else None].split()
        tokens = np.r_[before, np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))]
        yield tokens if cut else np.r_[tokens, END]
        before, start = tokens[-2:], cut.start() if cut else None


def read_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts as blocks of tokens, one row each."""
    def block() -> pa.RecordBatch:
        words, word = np.unique(np.concatenate([p[3] for p in parts]), return_inverse=True)
        tokens = packed(words=by_byte(np.diff(words, prepend=np.uint64(0))), word=by_byte(word.astype(np.int32)), lengths=np.array([len(p[3]) for p in parts]))
        rows, ids, held, _ = zip(*parts)
        return pa.RecordBatch.from_arrays([pa.array([list(rows)], pa.list_(pa.int64())), pa.array([list(ids)], pa.list_(pa.int64())),
                                           pa.array([list(held)], pa.list_(pa.bool_())), pa.array([tokens], pa.binary())],
                                          ["row", "doc_id", "held_out", "tokens"])
    parts, size = [], 0
    for batch in batches:
        for row, doc_id, held, text in zip(*(batch.column(c) for c in ("row", "doc_id", "held_out", "text"))):
            for tokens in pieces(text.as_py()):
                parts.append((row.as_py(), doc_id.as_py(), held.as_py(), tokens))
                size += 8 * len(tokens)
                if size >= BLOCK_BYTES:
                    yield block()
                    parts, size = [], 0
    if parts:
        yield block()


class Grams:
    """The n-grams that end at each token of a block: distinct keys in order, and each token's place among them."""

    def __init__(self, tokens: bytes, key_bits: int):
        block = unpacked(tokens)
        words, word = np.cumsum(from_bytes(block["words"], np.uint64), dtype=np.uint64), from_bytes(block["word"], np.int32)
        self.lengths = block["lengths"] - 2
        starts = np.cumsum(block["lengths"]) - block["lengths"]
        self.own = np.ones(len(word), bool)                       # the two tokens before a piece only tell its state
        self.own[starts] = self.own[starts + 1] = False
        last = words[word]
        self.begins = np.r_[False, False, last[:-2] == NOTHING]
        self.keys, self.at, gram = [words], [word], last
        for _ in ORDERS[1:]:
            state = np.r_[NOTHING, gram[:-1]]
            gram = (state ^ (state >> np.uint64(29))) * MIX + last
            keys, at = np.unique(gram >> np.uint64(64 - key_bits), return_inverse=True)
            self.keys.append(keys)
            self.at.append(at)


def ask(orders: tuple[int, ...], range_bits: int, key_bits: int):
    """A block's training counts, one row for each of ``orders`` and each key range."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, held, tokens in ((b, h.as_py(), t.as_py()) for batch in batches for b, h, t in zip(*(batch.column(c) for c in ("block", "held_out", "tokens")))):
            grams = Grams(tokens, key_bits)
            learnt = grams.own & ~np.repeat(np.array(held, bool), grams.lengths + 2)
            rows = []
            for order in orders:
                bounds = np.array([r << ((key_bits if order else 64) - range_bits) for r in range(1 << range_bits)], np.uint64)
                keys, counted = grams.keys[order], learnt & ~grams.begins if order == 2 else learnt
                counts = np.bincount(grams.at[order], counted, len(keys)).astype(np.int64)
                cuts = np.r_[np.searchsorted(keys, bounds), len(keys)]
                rows += [(r, order, squeezed(np.diff(keys[a:b], prepend=np.uint64(0))), squeezed(counts[a:b])) for r, (a, b) in enumerate(zip(cuts, cuts[1:])) if a < b]
            ranges, asked, keys, counts = zip(*rows)
            yield pa.RecordBatch.from_arrays([pa.array(ranges, pa.int64()), pa.array([block.as_py()] * len(rows), pa.int64()), pa.array(asked, pa.int64()),
                                              pa.array(keys, pa.binary()), pa.array(counts, pa.binary())], ["range", "block", "order", "keys", "counts"])
    return run


def total(table: pa.Table) -> pa.Table:
    """Sum one key range of one order over all blocks and answer each block in its own order."""
    asked = table.select(["range", "block", "order", "keys", "counts"]).to_pylist()
    parts = [np.cumsum(unsqueezed(r["keys"], np.uint64), dtype=np.uint64) for r in asked]
    keys, ends = np.concatenate(parts), np.cumsum([len(p) for p in parts])
    counts = np.concatenate([unsqueezed(r["counts"]) for r in asked])
    _, at = np.unique(keys, return_inverse=True)
    sums = np.bincount(at, counts).astype(np.int64)
    answers = [squeezed(a) for a in np.split(sums[at], ends[:-1])]
    # The range's own totals go with its first answer.
    first = np.arange(len(asked)) == 0
    words = first & (asked[0]["order"] == 0)
    return pa.table({"block": [r["block"] for r in asked], "range": [r["range"] for r in asked], "order": [r["order"] for r in asked],
                     "totals": pa.array(answers, pa.binary()), "types": words * int((sums > 0).sum()), "tokens": words * int(sums.sum())})


def traverse(tokens: int, types: int, strength: float, key_bits: int):
    """Read each text of a block through its part of the automaton."""

    def run(blocks: pa.Table, answers: pa.Table) -> pa.Table:
        grams = Grams(blocks.column("tokens")[0].as_py(), key_bits)
        rows = sorted(answers.select(["order", "range", "totals"]).to_pylist(), key=lambda r: (r["order"], r["range"]))
        seen = [np.concatenate([unsqueezed(r["totals"]) for r in rows if r["order"] == o])[grams.at[o]] for o in ORDERS]
        step = root_arc = np.log10((seen[0] + 1) / (tokens + types + 1))
        for order in ORDERS[1:]:
            left = np.r_[0, seen[order - 1][:-1]] + strength          # how often the state was left, with its failure arc
            arc = np.log10((seen[order] + strength * 10 ** step) / left)
            step = np.where(seen[order] > 0, arc, np.log10(strength / left) + step)
        starts = np.cumsum(grams.lengths) - grams.lengths
        sums = lambda values: np.add.reduceat(values[grams.own], starts)
        row, doc_id, held = (blocks.column(c)[0].values for c in ("row", "doc_id", "held_out"))
        return pa.table({"row": row, "doc_id": doc_id, "held_out": held, "n_tokens": grams.lengths, "n_known": sums((seen[0] > 0).astype(np.int64)),
                         "base_score": sums(root_arc), "score": sums(step)})
    return run


def score_documents(docs: DataFrame, strength: float = STRENGTH) -> DataFrame:
    """Train on all documents not held out and score every document.

    ``base_score`` is the log10 probability by word frequencies alone,
    ``score`` that of the automaton.
    """
    texts = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", held_out(F.col("doc_id")).alias("held_out"), "text")
    blocks = stored_by(texts.mapInArrow(read_blocks, BLOCK).withColumn("block", F.monotonically_increasing_id()), "block", "token_blocks")
    n_blocks = max(blocks.count(), 1)
    range_bits = math.ceil(math.log2(max(n_blocks / RANGE_BLOCKS, 1)))
    key_bits = min(SPARE_BITS + math.ceil(math.log2(n_blocks)), 64)

    def totals(*orders: int) -> DataFrame:
        asked = blocks.mapInArrow(ask(orders, range_bits, key_bits), "range long, block long, order long, keys binary, counts binary")
        return asked.groupBy("range", "order").applyInArrow(total, "block long, range long, order long, totals binary, types long, tokens long")

    words = stored(totals(0), "word_totals")
    tokens, types = (int(x or 0) for x in words.agg(F.sum("tokens"), F.sum("types")).first())
    answers = words.union(totals(1, 2)).select("block", "range", "order", "totals")
    read = blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(traverse(tokens, types, strength, key_bits), SCORES)
    sums = [F.sum(c).alias(c) for c in ("n_tokens", "n_known", "base_score", "score")]
    return read.groupBy("row", "doc_id", "held_out").agg(*sums).select(
        "doc_id", "held_out", "n_tokens", "n_known", F.lit(tokens).cast("long").alias("train_tokens"), "base_score", "score")
