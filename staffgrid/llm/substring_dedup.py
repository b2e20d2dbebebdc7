"""Removal of byte strings that occurred earlier, by prefix-free parsing.

Every 100-byte string that also starts earlier in the corpus is removed, so one
copy of each passage stays. Texts are too many to sort all their suffixes, so
they are parsed first:

1. A rolling hash of 37 bytes runs over each text. Within each 100-byte string
   the smallest hash is the string's trigger; strings in a row with one trigger
   are a phrase. The trigger depends on the string alone, so equal strings lie
   in phrases with equal triggers.
2. Phrases whose trigger occurs once in the corpus can't repeat and go no
   further. Blocks of documents send their distinct triggers to key ranges,
   which answer how many phrases each has in all blocks.
3. The other phrases, each distinct one once, are the dictionary.
   For each key range its suffixes are ranked by doubling, up to 100 bytes;
   with the phrases in the order of the parse, the first of equal suffixes is
   the earliest in the corpus, and the others are marked.

Answers come back in the order of the question, so a block reads its text
again and marks its bytes without an index. A trigger that very many phrases
share, such as that of a footer, is not one group: its strings then are sent by
a hash of their own, each at most once per block.

Texts are UTF-8 bytes and matches never cross documents. A null or short text
loses nothing. Documents are in order of doc_id, null last; rows that repeat an
id are separate documents in a fixed order.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from staffgrid.llm.shared import ship, stored

ship(__name__)

LENGTH = 100                      # bytes of a string that counts as repeated
TRIGGER = 37                      # bytes under the rolling hash
STRINGS = LENGTH - TRIGGER + 1    # most strings in a phrase: 64, one bit each
BLOCK_BYTES = 4_000_000
PARSED_AT_ONCE = 50_000           # bytes; hashes take 8 each, so a step's arrays stay in a core's cache
#: A trigger of more phrases than this, about 3 MB of text, is split by string.
COMMON = 20_000
MULTIPLIER = 0x9E3779B97F4A7C15
REPORT = "doc_id long, n_bytes long, spans array<struct<start:long,end:long>>, kept binary"


def pack_blocks(batches):
    """Documents as rows of bounded size: a block number and the compressed documents."""
    number = TaskContext.get().partitionId() << 32
    options = pa.ipc.IpcWriteOptions(compression="zstd")
    for batch in batches:
        sizes = np.cumsum([len(t or "") for t in batch.column("text").to_pylist()])
        cuts = np.flatnonzero(np.diff(sizes // BLOCK_BYTES)) + 1
        for a, b in zip([0, *cuts], [*cuts, batch.num_rows]):
            if a < b:
                part, sink = batch.slice(a, b - a), pa.BufferOutputStream()
                with pa.ipc.new_stream(sink, part.schema, options=options) as writer:
                    writer.write_batch(part)
                yield pa.RecordBatch.from_arrays([pa.array([number]), pa.array([sink.getvalue().to_pybytes()], pa.binary())], ["block", "documents"])
                number += 1


def rolling_hash(data: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the ``TRIGGER`` bytes from each place."""
    letters = np.random.default_rng(7).integers(0, 1 << 64, 256, np.uint64, endpoint=False)
    join = lambda left, right, n: left[: len(right) - n] * np.uint64(pow(MULTIPLIER, n, 1 << 64)) + right[n:]
    by_size = {1: letters[data]}
    for n in (1, 2, 4, 8, 16):
        by_size[2 * n] = join(by_size[n], by_size[n], n)
    wide, size = by_size[32], 32
    for n in (4, 1):                                   # 32 + 4 + 1 bytes
        part = by_size[n][size:]
        wide = wide[: len(part)] * np.uint64(pow(MULTIPLIER, n, 1 << 64)) + part
        size += n
    return wide ^ (wide >> np.uint64(31))


def phrases(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Phrases of the texts that end at ``ends`` in ``data``: first string, number of strings, trigger."""
    if len(data) < LENGTH:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64)
    hashes = rolling_hash(data)
    low = np.uint64(0xFFFFFFFF)
    least = (hashes & ~low) | np.arange(len(hashes), dtype=np.uint64)
    for n in (1, 2, 4, 8, 16, 32):
        least = np.minimum(least[:-n], least[n:])
    trigger = (least & low).astype(np.int64)
    whole = np.ones(len(trigger) + 1, bool)            # strings that lie in one text
    whole[-1] = False
    for end in ends[:-1]:
        whole[max(0, end - LENGTH + 1): end] = False
    first = np.flatnonzero(whole[:-1] & np.r_[True, ~whole[:-2] | (trigger[1:] != trigger[:-1])])
    stop = np.flatnonzero(whole[:-1] & (~whole[1:] | np.r_[trigger[1:] != trigger[:-1], True])) + 1
    # Triggers are small numbers by choice; mixed, they spread over all key ranges.
    return first, stop - first, hashes[trigger[first]] * np.uint64(MULTIPLIER)


class Block:
    """The documents of one block in corpus order, and their phrases."""

    def __init__(self, number: int, packed: bytes):
        table = pa.ipc.open_stream(packed).read_all()
        last = np.iinfo(np.int64).max
        ids = np.array([last if i is None else i for i in table.column("doc_id").to_pylist()], np.int64)
        order = np.argsort(ids, kind="stable")
        self.number, self.table, self.ids = number, table.take(pa.array(order)), ids[order]
        texts = [(t or "").encode("utf-8", "replace") for t in self.table.column("text").to_pylist()]
        self.data = b"".join(texts)
        self.ends = np.cumsum([len(t) for t in texts])
        self.starts = self.ends - [len(t) for t in texts]
        parts, a, view = [], 0, np.frombuffer(self.data, np.uint8)
        while a < len(texts):
            b = max(a + 1, int(np.searchsorted(self.ends, self.starts[a] + PARSED_AT_ONCE)))
            at = self.starts[a]
            first, size, key = phrases(view[at: self.ends[b - 1]], self.ends[a:b] - at)
            parts.append((first + at, size, key))
            a = b
        self.first, self.size, self.key = (np.concatenate(x) for x in zip(*parts))
        self.triggers, self.which, self.times = np.unique(self.key, return_inverse=True, return_counts=True)

    def dictionary(self, phrases_with: np.ndarray) -> None:
        """Choose the phrases that may repeat; set apart those equal to an earlier one of this block."""
        entries: dict[bytes, int] = {}
        total, copy = phrases_with[self.which], np.zeros(len(self.key), bool)
        # Equal phrases have equal triggers, so one whose trigger is alone in this block has no copy here.
        for i in np.flatnonzero((total > 1) & (self.times[self.which] > 1)).tolist():
            first = int(self.first[i])
            copy[i] = entries.setdefault(self.data[first: first + int(self.size[i]) + LENGTH - 1], first) != first
        sent = np.flatnonzero((total > 1) & (total <= COMMON) & ~copy)
        places = np.stack([self.first, self.size], 1)
        own, again, own_key = self.single_strings(places[(total > COMMON) & ~copy])
        ones = lambda at: np.stack([at, np.ones_like(at)], 1)
        self.copies = np.concatenate([places[copy], ones(again)])
        rows = np.concatenate([places[sent], ones(own)])
        keys = np.concatenate([self.key[sent], own_key])
        order = np.argsort(keys, kind="stable")
        self.sent_first, self.sent_size, self.sent_key = rows[order, 0], rows[order, 1], keys[order]

    def single_strings(self, split: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Strings of the phrases ``split``: the first of each, the equal later ones, and hashes of the first."""
        first, size = split.T
        at = np.repeat(first - np.cumsum(size) + size, size) + np.arange(size.sum())
        keys = np.fromiter((xxhash.xxh64_intdigest(self.data[a: a + LENGTH]) for a in at), np.uint64, len(at))
        _, one, which = np.unique(keys, return_index=True, return_inverse=True)
        # Strings of one hash that differ are both sent.
        again = np.fromiter((a != b and self.data[a: a + LENGTH] == self.data[b: b + LENGTH] for a, b in zip(at, at[one[which]])), bool, len(at))
        return at[~again], at[again], keys[~again]


def by_range(keys: np.ndarray, bits: int) -> list[tuple[int, int, int]]:
    """(range, begin, end) of sorted keys for each range that has any."""
    ranges = (keys >> np.uint64(64 - bits)).astype(np.int64) if bits else np.zeros(len(keys), np.int64)
    found, begin = np.unique(ranges, return_index=True)
    return list(zip(found.tolist(), begin.tolist(), [*begin[1:].tolist(), len(keys)]))


def ask_triggers(bits: int):
    def run(batches):
        for batch in batches:
            for number, packed in zip(*(batch.column(c).to_pylist() for c in ("block", "documents"))):
                block = Block(number, packed)
                keys, times = block.triggers, block.times.astype(np.int32)
                if rows := [(r, number, keys[a:b].tobytes(), times[a:b].tobytes()) for r, a, b in by_range(keys, bits)]:
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], ["range", "block", "keys", "times"])
    return run


def count_phrases(table: pa.Table) -> pa.Table:
    """For each trigger of each block, how many phrases of all blocks have it, up to the largest 32-bit number."""
    asked = table.column("keys").to_pylist()
    _, at = np.unique(np.frombuffer(b"".join(asked), np.uint64), return_inverse=True)
    total = np.zeros(at.max(initial=-1) + 1, np.int64)
    np.add.at(total, at, np.frombuffer(b"".join(table.column("times").to_pylist()), np.int32))
    cuts = np.cumsum([len(k) // 8 for k in asked])[:-1]
    answers = [x.astype(np.int32).tobytes() for x in np.split(np.minimum(total, np.iinfo(np.int32).max)[at], cuts)]
    return pa.table({"block": table.column("block"), "range": table.column("range"), "answer": pa.array(answers, pa.binary())})


def joined(answers: pa.Table, kind: type) -> np.ndarray:
    rows = sorted(zip(answers.column("range").to_pylist(), answers.column("answer").to_pylist()))
    return np.frombuffer(b"".join(r[1] for r in rows), kind)


def ask_phrases(bits: int):
    """Send the dictionary's phrases, with their places in the corpus, to key ranges."""
    def run(blocks: pa.Table, answers: pa.Table) -> pa.Table:
        rows = []
        for number, packed in zip(*(blocks.column(c).to_pylist() for c in ("block", "documents"))):
            block = Block(number, packed)
            block.dictionary(joined(answers, np.int32))
            document = np.searchsorted(block.ends, block.sent_first, "right")
            place = np.stack([block.ids[document], block.sent_first, block.sent_size], 1)
            short_key = block.sent_key.astype(np.uint32)                 # of one range; the few that clash are only ranked for nothing
            for r, a, b in by_range(block.sent_key, bits):
                text = b"".join(block.data[f: f + n + LENGTH - 1] for f, n in zip(block.sent_first[a:b].tolist(), block.sent_size[a:b].tolist()))
                rows.append((r, number, place[a:b].tobytes(), short_key[a:b].tobytes(), text))
        kinds = [pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.binary()]
        return pa.table([pa.array(c, kind) for c, kind in zip(list(zip(*rows)) or [[]] * 5, kinds)], ["range", "block", "places", "keys", "text"])
    return run


def suffix_ranks(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Rank of the ``LENGTH`` bytes from each of ``starts``: equal strings have equal ranks."""
    padded = np.r_[data, np.zeros(8, np.uint8)]
    rank = np.lib.stride_tricks.sliding_window_view(padded, 8)[: len(data)].copy().view(">u8").ravel().astype(np.uint64)
    rank = np.unique(rank, return_inverse=True)[1].astype(np.uint64)
    size = 8
    while 2 * size < LENGTH:
        later = np.r_[rank[size:], np.zeros(min(size, len(rank)), np.uint64)][: len(rank)]
        rank = np.unique(rank << np.uint64(32) | later, return_inverse=True)[1].astype(np.uint64)
        size *= 2
    return rank[starts] << np.uint64(32) | rank[starts + LENGTH - size]


def mark_repeats(table: pa.Table) -> pa.Table:
    """For each phrase of each block, a bit for every string that occurred earlier."""
    asked = [np.frombuffer(p, np.int64).reshape(-1, 3) for p in table.column("places").to_pylist()]
    places, data = np.concatenate(asked), np.frombuffer(b"".join(table.column("text").to_pylist()), np.uint8)
    keys, sizes = np.frombuffer(b"".join(table.column("keys").to_pylist()), np.uint32), places[:, 2]
    ends = np.append(0, np.cumsum(sizes + LENGTH - 1))
    blocks = np.repeat(table.column("block").to_numpy(), [len(a) for a in asked])
    order = np.lexsort((places[:, 1], blocks, places[:, 0]))             # the order of the parse
    # Only the first copy of a phrase is ranked; all strings of the others occurred in it.
    texts = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(places), [None, pa.py_buffer(ends), pa.py_buffer(data)])
    _, copy = np.unique(texts.dictionary_encode().indices.to_numpy()[order], return_index=True)
    first_copies = order[np.sort(copy)]
    # Equal strings have equal keys, and no phrase holds a string twice: a key that is alone now has no repeats.
    _, which, times = np.unique(keys[first_copies], return_inverse=True, return_counts=True)
    order = first_copies[times[which] > 1]
    data = np.frombuffer(texts.take(pa.array(order)).buffers()[2] or b"", np.uint8)
    own = sizes[order]
    begin = np.cumsum(own + LENGTH - 1) - (own + LENGTH - 1)
    within = np.arange(own.sum()) - np.repeat(np.cumsum(own) - own, own)
    phrase = np.repeat(order, own)
    _, first, which = np.unique(suffix_ranks(data, np.repeat(begin, own) + within), return_index=True, return_inverse=True)
    later = first[which] != np.arange(len(phrase))
    bits = np.uint64(0xFFFFFFFFFFFFFFFF) >> (STRINGS - sizes).astype(np.uint64)
    bits[first_copies] = 0
    np.bitwise_or.at(bits, phrase[later], np.uint64(1) << within[later].astype(np.uint64))
    answers = [x.tobytes() for x in np.split(bits, np.cumsum([len(a) for a in asked])[:-1])]
    return pa.table({"block": table.column("block"), "range": table.column("range"), "answer": pa.array(answers, pa.binary())})


def remove_repeats(result, schema: pa.Schema):
    """Read each block again and give ``result(block, kept)``; ``kept`` marks its bytes."""
    def run(blocks: pa.Table, answers: pa.Table) -> pa.Table:
        out = []
        for number, packed in zip(*(blocks.column(c).to_pylist() for c in ("block", "documents"))):
            block = Block(number, packed)
            about = answers.column("about").to_numpy()
            block.dictionary(joined(answers.filter(pa.array(about == 0)), np.int32))
            bits = joined(answers.filter(pa.array(about == 1)), np.uint64)
            edge = np.zeros(len(block.data) + 1, np.int32)
            for bit in range(STRINGS):
                at = block.sent_first[(bits >> np.uint64(bit)) & np.uint64(1) == 1] + bit
                edge[at] += 1
                edge[at + LENGTH] -= 1
            edge[block.copies[:, 0]] += 1
            edge[block.copies.sum(axis=1) + LENGTH - 1] -= 1
            out.append(result(block, np.cumsum(edge[:-1]) == 0))
        return pa.concat_tables(out).cast(schema) if out else schema.empty_table()
    return run


def report(block: Block, kept: np.ndarray) -> pa.Table:
    data, spans, left = np.frombuffer(block.data, np.uint8), [], []
    for a, b in zip(block.starts, block.ends):
        edges = np.flatnonzero(np.diff(np.r_[True, kept[a:b], True].astype(np.int8)))
        spans.append([{"start": int(s), "end": int(e)} for s, e in zip(edges[::2], edges[1::2])])
        left.append(data[a:b][kept[a:b]].tobytes())
    return pa.table({"doc_id": block.table.column("doc_id"), "n_bytes": block.ends - block.starts,
                     "spans": pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))), "kept": pa.array(left, pa.binary())})


def shortened(block: Block, kept: np.ndarray) -> pa.Table:
    data = np.frombuffer(block.data, np.uint8)
    old = block.table.column("text").to_pylist()
    # A character of which only a part is left goes too.
    texts = [t if kept[a:b].all() else data[a:b][kept[a:b]].tobytes().decode("utf-8", "ignore") for t, a, b in zip(old, block.starts, block.ends)]
    return block.table.set_column(block.table.column_names.index("text"), "text", pa.array(texts, pa.string()))


def _apply(docs: DataFrame, result, schema) -> DataFrame:
    spark = docs.sparkSession
    blocks = stored(docs.mapInArrow(pack_blocks, "block long, documents binary"), "document_blocks")
    bits = math.ceil(math.log2(max(1, blocks.count())))
    asked = blocks.mapInArrow(ask_triggers(max(0, bits - 2)), "range long, block long, keys binary, times binary")
    reply = "block long, range long, answer binary"
    triggers = stored(asked.groupBy("range").applyInArrow(count_phrases, reply), "trigger_counts")
    phrases = (blocks.groupBy("block").cogroup(triggers.groupBy("block"))
               .applyInArrow(ask_phrases(bits + 1), "range long, block long, places binary, keys binary, text binary"))
    repeats = stored(phrases.groupBy("range").applyInArrow(mark_repeats, reply), "repeated_strings")
    answers = triggers.withColumn("about", F.lit(0)).union(repeats.withColumn("about", F.lit(1)))
    wanted = to_arrow_schema(spark.createDataFrame([], schema).schema)
    return blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(remove_repeats(result, wanted), schema)


def repeated_substrings(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, n_bytes, ``spans`` removed and the bytes ``kept``."""
    return _apply(docs.select("doc_id", "text"), report, REPORT)


def drop_repeated_substrings(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated strings cut out of their texts; all rows and columns stay."""
    return _apply(docs, shortened, docs.schema)
