"""Documents whose sets of word n-grams are nearly equal, by a size-aware join.

Two sets link when their intersection is at least ``percent`` of their union.
How a set finds others depends on its size:

- A light set lists its subsets: itself without the few n-grams that a partner
  may lack. Two linked sets have such a subset in common.
- A heavy set has too many subsets. Its n-grams are dealt to more parts than
  two linked sets can have differences, so a part is the same in both, and the
  sets meet under it. Together, the sets that may link scan inverted lists: for
  each n-gram of a set, the list of sets that hold it adds to their overlaps.

The boundary lies where listing subsets starts to cost more than scanning.
Equal sets are one set, so exact copies cost no more than one document. Sets
that may link are brought together once each, in groups of bounded size: a
larger group is dealt to chunks, and each pair of chunks is a task.

A text of fewer words than an n-gram has its whole sequence as the only
element. Null and blank texts have none and link with nothing. Each row is a
document of its own, also when ids repeat; a null id never names a group,
unless all its ids are null.
"""

from __future__ import annotations

import itertools
import math

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffgrid.llm.components import connected_components
from staffgrid.llm.shared import ship, stored
from staffgrid.llm.simhash import stars
from staffgrid.llm.substring_dedup import by_range
from staffgrid.skew import join_per_key

ship(__name__)

#: Keys that one range compares, and elements of the sets that one task joins.
RANGE_KEYS = 4_000_000
GROUP_ELEMENTS = 2_000_000
#: Parts beyond the number of differences, so that an empty one need not count.
SPARE = 2
MIX = np.uint64(0x9E3779B97F4A7C15)


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(29))) * MIX
    return x ^ (x >> np.uint64(32))


def elements(text: bytes | None, n: int) -> np.ndarray:
    """The distinct hashes of a text's word n-grams, in order."""
    words = (text or b"").lower().split()
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    n = min(n, len(words))
    grams = np.full(len(words) - n + 1 if n else 0, n, np.uint64)
    for i in range(n):
        grams = mixed(grams + hashes[i: i + len(grams)])
    return np.unique(grams)


class Sizes:
    """What a set of each size does to find its partners."""

    def __init__(self, percent: int):
        self.percent = percent
        self.light = next(s for s in itertools.count(1) if self.subsets(s) > s + self.differences(s) + 1 + SPARE)
        self.bands = [self.light]
        while self.bands[-1] < 1 << 40:
            self.bands.append(math.ceil(self.bands[-1] * max(1.4, 100 / percent)))

    def missing(self, size: int) -> int:
        """Elements that a linked set may lack."""
        return size * (100 - self.percent) // 100

    def subsets(self, size: int) -> int:
        return sum(math.comb(size, k) for k in range(self.missing(size) + 1))

    def differences(self, size: int) -> int:
        """Most elements that only one of two linked sets of up to ``size`` has."""
        return 2 * size * (100 - self.percent) // (100 + self.percent)

    def keys(self, own: np.ndarray) -> np.ndarray:
        """Keys of a set; two linked sets have one in common."""
        out, size = [], len(own)
        if size < self.light:
            for k in range(self.missing(size) + 1):
                left_out = np.array(list(itertools.combinations(range(size), k)), np.int64).reshape(math.comb(size, k), k)
                out.append(own.sum(dtype=np.uint64) - own[left_out].sum(axis=1, dtype=np.uint64))
        band = int(np.searchsorted(self.bands, size, "right"))      # the first that begins above the size
        for upper in (band, band + 1):
            # A set also takes part in the next band, if it has partners there.
            if upper == 0 or (upper > band and size * 100 < self.percent * self.bands[band]):
                continue
            d = self.differences(self.bands[upper] - 1)
            n = d + 1 + SPARE
            part = (own >> np.uint64(11)) % np.uint64(n)
            sums, filled = np.zeros(n, np.uint64), np.zeros(n, bool)
            np.add.at(sums, part.astype(np.int64), own)
            filled[part.astype(np.int64)] = True
            sums += np.arange(n, dtype=np.uint64) * MIX + np.uint64(self.bands[upper])
            # With few empty parts, one of the equal parts isn't empty.
            out.append(sums[filled] if n - filled.sum() <= SPARE else sums)
        return mixed(np.concatenate(out))


def describe(percent: int, n: int):
    """Each document's set, by a hash, and the keys under which it looks for others."""
    sizes = Sizes(percent)

    def run(batches):
        for batch in batches:
            rows, seen = [], {}
            for text in batch.column("text").cast(pa.binary()).to_pylist():
                own = elements(text, n)
                node = int(mixed(own.sum(dtype=np.uint64, keepdims=True) + np.uint64(len(own))).view(np.int64)[0]) if len(own) else None
                if node is not None and node not in seen:
                    seen[node] = sizes.keys(own).tobytes()
                    rows.append((len(own), node, seen[node]))
                else:                                     # a copy needs no keys of its own
                    rows.append((len(own), node, None))
            counts, nodes, keys = zip(*rows) if rows else ([], [], [])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("text_hash"), pa.array(counts, pa.int64()), pa.array(nodes, pa.int64()), pa.array(keys, pa.binary())],
                                             ["doc_id", "text_hash", "n_shingles", "node", "keys"])
    return run


def deal(bits: int):
    def run(batches):
        for batch in batches:
            own = batch.column("keys").to_pylist()
            keys, nodes = np.frombuffer(b"".join(own), np.uint64), np.repeat(batch.column("node").to_numpy(zero_copy_only=False), [len(k) // 8 for k in own])
            order = np.argsort(keys)
            keys, nodes = keys[order], nodes[order]
            if rows := [(r, keys[a:b].tobytes(), nodes[a:b].tobytes()) for r, a, b in by_range(keys, bits)]:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], ["range", "keys", "nodes"])
    return run


def meet(table: pa.Table) -> pa.Table:
    """Sets with a key in common, as few links that connect them."""
    keys, nodes = (np.frombuffer(b"".join(table.column(c).to_pylist()), kind) for c, kind in (("keys", np.uint64), ("nodes", np.int64)))
    order = np.argsort(keys)
    same = np.flatnonzero(keys[order[1:]] == keys[order[:-1]])
    node, peer = stars(nodes[order[same]], nodes[order[same + 1]])
    return pa.table({"node": node, "peer": peer})


def read_sets(n: int):
    def run(batches):
        for batch in batches:
            sets = [elements(t, n).tobytes() for t in batch.column("text").cast(pa.binary()).to_pylist()]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("root", "chunk", "chunks", "node")), pa.array(sets, pa.binary())], ["root", "chunk", "chunks", "node", "own"])
    return run


def scan_lists(percent: int):
    """Connect the linked sets of a group. Each set scans the inverted lists of its elements once."""
    def run(table: pa.Table) -> pa.Table:
        nodes, first = np.unique(table.column("node").to_numpy(), return_index=True)
        own = table.column("own").to_pylist()
        sets = [np.frombuffer(own[i], np.uint64) for i in first]
        sizes = np.array([len(s) for s in sets])
        holder = np.repeat(np.arange(len(sets)), sizes)
        _, element, length = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        lists, begin = holder[np.argsort(element, kind="stable")], np.cumsum(length) - length
        ends = np.cumsum(sizes)
        free, node, peer = np.ones(len(sets), bool), [], []
        for seed in range(len(sets)):
            waiting = [seed] if free[seed] else []
            free[seed] = False
            while waiting:
                at = waiting.pop()
                mine = element[ends[at] - sizes[at]: ends[at]]
                n = length[mine]
                overlap = np.bincount(lists[np.repeat(begin[mine] - np.cumsum(n) + n, n) + np.arange(n.sum())], minlength=len(sets))
                linked = np.flatnonzero(free & ((100 + percent) * overlap >= percent * (sizes[at] + sizes)))
                free[linked] = False
                waiting += linked.tolist()
                node += nodes[linked].tolist()
                peer += [int(nodes[seed])] * len(linked)
        return pa.table({"node": pa.array(node, pa.int64()), "peer": pa.array(peer, pa.int64())})
    return run


def with_roots(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links``, roots included."""
    found = stored(connected_components(links), "component_roots")
    return found.union(found.select("root", "root").distinct())


def linked_sets(docs: DataFrame, sets: DataFrame, percent: int, n: int) -> DataFrame:
    """Links (node, peer) that connect all sets of ``sets`` as the threshold does."""
    asked = sets.where("keys IS NOT NULL")
    size = asked.agg(F.sum(F.octet_length("keys"))).first()[0] or 0
    bits = max(0, math.ceil(math.log2(max(1, size) / 8 / RANGE_KEYS)))
    near = asked.select("node", "keys").mapInArrow(deal(bits), "range long, keys binary, nodes binary").groupBy("range").applyInArrow(meet, "node long, peer long")
    groups = with_roots(near)
    one = sets.groupBy("node").agg(F.min(F.struct("text_hash", "doc_id")).alias("source"), F.first("n_shingles").alias("size"))
    members = stored(groups.join(one, "node"), "near_sets")
    chunks = members.groupBy("root").agg(F.ceil(F.sum("size") / GROUP_ELEMENTS).cast("int").alias("chunks"))
    wanted = join_per_key(members, chunks, ["root"]).select(
        "root", "node", "chunks", F.pmod(F.hash("node"), "chunks").alias("chunk"), F.col("source.text_hash").alias("of_text"), F.col("source.doc_id").alias("of_doc"))
    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    own = (texts.join(wanted, (F.col("text_hash") == F.col("of_text")) & F.col("doc_id").eqNullSafe(F.col("of_doc")))
           .select("root", "chunk", "chunks", "node", "text").mapInArrow(read_sets(n), "root long, chunk int, chunks int, node long, own binary"))
    paired = own.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1))).select(
        "root", F.least("chunk", "other").alias("a"), F.greatest("chunk", "other").alias("b"), "node", "own")
    return paired.groupBy("root", "a", "b").applyInArrow(scan_lists(percent), "node long, peer long")


def similar_documents(docs: DataFrame, percent: int = 90, n: int = 3) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id.

    ``component_id`` is the smallest id that a chain of links reaches, the
    document's own included.
    """
    sets = stored(docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash")).mapInArrow(
        describe(percent, n), "doc_id long, text_hash long, n_shingles long, node long, keys binary"), "ngram_sets")
    roots = with_roots(linked_sets(docs, sets.where("node IS NOT NULL"), percent, n))
    first = sets.where("node IS NOT NULL").groupBy("node").agg(F.min("doc_id").alias("first"))
    rooted = stored(first.join(roots, "node", "left").select("node", F.coalesce("root", "node").alias("root"), "first"), "rooted_sets")
    smallest = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    named = stored(join_per_key(rooted, smallest, ["root"]).select(F.col("node").alias("of"), "component_id"), "named_sets")
    return (sets.join(named, F.col("node") == F.col("of"), "left")
            .select("doc_id", "n_shingles", F.when(F.col("node").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id")))
