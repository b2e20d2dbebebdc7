"""SimHash near-duplicates by meet-in-the-middle ball hashing.

A document's fingerprint has 64 bits, each the majority of that bit over the
hashes of its word shingles. Two fingerprints that differ in at most ``2 r``
bits have a common variant within ``r`` bits of both. So every distinct
fingerprint takes part under all its variants, variants meet by a shuffle, and
fingerprints that share one are linked.

A fingerprint has 2,081 variants within 2 bits. They are not shuffled one by
one: a linear code of the bits deals variants to blocks, the fingerprint
travels once to each block, and the block lists the variants that are its own.
Copies share one fingerprint, so a group of any size costs as much as one
document, and a block gives each of its groups as a star, never as pairs.

Null, blank and empty texts have fingerprint zero and link like any other.
Each row is a document of its own, also when ids repeat or are null. A null id
never names a group, unless all ids of the group are null.
"""

from __future__ import annotations

import itertools
import math

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staffgrid.llm.components import connected_components
from staffgrid.llm.shared import ship, stored

ship(__name__)

BITS = 64
SEED = 42
#: Fingerprints that one block may hold, and variants it sorts at once.
BLOCK_PRINTS = 16_000_000
SORTED_AT_ONCE = 4_000_000
MIN_BLOCK_BITS = 7


def fingerprint(text: str | None, shingle: int) -> int:
    """The signed 64-bit fingerprint of one text."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    if len(words) < shingle:
        pieces = [b" ".join(words)]
    else:
        pieces = map(b" ".join, zip(*(words[i:] for i in range(shingle))))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, pieces, itertools.repeat(SEED)), np.uint64)
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    majority = 2 * bits.sum(axis=0, dtype=np.int64) > len(hashes)
    return int(np.packbits(majority, bitorder="little").view(np.int64)[0])


def fingerprints(text: Column, shingle: int = 4) -> Column:
    """The fingerprint of each text as a long."""
    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle) for t in texts], dtype="int64")

    return of(text)


def ball(radius: int) -> np.ndarray:
    """Every 64-bit mask of at most ``radius`` set bits."""
    return np.array([sum(1 << b for b in bits) for k in range(radius + 1)
                     for bits in itertools.combinations(range(BITS), k)], np.uint64)


def codes(values: np.ndarray) -> np.ndarray:
    """A 32-bit linear code: the code of ``a ^ b`` is ``code(a) ^ code(b)``."""
    columns = np.random.default_rng(SEED).integers(1, 1 << 32, BITS, np.uint64)
    out = np.zeros(len(values), np.uint64)
    for bit in range(BITS):
        out ^= ((values >> np.uint64(bit)) & np.uint64(1)) * columns[bit]
    return out


def deal(masks: np.ndarray, block_bits: int):
    """Send each fingerprint to every block that owns one of its variants."""
    low = np.uint64((1 << block_bits) - 1)
    reach = np.unique(codes(masks) & low)

    def run(batches):
        for batch in batches:
            prints = batch.column("fingerprint").to_numpy(zero_copy_only=False).view(np.uint64)
            for part in np.array_split(prints, max(1, len(prints) * len(reach) // SORTED_AT_ONCE)):
                own = codes(part) & low
                blocks = (own[:, None] ^ reach[None, :]).ravel()
                order = np.argsort(blocks, kind="stable")
                blocks, sent = blocks[order], np.repeat(part, len(reach))[order]
                starts = np.flatnonzero(np.r_[True, blocks[1:] != blocks[:-1]][: len(blocks)])
                ends = np.r_[starts[1:], len(blocks)].astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(blocks[starts].astype(np.int64)),
                     pa.array([sent[a:b].tobytes() for a, b in zip(starts, ends)], pa.binary())],
                    ["block", "prints"])
    return run


def stars(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links among fingerprints as (member, smallest member of its group)."""
    nodes, at = np.unique(np.concatenate([left, right]), return_inverse=True)
    a, b = at[: len(left)], at[len(left):]
    label = np.arange(len(nodes))
    while True:
        low = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        np.minimum.at(new, label[a], low)
        np.minimum.at(new, label[b], low)
        new = new[new]
        if (new == label).all():
            break
        label = new
    inner = label != np.arange(len(nodes))
    return nodes[inner], nodes[label[inner]]


def meet(masks: np.ndarray, block_bits: int, max_distance: int):
    """Link the fingerprints of one block that share a variant the block owns."""
    mask_codes = codes(masks)

    def run(table: pa.Table) -> pa.Table:
        block = np.uint64(table.column("block")[0].as_py())
        prints = np.unique(np.frombuffer(b"".join(table.column("prints").to_pylist()), np.uint64))
        own_variants = len(prints) * len(masks) >> block_bits
        sub_bits = max(0, math.ceil(math.log2(max(1, own_variants) / SORTED_AT_ONCE)))
        wide = np.uint64((1 << (block_bits + sub_bits)) - 1)
        own = codes(prints) & wide
        order = np.argsort(own, kind="stable")
        prints, own = prints[order], own[order]
        lefts, rights = [], []
        for sub in range(1 << sub_bits):
            wanted = (block | np.uint64(sub << block_bits)) ^ (mask_codes & wide)
            starts, ends = np.searchsorted(own, wanted), np.searchsorted(own, wanted, "right")
            variants = np.concatenate([prints[s:e] ^ m for s, e, m in zip(starts, ends, masks)])
            order = np.argsort(variants)
            same = np.flatnonzero(variants[order[1:]] == variants[order[:-1]])
            offsets = np.cumsum(ends - starts)
            owner = lambda i: variants[i] ^ masks[np.searchsorted(offsets, i, "right")]
            left, right = owner(order[same]), owner(order[same + 1])
            near = np.bitwise_count(left ^ right) <= max_distance
            lefts.append(left[near])
            rights.append(right[near])
        member, first = stars(np.concatenate(lefts), np.concatenate(rights))
        return pa.table({"node": member.view(np.int64), "peer": first.view(np.int64)})
    return run


def link_fingerprints(prints: DataFrame, max_distance: int = 4) -> DataFrame:
    """Links (node, peer) that connect all fingerprints within ``max_distance`` bits.

    ``prints`` has distinct values of ``fingerprint``.
    """
    if max_distance % 2:
        raise ValueError("max_distance must be even: variants lie within half of it")
    masks, n = ball(max_distance // 2), prints.count()
    block_bits = MIN_BLOCK_BITS if n <= BLOCK_PRINTS else min(31, math.ceil(math.log2(n * len(masks) / BLOCK_PRINTS)))
    return (prints.select("fingerprint").mapInArrow(deal(masks, block_bits), "block long, prints binary")
            .groupBy("block").applyInArrow(meet(masks, block_bits, max_distance), "node long, peer long")
            .distinct())


def grouped_fingerprints(prints: DataFrame, least: Column, max_distance: int) -> DataFrame:
    """Distinct fingerprints, the ``root`` that names their group, and ``first``: the minimum of ``least``."""
    first = stored(prints.groupBy("fingerprint").agg(F.min(least).alias("first")), "distinct_fingerprints")
    roots = connected_components(link_fingerprints(first, max_distance))
    return first.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", F.coalesce("root", "fingerprint").alias("root"), "first")


def near_duplicates(docs: DataFrame, shingle: int = 4, max_distance: int = 4) -> DataFrame:
    """One row per document: doc_id, fingerprint (long), component_id.

    ``component_id`` is the smallest id among all documents that a chain of
    links reaches.
    """
    prints = stored(docs.select("doc_id", fingerprints(F.col("text"), shingle).alias("fingerprint")), "fingerprints")
    grouped = grouped_fingerprints(prints, F.col("doc_id"), max_distance)
    smallest = grouped.groupBy("root").agg(F.min("first").alias("component_id"))
    named = stored(grouped.join(smallest, "root").select(F.col("fingerprint").alias("print"), "component_id"), "named_fingerprints")
    return prints.join(named, F.col("fingerprint") == F.col("print")).select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle: int = 4, max_distance: int = 4) -> DataFrame:
    """``docs`` with one row of each group: that of the smallest id, nulls last, and the first of such rows."""
    # Stored, so that a row has the same number each time it is read.
    rows = stored(docs.select(F.struct("*").alias("document"), F.monotonically_increasing_id().alias("number")), "numbered_documents")
    prints = stored(rows.select(F.col("document.doc_id").alias("doc_id"), "number",
                                fingerprints(F.col("document.text"), shingle).alias("fingerprint")), "fingerprints")
    least = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "number")
    kept = (grouped_fingerprints(prints, least, max_distance).groupBy("root").agg(F.min("first").alias("first"))
            .select(F.col("first.number").alias("kept")))
    return rows.join(kept, F.col("number") == F.col("kept"), "left_semi").select("document.*")
