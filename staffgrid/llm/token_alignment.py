"""Alignment of two tokenizers' tokens by the bytes that they cover.

One tokenizer is a byte-level BPE (``tokenizers``), the other a sentencepiece
model with byte fallback. Both read the text after one leading space. Their
character spans are the coarse cuts: where a token ends and the next begins
with a new character, its end is known. Tokens that share a character, such as
the bytes of a rare sign, are told apart by their decoded bytes.

A text falls into units, mostly words and signs, that both tokenizers read
alone as they do within the text: neither vocabulary has a token that goes on
from a visible character into a space or line break, nor one that joins the two
characters at another border of units. A task aligns each distinct
unit once. Corpus-wide counts of linked token pairs are Spark aggregates: a
block sends each of its distinct pairs once.

Null and empty texts have no tokens. Neither has a text that one vocabulary
can't restore, such as one that holds U+2581, sentencepiece's sign for a space.
Each row is a document of its own, also when ids repeat or are null. A task
holds a text, however long, as the numbers of its units.
"""

from __future__ import annotations

import hashlib
import os
import re

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staffgrid.llm.shared import packed, ship, stored, unpacked

ship(__name__)

#: Bytes of text read together, and in one block.
CHUNK = 1_000_000
BLOCK_BYTES = 32_000_000
#: Distinct units after which a block ends, and units that the tokenizers read at once.
BLOCK_UNITS = 400_000
LEARNT_AT_ONCE = 10_000
SPACE, NEWLINE = b" \n"
#: A place between visible characters where a long text may be cut.
SURE_CUT = re.compile(rb"(?<=[!-~]) (?=[!-~])")
COUNTS = ["n_a", "n_b", "n_groups", "n_links"]


def starts_of_visible() -> np.ndarray:
    """Marks bytes that begin a character which surely isn't white space."""
    marks = np.zeros(256, bool)
    marks[0x21:0x7F] = marks[0xC3:0xE1] = marks[0xE4:0xF5] = True
    return marks


VISIBLE = starts_of_visible()


def unit_starts(data: np.ndarray, joined: np.ndarray) -> np.ndarray:
    """Marks bytes of UTF-8 ``data`` where tokens of both vocabularies begin, whatever stands around.

    ``joined[x, y]`` tells whether any token has the bytes x and y in a row.
    """
    starts = np.zeros(len(data), bool)
    space, line, visible = data == SPACE, data == NEWLINE, VISIBLE[data]
    starts[1:-1] = space[1:-1] & ~space[:-2] & visible[2:]
    starts[1:] |= line[:-1] & visible[1:]
    plain = visible & (data < 0x80)
    starts[1:] |= plain[:-1] & (line[1:] | plain[1:] & ~joined[data[:-1], data[1:]])
    return starts


def joined_bytes(tokens: list[bytes]) -> np.ndarray:
    """Marks pairs of bytes that stand in a row in any of ``tokens``."""
    data, marks = np.frombuffer(b"".join(tokens), np.uint8), np.zeros((256, 256), bool)
    inner = np.ones(len(data), bool)
    inner[np.cumsum([len(t) for t in tokens]) - 1] = False
    first = np.flatnonzero(inner)
    marks[data[first], data[first + 1]] = True
    return marks


def byte_level_alphabet() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class Side:
    """One tokenizer: its tokens' bytes, and the tokens and character spans of units."""

    def __init__(self, tokens: list[bytes], read):
        self.tokens, self.read = pa.array(tokens, pa.large_binary()), read
        self.sizes = np.array([len(t) for t in tokens], np.int64)

    def cut(self, units: list[bytes], characters: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Token ids, the unit of each, the byte of all units joined where each ends, and which units the tokens restore."""
        ids, spans, counts = self.read(characters)
        unit = np.repeat(np.arange(len(units)), counts)
        first = np.cumsum([0, *map(len, characters)])[:-1]
        begin, end = (spans + first[unit][:, None]).T
        joined = np.frombuffer(b"".join(c.encode("utf-8", "replace") for c in characters), np.uint8)
        byte_of = np.append(np.flatnonzero((joined & 0xC0) != 0x80), len(joined))
        # Coarse: a token ends with a character if the next one begins with a new one.
        apart = np.append((end[:-1] <= begin[1:]) | (unit[:-1] != unit[1:]), True) & (begin < end)
        # Refined: the others end as many bytes after the last such place as they decode to.
        decoded = np.cumsum(self.sizes[ids])
        last = np.maximum.accumulate(np.where(apart, np.arange(len(ids)), -1))
        known = np.where(last >= 0, byte_of[end[last]] - decoded[last], 0)
        ends = known + decoded
        data = self.tokens.take(pa.array(ids)).buffers()[2]
        data = data.to_pybytes() if data else b""
        bounds = np.append(0, decoded)[np.cumsum([0, *counts])].tolist()
        right = np.array([data[a:b] == u for a, b, u in zip(bounds, bounds[1:], units)], bool)
        return ids, unit, ends, right


def byte_level(vocabulary: str) -> Side:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer, processors
    tokenizer, alphabet = Tokenizer.from_str(vocabulary), byte_level_alphabet()
    tokenizer.encode_special_tokens = True
    tokenizer.post_processor = processors.ByteLevel(trim_offsets=False)
    tokens = [b""] * (max(tokenizer.get_vocab().values()) + 1)
    for token, i in tokenizer.get_vocab().items():
        tokens[i] = bytes(alphabet[c] for c in token)

    def read(units):
        found = tokenizer.encode_batch(units, add_special_tokens=False)
        spans = [s for e in found for s in e.offsets]
        return np.array([i for e in found for i in e.ids], np.int64), np.array(spans, np.int64).reshape(-1, 2), [len(e.ids) for e in found]
    return Side(tokens, read)


def pieces(model: bytes) -> Side:
    from sentencepiece import SentencePieceProcessor
    processor = SentencePieceProcessor(model_proto=model)
    names = [processor.id_to_piece(i) for i in range(processor.get_piece_size())]
    if any(re.search("[^▁]▁|\n", n) for n in names):
        raise ValueError("a piece goes on past a space or line break, so words can't be read alone")
    tokens = [bytes([int(n[3:5], 16)]) if processor.is_byte(i) else n.replace("▁", " ").encode() for i, n in enumerate(names)]
    # The model puts a space before a text. A line break keeps it away from the unit.
    extra = len(processor.encode("\n"))

    def read(units):
        found = processor.encode(["\n" + u for u in units], return_type="offset_mapping", num_threads=1)
        spans = [s for e in found for s in e["offsets"][extra:]]
        return (np.array([i for e in found for i in e["ids"][extra:]], np.int64), np.array(spans, np.int64).reshape(-1, 2) - 1,
                [len(e["ids"]) - extra for e in found])
    return Side(tokens, read)


class Units:
    """The distinct units of a block: their groups of tokens as text, and their linked pairs."""

    def __init__(self, a: Side, b: Side):
        self.a, self.b = a, b
        self.joined = joined_bytes([t for side in (a, b) for t in side.tokens.to_pylist() if t])
        self.labels = pa.array([f"{i}{mark}" for side, marks in ((a, ",|"), (b, ",;")) for mark in marks for i in range(len(side.tokens))], pa.large_string())
        self.clear()

    def clear(self) -> None:
        self.number: dict[bytes, int] = {}
        self.texts: list[bytes] = []
        self.counts, self.pairs = [], []

    def learn(self, units: list[bytes]) -> None:
        characters = [u.decode("utf-8", "replace") for u in units]
        (a, unit_a, end_a, right_a), (b, unit_b, end_b, right_b) = (side.cut(units, characters) for side in (self.a, self.b))
        right = right_a & right_b
        a, unit_a, end_a = (x[right[unit_a]] for x in (a, unit_a, end_a))
        b, unit_b, end_b = (x[right[unit_b]] for x in (b, unit_b, end_b))
        # Between neighbouring ends of either side lies the overlap of exactly one pair.
        ends = np.union1d(end_a, end_b)
        of_a, of_b = np.searchsorted(end_a, ends), np.searchsorted(end_b, ends)
        common = np.intersect1d(end_a, end_b, assume_unique=True)
        group_a, group_b = np.searchsorted(common, end_a), np.searchsorted(common, end_b)
        last = lambda group: np.append(group[1:] != group[:-1], True)[: len(group)]
        n_a, n_b, count = len(self.a.tokens), len(self.b.tokens), lambda unit: np.bincount(unit, minlength=len(units))
        order = np.argsort(np.concatenate([2 * group_a, 2 * group_b + 1]), kind="stable")
        label = np.concatenate([a + n_a * last(group_a), 2 * n_a + b + n_b * last(group_b)])[order]
        _, offsets, data = self.labels.take(pa.array(label)).buffers()
        data = data.to_pybytes() if data else b""
        tokens = np.cumsum(np.append(0, count(unit_a) + count(unit_b)))
        at = np.frombuffer(offsets, np.int64)[tokens].tolist() if len(label) else [0] * len(tokens)
        self.number.update(zip(units, range(len(self.texts), len(self.texts) + len(units))))
        self.texts += [data[i:j] for i, j in zip(at, at[1:])]
        self.counts.append(np.stack([count(unit_a), count(unit_b), count(unit_a[np.searchsorted(end_a, common)]), count(unit_a[of_a]), right]))
        self.pairs.append(b[of_b] << 32 | a[of_a])

    def read(self, texts: list[bytes]) -> list[tuple[np.ndarray, bytes]]:
        """Numbers of each text's units, and its groups as text."""
        joined, ends = b"".join(texts), np.cumsum([0, *map(len, texts)])
        starts = unit_starts(np.frombuffer(joined, np.uint8), self.joined)
        starts[ends[:-1]] = True
        bounds = np.append(np.flatnonzero(starts), len(joined))
        units = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(bounds) - 1, [None, pa.py_buffer(bounds), pa.py_buffer(joined)]).dictionary_encode()
        distinct = units.dictionary.to_numpy(zero_copy_only=False).tolist()
        new = [u for u in distinct if u not in self.number]
        for first in range(0, len(new), LEARNT_AT_ONCE):
            self.learn(new[first: first + LEARNT_AT_ONCE])
        own = np.array([self.number[u] for u in distinct], np.int32)
        _, offsets, data = pa.array([self.texts[i] for i in own], pa.large_binary()).take(units.indices).buffers()
        at = np.searchsorted(bounds, ends)
        numbers, cuts = own[units.indices.to_numpy()], np.frombuffer(offsets, np.int64)[at].tolist()
        return [(numbers[i:j], data[c:d].to_pybytes()) for i, j, c, d in zip(at, at[1:], cuts, cuts[1:])]


def parts_of(texts: list[bytes | None]):
    """Lists of (document, part) of bounded size; a long text is cut between words."""
    held, size = [], 0
    for i, text in enumerate(texts):
        data, begin = b" " + text if text else b"", 0
        while begin < len(data):
            cut = SURE_CUT.search(data, begin + CHUNK) if len(data) - begin > CHUNK else None
            end = cut.start() if cut else len(data)
            held.append((i, data[begin:end]))
            size, begin = size + end - begin, end
            if size >= CHUNK:
                yield held
                held, size = [], 0
    if held:
        yield held


def align_blocks(vocabulary: str, model: bytes, whole: bool):
    """Documents in blocks with their units, and the pairs that those link."""

    def run(batches):
        units, rows, size = Units(byte_level(vocabulary), pieces(model)), [], 0
        block = TaskContext.get().partitionId() << 32

        def finish():
            ids, numbers, groups, digests = zip(*rows)
            counts, pairs = np.concatenate([np.zeros((5, 0), np.int64), *units.counts], axis=1), np.concatenate([np.zeros(0, np.int64), *units.pairs])
            numbers = [n if counts[4][n].all() else n[:0] for n in numbers]
            used, ends = np.concatenate(numbers), np.cumsum([len(n) for n in numbers])
            distinct, which = np.unique(pairs, return_inverse=True)
            times = np.bincount(which, np.repeat(np.bincount(used, minlength=counts.shape[1]), counts[3]), len(distinct)).astype(np.int64)
            alive = [len(n) > 0 for n in numbers]
            documents = packed(doc_id=pa.array(ids, pa.int64()), ends=ends, units=used, counts=counts[:4].ravel(), pairs=which.astype(np.int32),
                               digest=[d if a else "" for d, a in zip(digests, alive)], groups=pa.array([g if a else "" for g, a in zip(groups, alive)], pa.large_string()))
            return pa.RecordBatch.from_arrays([pa.array([block]), pa.array([documents], pa.binary()), pa.array([distinct.tobytes()], pa.binary()),
                                               pa.array([times.tobytes()], pa.binary())], ["block", "documents", "pairs", "times"])

        for batch in batches:
            texts = batch.column("text").cast(pa.binary()).to_pylist()
            numbers, hashes, groups = [[] for _ in texts], [hashlib.sha256() for _ in texts], [[] for _ in texts]
            written = 0

            def rows_until(end):
                for i in range(written, end):
                    joined = b"".join(groups[i])[:-1].decode() if whole else None
                    yield batch.column("doc_id")[i].as_py(), np.concatenate([np.zeros(0, np.int32), *numbers[i]]), joined, hashes[i].hexdigest()
                    numbers[i] = groups[i] = None

            for held in parts_of(texts):
                # A block ends between documents only.
                if held[0][0] > written and (size > BLOCK_BYTES or len(units.texts) > BLOCK_UNITS) and not numbers[held[0][0]]:
                    rows += rows_until(held[0][0])
                    written = held[0][0]
                    yield finish()
                    rows, size, block = [], 0, block + 1
                    units.clear()
                for (i, part), (own, text) in zip(held, units.read([p for _, p in held])):
                    hashes[i].update(b";" * bool(numbers[i]) + text[:-1])
                    numbers[i].append(own)
                    size += len(part)
                    if whole:
                        groups[i].append(text)
            rows += rows_until(len(texts))
        if rows:
            yield finish()
    return run


def list_pairs(batches):
    for batch in batches:
        for block, pairs, times in zip(*(batch.column(c).to_pylist() for c in ("block", "pairs", "times"))):
            pairs = np.frombuffer(pairs, np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(pairs), block)), pa.array(pairs), pa.array(np.frombuffer(times, np.int64))], ["block", "pair", "times"])


def sum_up(blocks: pa.Table, answers: pa.Table) -> pa.Table:
    """Totals of each document from those of its units."""
    order = np.argsort(answers.column("pair").to_numpy())
    total, best = (answers.column(c).to_numpy()[order].astype(np.int64) for c in ("total", "best"))
    out = []
    for buffer in blocks.column("documents").to_pylist():
        block = unpacked(buffer)
        counts = block["counts"].reshape(4, -1)
        ends = np.append(0, np.cumsum(counts[3]))
        over_links = lambda x: np.diff(np.append(0, np.cumsum(x[block["pairs"]]))[ends])
        until = np.append(0, block["ends"])
        over_units = lambda x: np.diff(np.append(0, np.cumsum(x[block["units"]]))[until])
        columns = dict(zip([*COUNTS, "n_best", "count_sum"], map(over_units, [*counts, over_links(best), over_links(total)])))
        ids = pa.ipc.open_stream(buffer).read_all().column("doc_id").chunk(0).values
        out.append(pa.table({"doc_id": ids} | columns | {"groups_sha256": pa.array(block["digest"], pa.string()), "groups": pa.array(block["groups"], pa.string())}))
    schema = pa.schema([("doc_id", pa.int64()), *((c, pa.int64()) for c in [*COUNTS, "n_best", "count_sum"]), ("groups_sha256", pa.string()), ("groups", pa.string())])
    return pa.concat_tables(out).cast(schema) if out else schema.empty_table()


def align_tokens(docs: DataFrame, vocabulary_path: str, model_path: str, whole_groups: bool = False) -> DataFrame:
    """One row per document: how the tokens of both vocabularies cover it.

    ``n_a`` and ``n_b`` count tokens, ``n_groups`` the stretches between places
    where tokens of both end, ``n_links`` pairs of tokens that overlap. A pair
    of ids counts as often as the corpus links it: ``count_sum`` adds this over
    the document's links, ``n_best`` counts links whose pair is the most
    frequent of its second id. ``groups`` lists the ids of each stretch, as in
    ``12,7|31;5|8,9``, if ``whole_groups`` is set, and ``groups_sha256`` is its
    hash in any case. Both paths name files of the driver; tasks get their content.
    """
    with open(vocabulary_path, encoding="utf-8") as f, open(model_path, "rb") as g:
        run = align_blocks(f.read(), g.read(), whole_groups)
    blocks = stored(docs.select("doc_id", "text").mapInArrow(run, "block long, documents binary, pairs binary, times binary"), "aligned_blocks")
    pairs = blocks.select("block", "pairs", "times").mapInArrow(list_pairs, "block long, pair long, times long")
    # One id of the second vocabulary meets at most all ids of the first.
    of_one = Window.partitionBy(F.shiftright("pair", 32))
    totals = stored(pairs.groupBy("pair").agg(F.sum("times").alias("total"))
                    .select(F.col("pair").alias("of"), "total", (F.col("total") == F.max("total").over(of_one)).alias("best")), "linked_pairs")
    answers = pairs.join(totals, F.col("pair") == F.col("of")).select("block", "pair", "total", "best")
    return (blocks.select("block", "documents").groupBy("block").cogroup(answers.groupBy("block"))
            .applyInArrow(sum_up, f"doc_id long, {', '.join(c + ' long' for c in [*COUNTS, 'n_best', 'count_sum'])}, groups_sha256 string, groups string"))
