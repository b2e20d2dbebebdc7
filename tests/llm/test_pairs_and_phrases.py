"""Token alignment, collocations and similar documents against plain restatements, on small made-up rows."""

from __future__ import annotations

import hashlib
import itertools
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from staffgrid.llm import collocations, jaccard_join, token_alignment

FOLDER = os.environ["TOKENIZER_DIR"]
BYTE_BPE, PIECES = os.path.join(FOLDER, "byte_bpe_50k.json"), os.path.join(FOLDER, "piece_bpe_32k.model")


def prose(pick: random.Random, n: int) -> str:
    """Made-up words with few letters, signs beyond ASCII and line breaks."""
    return "".join("".join(pick.choices("abcdéßz日😀'.", k=pick.randint(1, 6))) + pick.choice("      \n") for _ in range(n))


def tokens(text: str):
    """Both vocabularies' ids and byte strings for a whole text."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer
    a, b = Tokenizer.from_file(BYTE_BPE), SentencePieceProcessor(model_file=PIECES)
    a.encode_special_tokens = True
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    of = {chr(c): c for c in printable} | {chr(256 + i): c for i, c in enumerate(c for c in range(256) if c not in printable)}
    found = a.encode(" " + text, add_special_tokens=False)
    ids = b.encode(text)
    names = [b.id_to_piece(i) for i in ids]
    return ((found.ids, [bytes(of[c] for c in t) for t in found.tokens]),
            (ids, [bytes([int(n[3:5], 16)]) if b.is_byte(i) else n.replace("▁", " ").encode() for i, n in zip(ids, names)]))


def test_alignment_equals_that_of_whole_texts(spark, monkeypatch):
    monkeypatch.setattr(token_alignment, "CHUNK", 3_000)
    monkeypatch.setattr(token_alignment, "BLOCK_BYTES", 5_000)
    pick = random.Random(1)
    texts = [None, "", " ", "  a  b ", "\n\n x\r\n", "a▁b", "<s> </s><0x0A>", "<|endoftext|> x", "nul\0 x", "  　x   y", *(prose(pick, pick.randint(1, 60)) for _ in range(60)), prose(pick, 3000)]
    rows = [(i if i else None, t, "kept apart") for i, t in enumerate(texts)]
    rows += [rows[20], rows[20]]
    want, links, pairs = [], [], Counter()
    for doc_id, text, _ in rows:
        (a, of_a), (b, of_b) = tokens(text) if text else (([], []), ([], []))
        if not text or not b"".join(of_a) == b"".join(of_b) == (" " + text).encode():
            a = b = of_a = of_b = []
        ends = [np.cumsum([0, *map(len, x)]) for x in (of_a, of_b)]
        own = [(i, j) for i in range(len(a)) for j in range(*np.searchsorted(ends[1], [ends[0][i] + 1, ends[0][i + 1]]) + [-1, 0])]
        own = [(i, j) for i, j in own if min(ends[0][i + 1], ends[1][j + 1]) > max(ends[0][i], ends[1][j])]
        common = sorted(set(ends[0][1:]) & set(ends[1][1:]))
        groups, i, j = [], 0, 0
        for end in common:
            p, q = list(ends[0]).index(end), list(ends[1]).index(end)
            groups.append(",".join(map(str, a[i:p])) + "|" + ",".join(map(str, b[j:q])))
            i, j = p, q
        links.append([(a[i], b[j]) for i, j in own])
        pairs.update(links[-1])
        joined = ";".join(groups)
        want.append([doc_id, len(a), len(b), len(groups), len(own), joined, hashlib.sha256(joined.encode()).hexdigest() if a else ""])
    best = defaultdict(int)
    for (_, b), n in pairs.items():
        best[b] = max(best[b], n)
    want = [(*w, sum(pairs[x] == best[x[1]] for x in own), sum(pairs[x] for x in own)) for w, own in zip(want, links)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, block string").repartition(3)
    got = token_alignment.align_tokens(docs, BYTE_BPE, PIECES, whole_groups=True)
    found = got.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "groups", "groups_sha256", "n_best", "count_sum").collect()
    assert Counter(map(tuple, found)) == Counter(want)
    assert token_alignment.align_tokens(docs.limit(0), BYTE_BPE, PIECES).count() == 0


@pytest.mark.parametrize("suffixes", [4_000_000, 150])
def test_collocations_equal_plain_counts(spark, monkeypatch, suffixes):
    monkeypatch.setattr(collocations, "RANGE_SUFFIXES", suffixes)
    monkeypatch.setattr(collocations, "SAMPLED", 7)
    monkeypatch.setattr(collocations, "BLOCK_BYTES", 900)
    pick, least, top = random.Random(2), 4, 25
    phrase = "in the éé long run of"
    make = lambda: "".join(pick.choice(["a", "The", "x\t", "of", "b", "日本", phrase, phrase.upper()]) + pick.choice("     ,\n.") for _ in range(pick.randint(0, 60)))
    rows = [(make(), pick.choice(["en", "en", None, "de"]), 1) for _ in range(70)] + [(None, "en", 1), ("", "xx", 1), (phrase, "en", None), (phrase, "en", None)]
    counts, n = defaultdict(Counter), Counter()
    for text, lang, _ in rows:
        for piece in re.split("[.,;:!?\n\v\f\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall("[^ \t]+", piece)
            n[lang or "und"] += len(words)
            counts[lang or "und"].update(tuple(words[i:i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    want = []
    for lang, f in counts.items():
        held = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        found = []
        for p, a in held.items():
            if any(len(q) > len(p) and b >= a and any(q[i:i + len(p)] == p for i in range(len(q))) for q, b in held.items()):
                continue
            score, _, l, r = min((1000 * a * n[lang] // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            found.append((-score, -a, " ".join(p).encode(), l, r))
        want += [(lang, i, text.decode(), -a, l, r, n[lang], -score) for i, (score, a, text, l, r) in enumerate(sorted(found)[:top], 1)]
    docs = spark.createDataFrame(rows, "text string, lang string, key long").repartition(3)
    got = collocations.collocations(docs, least, top).collect()
    assert len(want) > 40 and Counter(map(tuple, got)) == Counter(want)
    assert collocations.collocations(docs.limit(0)).count() == 0


@pytest.mark.parametrize("elements", [2_000_000, 300])
def test_similar_documents_equal_all_pairs(spark, monkeypatch, elements):
    monkeypatch.setattr(jaccard_join, "GROUP_ELEMENTS", elements)
    monkeypatch.setattr(jaccard_join, "RANGE_KEYS", 500)
    pick, texts = random.Random(3), [None, "", " \n", "a", "A", "a b", "a b c"]
    word = lambda: "".join(pick.choices("abcdefgh", k=4))
    for size in (10, 12, 13, 19, 21, 22, 24, 30, 60, 200):
        for _ in range(3):
            words = [word() for _ in range(size)]
            for _ in range(9):                              # chains of edited copies
                texts.append(" ".join(words))
                for _ in range(pick.randint(0, 2)):
                    at = pick.randrange(len(words))
                    words[at:at + 1] = pick.choice([[], [word()], [words[at], word()]])
    rows = [(i * 7 % 1009, t, None) for i, t in enumerate(texts)] + [(2000, texts[9], None), (None, texts[9], None), (None, texts[9], None), (None, None, None)]
    sets = []
    for _, text, _ in rows:
        words = (text or "").encode().lower().split()
        sets.append({tuple(words[i:i + 3]) for i in range(len(words) - 2)} or ({tuple(words)} if words else set()))
    group = list(range(len(rows)))

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    for i, j in itertools.combinations(range(len(rows)), 2):
        if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 90 * len(sets[i] | sets[j]):
            group[root(i)] = root(j)
    least = defaultdict(list)
    for i, row in enumerate(rows):
        least[root(i)] += [] if row[0] is None else [row[0]]
    want = [(r[0], len(s), min(least[root(i)], default=None)) for i, (r, s) in enumerate(zip(rows, sets))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, node string").repartition(3)
    assert Counter(map(tuple, jaccard_join.similar_documents(docs).collect())) == Counter(want)
    assert jaccard_join.similar_documents(docs.limit(0)).count() == 0


def test_linked_sets_have_a_key_in_common():
    pick, sizes = np.random.default_rng(4), jaccard_join.Sizes(90)
    for _ in range(3000):
        whole = int(pick.integers(1, 400))
        union = jaccard_join.mixed(pick.integers(0, 1 << 63, whole, np.uint64))
        own = int(pick.integers(0, whole // 10 + 1))
        a, b = union[own:], np.delete(union, pick.permutation(np.arange(own, whole))[: int(pick.integers(0, whole // 10 - own + 1))])
        assert np.intersect1d(sizes.keys(a), sizes.keys(b)).size, (len(a), len(b), whole)
