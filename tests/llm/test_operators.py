"""The text operators against plain restatements of their rules, on small made-up rows."""

from __future__ import annotations

import binascii
import hashlib
import itertools
import math
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from staffgrid.llm import (chat, components, decontamination, language_model, licences, packing, quality,
                           repetition, simhash, substring_dedup, urls)

SCHEMA = "doc_id long, text string, source string, lang string, n_words long, block string, row string"
VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def prose(seed: int, n: int) -> str:
    """Made-up words with a few line breaks."""
    pick = random.Random(seed)
    return "".join("".join(pick.choices("abcdeéßz", k=pick.randint(1, 7))) + pick.choice("     \n") for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Odd rows: nulls, blanks, copies, near copies, a long text, repeated rows and ids."""
    base, passage = prose(1, 300), prose(2, 60)
    texts = [None, "", " \n\t", "One", base, base, base.replace(" ", " x ", 1), passage + prose(3, 80), prose(4, 50) + passage,
             passage.upper(), "ab " * 400, "z" * 5000, prose(5, 6000), base, base]
    out = [(i, t, "s" if i % 2 else None, "en", 7, "b", None) for i, t in enumerate(texts)]
    out[-1] = (None, *out[-1][1:])
    return [*out, out[4], (20, None, None, None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def ascii_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def same(got, want):
    assert Counter(map(str, got)) == Counter(map(str, want))


def test_repetition_counts_words_in_repeated_windows(docs, rows, empty):
    want = []
    for doc_id, text, *_ in rows:
        w = (text or "").encode().split()
        grams = [tuple(w[i:i + 5]) for i in range(len(w) - 4)]
        times = Counter(grams)
        want.append((doc_id, len(w), len({i + k for i, g in enumerate(grams) if times[g] > 1 for k in range(5)})))
    report = repetition.repetition_report(docs)
    same([tuple(r) for r in report.select("doc_id", "n_words", "n_repeat_words").collect()], want)
    kept = {r.doc_id for r in repetition.drop_repetitive(docs).collect()}
    assert {4, 5, 6, 7, 12} <= kept and not kept & {0, 1, 2, 3, 10, 11, 20}
    assert repetition.drop_repetitive(empty).columns == empty.columns and repetition.repetition_report(empty).count() == 0


def test_simhash_links_all_close_fingerprints(spark):
    pick = random.Random(3)
    values = {0, (1 << 64) - 1}
    for _ in range(40):
        value = pick.getrandbits(64)
        for _ in range(pick.randint(1, 6)):                # chains of near values
            values.add(value)
            for bit in pick.sample(range(64), pick.randint(1, 5)):
                value ^= 1 << bit
    signed = [v - (1 << 64) if v >> 63 else v for v in sorted(values)]
    links = simhash.link_fingerprints(spark.createDataFrame([(v,) for v in signed], "fingerprint long"), 4)
    roots = {r.node: r.root for r in components.connected_components(links).collect()}
    group = {v: v for v in signed}
    for _ in signed:
        for a, b in itertools.combinations(signed, 2):
            if ((a ^ b) & ((1 << 64) - 1)).bit_count() <= 4:
                group[a] = group[b] = min(group[a], group[b])
    assert {v: roots.get(v, v) for v in signed} == group


def test_near_duplicates_keep_one_of_each_group(docs, empty):
    found = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
    assert found[5].component_id == found[13].component_id == found[None].component_id == 4
    assert found[0].component_id == found[2].component_id == found[20].component_id == 0 and found[0].fingerprint == 0
    left = simhash.drop_near_duplicates(docs)
    ids = Counter(r.doc_id for r in left.collect())
    assert left.columns == docs.columns and ids[4] == 1 and not {5, 13, None, 1, 2, 20} & set(ids) and ids[0] == 1
    assert simhash.drop_near_duplicates(empty).count() == 0
    with pytest.raises(ValueError):
        simhash.link_fingerprints(found and docs.selectExpr("doc_id AS fingerprint"), 3)


def test_near_duplicates_are_dropped_by_row(spark):
    copied, other = prose(1, 300), prose(2, 300)
    rows = [(None, copied), (None, copied), (3, other), (3, other), (2, prose(3, 300)), (5, prose(4, 300)), (5, prose(3, 300))]
    left = simhash.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string").repartition(3))
    same([tuple(r) for r in left.collect()], [rows[0], rows[2], rows[4], rows[5]])


@pytest.mark.parametrize("common", [2_000, 0])
def test_substrings_that_occurred_earlier_are_removed(docs, rows, empty, monkeypatch, common):
    monkeypatch.setattr(substring_dedup, "COMMON", common)
    monkeypatch.setattr(substring_dedup, "BLOCK_BYTES", 4_000)
    unique = docs.where("doc_id IS NOT NULL").dropDuplicates(["doc_id"])
    seen, want = set(), []
    for doc_id, text in sorted({(r[0], r[1] or "") for r in rows if r[0] is not None}):
        data, cut = text.encode(), set()
        for i in range(len(data) - 99):
            if data[i:i + 100] in seen:
                cut |= set(range(i, i + 100))
            seen.add(data[i:i + 100])
        want.append((doc_id, len(data), bytes(b for i, b in enumerate(data) if i not in cut)))
    got = substring_dedup.repeated_substrings(unique).collect()
    same([(r.doc_id, r.n_bytes, bytes(r.kept)) for r in got], want)
    assert all(sum(s.end - s.start for s in r.spans) == r.n_bytes - len(r.kept) for r in got)
    shorter = substring_dedup.drop_repeated_substrings(docs)
    assert shorter.schema == docs.schema and shorter.count() == docs.count()
    texts = [r.text for r in shorter.where("doc_id = 4").collect()]
    assert sorted(map(len, texts))[0] == 0 and max(texts, key=len) == rows[4][1]    # one of two equal rows stays
    assert substring_dedup.drop_repeated_substrings(empty).count() == 0


def test_phrases_with_a_common_short_line_are_not_one_group(spark, monkeypatch):
    # Made-up documents that all end in one short line, in very few blocks.
    ranges = substring_dedup.by_range

    def bounded(keys, bits):
        assert np.unique(keys, return_counts=True)[1].max(initial=0) <= 100
        return ranges(keys, bits)

    monkeypatch.setattr(substring_dedup, "COMMON", 100)
    monkeypatch.setattr(substring_dedup, "by_range", bounded)
    line = "All rights reserved; no part may be copied, lent or sold."
    docs = spark.createDataFrame([(i, prose(i, 40) + line) for i in range(400)], "doc_id long, text string").coalesce(1)
    got = substring_dedup.repeated_substrings(docs).collect()
    assert len(got) == 400 and all(len(r.kept) == r.n_bytes for r in got)


def test_only_phrases_that_share_a_trigger_are_ranked(spark, monkeypatch):
    # Made-up documents: the second repeats the first from its 1,001st byte on, the third repeats it whole.
    text = random.Random(3).randbytes(3000).hex()
    ranks = substring_dedup.suffix_ranks

    def bounded(data, starts):
        assert len(data) < 1000
        return ranks(data, starts)

    monkeypatch.setattr(substring_dedup, "suffix_ranks", bounded)
    monkeypatch.setattr(substring_dedup, "BLOCK_BYTES", 4_000)
    rows = [(1, text), (2, "x" * 50 + text[1000:]), (3, text), (4, None), (4, "")]
    got = substring_dedup.repeated_substrings(spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)).collect()
    same([(r.doc_id, bytes(r.kept).decode()) for r in got], [(1, text), (2, "x" * 50), (3, ""), (4, ""), (4, "")])


def test_texts_are_parsed_in_small_pieces_with_the_same_phrases(monkeypatch):
    texts = [prose(i, 2000) for i in range(40)] + [None, "", "short", prose(50, 30_000)]
    batch = pa.record_batch({"doc_id": pa.array(range(len(texts)), pa.int64()), "text": texts})
    sink, parse, sizes = pa.BufferOutputStream(), substring_dedup.phrases, []
    with pa.ipc.new_stream(sink, batch.schema) as writer:
        writer.write_batch(batch)
    monkeypatch.setattr(substring_dedup, "phrases", lambda data, ends: sizes.append((len(data), len(ends))) or parse(data, ends))
    small = substring_dedup.Block(0, sink.getvalue())
    assert all(size <= 50_000 or n == 1 for size, n in sizes)
    monkeypatch.setattr(substring_dedup, "PARSED_AT_ONCE", 10_000_000)
    whole = substring_dedup.Block(0, sink.getvalue())
    assert len(sizes) > 2 and sizes[-1][1] == len(texts)
    assert all((getattr(small, x) == getattr(whole, x)).all() for x in ("first", "size", "key"))


@pytest.fixture(scope="module")
def benchmark(spark, rows):
    passage = " ".join(ascii_words(rows[7][1])[10:40])
    return spark.createDataFrame([(1, passage), (2, "ONE"), (3, None), (4, "..."), (None, passage), (12, passage)], "item_id long, text string")


def test_decontamination_marks_words_of_benchmark_windows(docs, rows, benchmark, empty):
    items = [(r.item_id, ascii_words(r.text)) for r in benchmark.collect()]
    want = []
    for doc_id, text, *_ in rows:
        w, hit, found = ascii_words(text), set(), set()
        for item, words in items:
            n = min(10, len(words))
            windows = {tuple(words[i:i + n]) for i in range(len(words) - n + 1)} if n else set()
            for i in range(len(w) - n + 1):
                if tuple(w[i:i + n]) in windows:
                    hit |= set(range(i, i + n))
                    found |= {str(item)} if item else set()
        want.append((doc_id, len(w), len(hit), sorted(found)))
    got = decontamination.contamination(docs, benchmark)
    same([tuple(r) for r in got.select("doc_id", "n_words", decontamination.words_hit(F.col("spans")), "items").collect()], want)
    clean = {w[0] for w in want if not w[2]}
    assert {r.doc_id for r in decontamination.drop_contaminated(docs, benchmark).collect()} == clean
    assert decontamination.drop_contaminated(docs, benchmark.limit(0)).count() == docs.count()
    assert decontamination.contamination(empty, benchmark).count() == 0


def test_contaminated_words_are_cut_out(spark):
    benchmark = spark.createDataFrame([(1, "b c")], "item_id long, text string")
    docs = spark.createDataFrame([(1, "A, b; C d."), (2, "(b c) e b c"), (3, "a b"), (4, None)], "doc_id long, text string")
    got = {r.doc_id: r.text for r in decontamination.cut_contaminated(docs, benchmark).collect()}
    assert got == {1: "A, ;  d.", 2: "( ) e  ", 3: "a b", 4: None}


def test_packed_pieces_fill_sequences_and_restore_the_ids(docs, rows, empty):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(VOCABULARY)
    want = Counter(np.array([*tokenizer.encode(r[1] or "", add_special_tokens=False).ids, 0], "<u4").tobytes() for r in rows)
    pieces = packing.pack(docs.withColumn("n", F.monotonically_increasing_id()).withColumn("doc_id", F.col("n")), VOCABULARY).toPandas()
    whole = pieces.sort_values(["doc_id", "piece"]).groupby("doc_id").ids.agg(lambda x: b"".join(map(bytes, x)))
    assert Counter(whole) == want
    ordered = pieces.sort_values(["sequence_id", "offset"]).groupby("sequence_id").length
    assert ordered.sum().max() <= 2048 and (ordered.cumsum() - pieces.length == pieces.offset).all()
    assert (pieces.ids_crc32 == [binascii.crc32(i) for i in pieces.ids]).all()
    plan = packing.pack(docs, VOCABULARY, with_ids=False)
    assert "ids" not in plan.columns and sorted(r.ids_crc32 for r in plan.collect()) == sorted(pieces.ids_crc32)
    assert packing.pack(empty, VOCABULARY).count() == 0


def test_words_encoded_apart_give_the_ids_of_the_whole_text():
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(VOCABULARY)
    parts = ["a", "s", "ll", "'", "'s", " ", "  ", "\n", "\r\n", "\t", "1", "é", "×", "日", "\xa0", "\u3000", "\x85", "\x1c",
             ".", "—", "😀", "ж", "<|endoftext|>", "<|endo", "ftext|>", "\u0301", "\u200b", "²"]
    pick = random.Random(3)
    texts = ["", *("".join(pick.choices(parts, k=pick.randint(0, 14))) for _ in range(50_000)), ""]
    with open(VOCABULARY, encoding="utf-8") as f:
        got = packing.WordEncoder(f.read()).encode([t.encode() for t in texts])
    whole = tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    assert [np.frombuffer(g, "<u4").tolist() for g in got] == [w.ids for w in whole]


def test_an_added_token_in_a_text_is_one_id():
    with open(VOCABULARY, encoding="utf-8") as f:
        encoder = packing.WordEncoder(f.read())
    got = [np.frombuffer(g, "<u4").tolist() for g in encoder.encode([b"<|endoftext|>", b"a<|endoftext|><|endoftext|>", b"<|endo", b"ftext|>"])]
    assert got[0] == [50256] and got[1][1:] == [50256, 50256] and 50256 not in got[2] + got[3]


def test_packing_plan_is_close_to_the_fewest_sequences():
    counts = np.zeros(513, np.int64)
    np.add.at(counts, np.random.default_rng(1).integers(1, 513, 5000), 1)
    plan = packing.plan_sequences(counts)
    held = Counter()
    for filling, times in plan:
        assert sum(length * n for length, n in filling) <= 512
        held.update({length: n * times for length, n in filling})
    assert held == {i: n for i, n in enumerate(counts) if n}
    assert sum(times for _, times in plan) <= 1.01 * (counts * np.arange(513)).sum() / 512 + 1


@pytest.mark.parametrize("block", [8_000_000, 500])
def test_language_model_backs_off_from_two_words_to_none(docs, rows, empty, monkeypatch, block):
    from binascii import crc32
    monkeypatch.setattr(language_model, "BLOCK_BYTES", block)      # small blocks cut texts into pieces
    tokens = [[*(r[1] or "").encode().lower().split(), None] for r in rows]
    held = [r[0] is not None and crc32(str(r[0]).encode()) % 7 == 2 for r in rows]
    learnt = [t for h, t in zip(held, tokens) if not h]
    words = Counter(w for t in learnt for w in t)
    pairs = Counter(p for t in learnt for p in zip([None, *t], t))
    triples = Counter(p for t in learnt for p in zip([None, *t], t, t[1:]))
    n, v, k = sum(words.values()), len(words), language_model.STRENGTH
    want = []
    for r, h, t in zip(rows, held, tokens):
        base = score = 0.0
        for i, w in enumerate(t):
            p = (words[w] + 1) / (n + v + 1)
            base += math.log10(p)
            before = [None, *t][i]
            p = (pairs[before, w] + k * p) / (words[before] + k)
            if i:
                state = ([None, *t][i - 1], before)
                p = (triples[*state, w] + k * p) / (pairs[state] + k)
            score += math.log10(p)
        want.append((r[0], h, len(t), sum(w in words for w in t), n, round(base, 3), round(score, 3)))
    got = language_model.score_documents(docs).collect()
    same([(*r[:5], round(r.base_score, 3), round(r.score, 3)) for r in got], want)
    assert language_model.score_documents(empty).count() == 0


def test_language_model_keeps_one_copy_of_the_tokens(spark, docs):
    scored = language_model.score_documents(docs)
    plan = scored._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange ") == 3        # n-grams by range, answers by block, pieces by text; the blocks stay where they are
    assert not [t for t in spark.catalog.listTables("spark_catalog.default") if t.name.startswith("token_blocks")]


def test_licences_are_found_by_name_and_notice(spark, empty):
    notice = "Redistribution and use in source and binary forms, with or without modification, are permitted"
    docs = spark.createDataFrame([(1, "x MIT License, mit license"), (2, "Licensed under CC BY-NC 4.0."), (3, notice), (4, None),
                                  (5, "the mit of a license"), (None, "GNU General\nPublic License")], "doc_id long, text string")
    got = {r.doc_id: [(x["at"], x["label"], x["name"]) for x in r.found] for r in licences.scan_licences(docs).collect()}
    assert got == {1: [(1, "mit", True), (3, "mit", True)], 2: [(0, "cc-by-nc", False)], 3: [(0, "bsd", False)], 4: [], 5: [],
                   None: [(1, "gpl", True)]}
    assert licences.scan_licences(empty).count() == 0


def test_url_rules_curated_and_mined(spark):
    pages = [(1, "http://a.net/x"), (2, "http://www.Example.NET/en/x?q"), (3, "ftp://fr.org/fr/"), (4, "http://bet.casino.com/win/1"),
             (5, "http://news.com/win/1"), (6, None), (7, "no scheme"), (8, "http://a.net"), (8, "http://a.net"), (None, "http://notnet/x")]
    labelled = [(f"http://h{i}.casino.com/win/{i}", True) for i in range(30)] + [(f"http://h{i}.news.com/win/{i}", False) for i in range(30)]
    got = urls.judge_urls(spark.createDataFrame(pages, "page_id long, url string"), spark.createDataFrame(labelled, "url string, bad boolean"))
    same([(r.page_id, r.host, r.rule, r.verdict) for r in got.collect()], [
        (1, "a.net", "net/", "block"), (2, "www.example.net", "example.net/en/", "allow"), (3, "fr.org", "org/fr/", "allow"),
        (4, "bet.casino.com", None, "block"), (5, "news.com", None, "allow"), (6, "", None, "allow"), (7, "", None, "allow"),
        (8, "a.net", None, "allow"), (8, "a.net", None, "allow"), (None, "notnet", None, "allow")])
    none = spark.createDataFrame([], "url string, bad boolean")
    assert urls.judge_urls(spark.createDataFrame(pages, "page_id long, url string"), none).where("verdict = 'block'").count() == 1


def test_url_mining_ends_on_long_repeated_templates(spark):
    # Made-up labels: copies of one bad URL with many path words.
    words = [f"w{i}" for i in range(40)]
    labelled = spark.createDataFrame([("http://x.bad.com/" + "/".join(words), True)] * 25 + [("http://x.good.com/w1", False)] * 25, "url string, bad boolean")
    pages = [(1, "http://y.bad.com/w1"), (2, "http://x.good.com/w1"), (3, "http://new.com/w7/w8"), (4, "http://new.com/w")]
    got = urls.judge_urls(spark.createDataFrame(pages, "page_id long, url string"), labelled)
    assert {r.page_id: r.verdict for r in got.collect()} == {1: "block", 2: "allow", 3: "block", 4: "allow"}


@pytest.mark.parametrize("n", [1_000, 100_000])
def test_a_bad_host_is_blocked_among_few_and_many_labels(spark, n):
    i = F.col("id")
    labelled = spark.range(n).select(F.when(i < 100, F.concat(F.lit("http://spam.com/p"), i)).otherwise(F.concat(F.lit("http://h"), i % 50, F.lit(".com/p"), i)).alias("url"),
                                     (i < 100).alias("bad"))
    rules = urls.mine_rules(labelled).collect()
    assert sorted(r.tokens for r in rules) == [["host:com", "host:spam"], ["host:spam"]]


def test_mined_url_rules_equal_all_combinations(spark):
    # Made-up URLs over few tokens, short enough to be one basket each.
    pick = random.Random(8)
    rows = [(f"http://{pick.choice('ab')}.{pick.choice('cd')}/{pick.choice('efg')}/{pick.choice('hi')}", pick.random() < .5) for _ in range(300)]
    rows = [(u, bad or "a.c/e" in u) for u, bad in rows]
    tokens = lambda u: {f"host:{t}" for t in u.split("/")[2].split(".")} | {f"path:{t}" for t in u.split("/")[3:]}
    seen, wrong = Counter(), Counter()
    for u, bad in rows:
        for k in range(1, 5):
            for c in itertools.combinations(sorted(tokens(u)), k):
                seen[c] += 1
                wrong[c] += bad
    want = {c for c in seen if wrong[c] >= 5 and wrong[c] >= .8 * seen[c]}
    got = urls.mine_rules(spark.createDataFrame(rows, "url string, bad boolean"), min_pages=5).collect()
    assert want and len(got) == len(want) and {tuple(r.tokens) for r in got} == want


def test_chat_roles_are_recovered_across_segments(spark, monkeypatch):
    # Made-up turns: users ask shortly, assistants answer at length.
    monkeypatch.setattr(chat, "SEGMENT", 4)
    say = {"user": "why?", "assistant": "because " * 30, "system": "be kind"}
    turns = [(c, i, r, say[r]) for c in range(40) for i, r in enumerate(["system", *["user", "assistant"] * (c % 7 + 1)])]
    known = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    odd = spark.createDataFrame([*turns, (None, None, None, "User: hi?"), (99, 0, None, None)], known.schema)
    got = {(r.conv_id, r.turn): r for r in chat.format_chats(odd, known).collect()}
    assert len(got) == len(turns) + 2 and all(got[c, i].role == r for c, i, r, _ in turns)
    assert got[0, 1].rendered == "<|user|>\nwhy?\n<|end|>\n" and "hi?" in got[None, None].rendered and "User:" not in got[None, None].rendered
    assert chat.format_chats(known.limit(0), known.limit(0)).count() == 0


def test_chat_segments_are_bounded_without_ids_and_turn_numbers(spark, monkeypatch):
    # Made-up turns: many rows share a missing conversation id and few turn numbers.
    paths, known = chat.best_paths, [(c, i, r, f"{r}: hello") for c in range(9) for i, r in enumerate(["user", "assistant"] * 3)]

    def bounded(evidence, follows):
        assert len(evidence) <= 50
        return paths(evidence, follows)

    monkeypatch.setattr(chat, "SEGMENT", 50)
    monkeypatch.setattr(chat, "best_paths", bounded)
    rows = [(None if i % 3 else 7, i // 2 % 4 or None, None, f"{'user' if i % 2 else 'assistant'}: {i // 90}") for i in range(900)]
    schema = "conv_id long, turn long, role string, text string"
    got = chat.format_chats(spark.createDataFrame(rows, schema).repartition(3), spark.createDataFrame(known, schema)).collect()
    same([(r.conv_id, r.turn, r.rendered.split("\n")[1]) for r in got], [(c, t, x.split(": ")[1]) for c, t, _, x in rows])


def test_quality_uses_text_and_source(spark, empty):
    # Made-up documents: bad ones are symbol noise, and one source is mostly bad.
    rows = [(i, prose(i, 40) if i % 4 else "%% ## " * 30, "good" if i % 8 else "poor", "en") for i in range(400)]
    docs = spark.createDataFrame([*rows, (1000, None, None, None), (1001, prose(9999, 40), "new", "xx")], "doc_id long, text string, source string, lang string")
    labels = spark.createDataFrame([(i, i % 4 == 0) for i in range(0, 400) if i % 3], "doc_id long, bad boolean")
    got = {r.doc_id: r for r in quality.classify(docs, labels).collect()}
    assert len(got) == 402 and all(got[i].kept == (i % 4 > 0) for i in range(400)) and got[1001].kept
    assert got[0].source_rate > got[1001].source_rate > got[1].source_rate
    assert quality.classify(empty, labels).count() == 0 and quality.classify(docs, labels.limit(0)).count() == 402


def test_quality_keeps_rows_whose_language_is_a_star(spark):
    # Made-up documents; "*" is a language like any other.
    docs = spark.createDataFrame([(i, prose(i, 30), "s", "*" if i % 2 else "en") for i in range(200)], "doc_id long, text string, source string, lang string")
    labels = spark.createDataFrame([(i, i % 3 == 0) for i in range(100)], "doc_id long, bad boolean")
    assert quality.classify(docs, labels).count() == 200


def test_a_benchmark_sent_in_parts_gives_the_same_hits(docs, benchmark, monkeypatch):
    found = lambda: sorted(map(repr, decontamination.contamination(docs, benchmark).collect()))
    whole = found()
    monkeypatch.setattr(decontamination, "BROADCAST_WINDOWS", decontamination.benchmark_windows(benchmark).count() // 3)
    assert found() == whole


def test_decontamination_of_clashing_columns_and_very_many_hits(spark):
    benchmark = spark.createDataFrame([(1, "hit"), (2, "a b c")], "item_id long, text string")
    rows = [(1, "hit miss " * 3_000, 5, 6, None), (2, "fine", 5, 6, None), (3, "a b c hit a b", 5, 6, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, hit_id long, of_id long, spans string")
    got = {r.doc_id: r for r in decontamination.contamination(docs, benchmark).collect()}
    assert len(got[1].spans) == 3_000 and got[2].spans == [] and [tuple(s) for s in got[3].spans] == [(0, 4)] and got[3].items == ["1", "2"]
    left = decontamination.drop_contaminated(docs, benchmark)
    assert left.columns == docs.columns and [r.doc_id for r in left.collect()] == [2]
    assert {r.doc_id: r.text for r in decontamination.cut_contaminated(docs, benchmark).collect()}[3].split() == ["a", "b"]
