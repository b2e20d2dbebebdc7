"""Licence scans with a positional index of rare words.

Each licence notice is a template of words with a key phrase that must be
there. Word frequencies over all documents say which words of a template are
rarest; only those are indexed, with their positions. A document's words are
looked up in the index, every match proposes where the template would begin,
and a beginning that enough rare words agree on is a candidate. It counts when
the key phrase stands in its place; its score is the share of the template's
words that do.

Plain licence names are templates too, and are their own key phrase, so every
mention is found. A null or empty text has no words, no labels and score 0.
Each row is judged on its own, also when ids repeat or are null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffgrid.llm.words import places, words

#: Names that count as a mention of a licence: phrase, label.
NAMES = [
    ("mit license", "mit"),
    ("apache license", "apache"),
    ("general public license", "gpl"),
]
#: Opening words of public licence notices: label, notice, key phrase.
NOTICES = [
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files", "hereby granted free of charge"),
    ("apache", "licensed under the apache license version 2 0 the license you may not use this file except in compliance with the license", "under the apache license"),
    ("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license", "free software"),
    ("lgpl", "under the terms of the gnu lesser general public license", "lesser general public license"),
    ("agpl", "under the terms of the gnu affero general public license", "affero general public license"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met", "source and binary forms"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted", "with or without fee"),
    ("mpl", "this source code form is subject to the terms of the mozilla public license", "mozilla public license"),
    ("cc-by", "licensed under cc by 4 0", "cc by 4"),
    ("cc-by-sa", "licensed under cc by sa 4 0", "cc by sa"),
    ("cc-by-nc", "licensed under cc by nc 4 0", "cc by nc"),
    ("cc-by-nd", "licensed under cc by nd 4 0", "cc by nd"),
]
#: Rarest words of a template that are indexed, and how many of them must agree.
INDEXED, AGREEING = 4, 2


def templates() -> list[dict]:
    """Names and notices in one form; ``key_at`` is the key phrase's place."""
    out = [{"label": label, "words": name.split(), "key": name.split(), "name": True} for name, label in NAMES]
    out += [{"label": label, "words": notice.split(), "key": key.split(), "name": False} for label, notice, key in NOTICES]
    for i, t in enumerate(out):
        n = len(t["key"])
        t |= {"template": i, "key_at": next(k for k in range(len(t["words"])) if t["words"][k:k + n] == t["key"])}
    return out


def rare_word_index(texts: DataFrame, notices: list[dict]) -> list[tuple]:
    """Postings (word, place, template, agreeing words needed) of each template's rarest words.

    ``texts`` has a column ``words``; document frequencies cover all of it.
    """
    vocabulary = sorted({w for t in notices for w in t["words"]})
    present = texts.select(F.explode(F.array_intersect(F.lit(vocabulary), "words")).alias("word"))
    frequency = {r["word"]: r["count"] for r in present.groupBy("word").count().collect()}   # at most the vocabulary
    postings = []
    for t in notices:
        if not frequency.keys() >= set(t["key"]):
            continue                                    # no document can have the key phrase
        rarest = sorted(set(t["words"]) & set(frequency), key=lambda w: (frequency[w], w))[: 1 if t["name"] else INDEXED]
        needed = 1 if t["name"] else AGREEING
        postings += [(w, i, t["template"], needed) for i, w in enumerate(t["words"]) if w in rarest]
    return postings


def scan_licences(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, n_words and ``found``, its licence notices.

    ``found`` lists (at, label, name, score): the first word, the licence,
    whether it is a plain name, and the share of the template's words in place.
    """
    spark, notices = docs.sparkSession, templates()
    texts = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", words(F.col("text")).alias("words"))
    postings = rare_word_index(texts, notices)
    index = spark.createDataFrame(postings, "word string, place int, template int, needed int")
    indexed = sorted({p[0] for p in postings})
    forms = spark.createDataFrame(
        [(t["template"], t["label"], t["name"], t["words"], t["key"], t["key_at"]) for t in notices],
        "template int, label string, name boolean, form array<string>, key array<string>, key_at int")
    # A document without an indexed word passes as one row.
    looked_up = texts.withColumn("at", F.explode_outer(F.when(F.arrays_overlap("words", F.array(*map(F.lit, indexed)).cast("array<string>")), places(F.col("words")))))
    matched = (looked_up.withColumn("own", F.get("words", "at"))
               .join(F.broadcast(index), F.col("own") == F.col("word"), "left")
               .where(F.col("template").isNotNull() | (F.coalesce("at", F.lit(0)) == 0))
               .withColumn("begin", F.col("at") - F.col("place")))
    begin, form = F.col("begin"), F.col("form")
    in_place = F.aggregate(F.sequence(F.lit(0), F.size(form) - 1), F.lit(0), lambda n, i: n + F.when(
        (begin + i >= 0) & F.get(F.col("words"), begin + i).eqNullSafe(F.get(form, i)), 1).otherwise(0))
    key_there = F.when(begin + F.col("key_at") >= 0, F.slice("words", begin + F.col("key_at") + 1, F.size("key")) == F.col("key"))
    # Only beginnings with the key phrase in place are scored. Both groupings below use the one shuffle by row.
    proposals = (matched.join(F.broadcast(forms), "template", "left")
                 .where(F.coalesce(key_there, F.lit(False)) | (F.coalesce("at", F.lit(0)) == 0))
                 .select("row", "doc_id", F.size("words").cast("long").alias("n_words"), "template", "begin", "label", "name", "needed",
                         (in_place / F.size(form)).alias("score"), F.coalesce(key_there, F.lit(False)).alias("sure"))
                 .repartition("row"))
    agreed = proposals.groupBy("row", "template", "begin").agg(
        *(F.first(c).alias(c) for c in ("doc_id", "n_words", "label", "name", "score")),
        (F.first("sure") & (F.count("*") >= F.first("needed"))).alias("sure"))
    notice = F.struct(F.col("begin").alias("at"), "label", "name", "score")
    return agreed.groupBy("row").agg(
        F.first("doc_id").alias("doc_id"), F.first("n_words").alias("n_words"),
        F.array_sort(F.collect_list(F.when(F.col("sure"), notice))).alias("found")).drop("row")
