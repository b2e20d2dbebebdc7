"""Preparation of text corpora for language-model training.

Each module holds one operator on whole tables of documents, pages or
conversations: chat formatting, benchmark decontamination, quality
classification, exact-substring de-duplication, URL filtering, sequence
packing, repetition rules, near-duplicate grouping, language-model scoring,
licence scans, alignment of tokenizers, phrase collocations and joins of similar
documents. ``queries`` applies them to a folder of tables.
"""
