"""License notices in texts: an exact set-similarity join of text blocks with license templates.

A text is looked at in overlapping blocks of words. A block meets a template
when it has at least a given share of the template's distinct words. No pair of
block and template is compared before these filters pass it:

1. Words are ordered by how often the whole corpus has them, rare ones first.
   A block that meets a template has one of the template's first few words (its
   prefix), so only those are looked up.
2. Length: the block has enough words that any template has.
3. Position: after the shared word, both still have enough words left.

What passes is counted exactly, so no block is missed and none is made up.
Phrases are templates that a block must have whole; their places are then
checked word by word.

Words are runs of ASCII letters and digits and of everything outside ASCII, A-Z
lower-cased. A null or empty text has none. Rows without a doc_id are left out,
repeated rows are each reported, and an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stormlake.llm.tables import documents
from stormlake.llm.words import ALPHANUMERIC, Words, scan, text_buffers, words_of

#: A block begins at every STEP-th word and has twice as many; a passage of up to STEP + 1 words lies whole in one.
STEP = 32
#: Percent of a template's words that a block must have.
CONTAINMENT = 90

#: Phrases that name a license, and its label.
PHRASES = [
    ("mit", "mit license"),
    ("apache", "apache license"),
    ("gpl", "general public license"),
]

#: Sentences by which common licenses are granted, and their labels; cc stands for any license of that family.
TEMPLATES = [
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("apache", "you may not use this file except in compliance with the License. You may obtain a copy of the License at"),
    ("gpl", "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation"),
    ("lgpl", "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation"),
    ("agpl", "under the terms of the GNU Affero General Public License as published by the Free Software Foundation"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License"),
    ("unlicense", "This is free and unencumbered software released into the public domain"),
    ("cc", "Licensed under CC BY 4.0"),
    ("cc", "licensed under a Creative Commons Attribution 4.0 International License"),
    ("cc-by-sa", "Licensed under CC BY-SA 4.0"),
    ("cc-by-sa", "licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0"),
    ("cc-by-nc", "licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"),
    ("reserved", "All rights reserved"),
]


def _words(texts: list[str]) -> Words:
    return words_of(*text_buffers(pa.array(texts, pa.string())), ALPHANUMERIC)


@dataclass(frozen=True)
class Templates:
    """Templates as sets of word numbers; a word's number is its rank among all template words, the rarest being 0."""

    labels: list[str]
    #: Hashes of all template words, ascending, and the number of each.
    keys: np.ndarray
    numbers: np.ndarray
    #: The words of template t, ascending: members[first[t] : first[t + 1]].
    members: np.ndarray
    first: np.ndarray
    #: Words of a template that a block must have.
    least: np.ndarray
    #: Prefix entries by word number: template and place in it.
    prefix_word: np.ndarray
    prefix_template: np.ndarray
    prefix_place: np.ndarray
    #: Of templates that are phrases, their words in order.
    phrases: dict[int, np.ndarray]


def index_templates(phrases: list[tuple[str, str]], templates: list[tuple[str, str]], percent: int, keys: np.ndarray, frequency: np.ndarray) -> Templates:
    """The templates, their words ordered by the frequency of each key."""
    numbers = np.empty(len(keys), dtype=np.int64)
    numbers[np.lexsort((keys, frequency))] = np.arange(len(keys))
    found = _words([text for _, text in phrases + templates])
    in_order = numbers[np.searchsorted(keys, found.hashes)]
    members = [np.unique(in_order[a:b]) for a, b in zip(found.first[:-1], found.first[1:], strict=True)]
    size = np.array([len(m) for m in members], dtype=np.int64)
    least = np.where(np.arange(len(members)) < len(phrases), size, -(-size * percent // 100))
    prefix = [(word, t, place) for t, m in enumerate(members) for place, word in enumerate(m[: len(m) - least[t] + 1]) if len(m)]
    word, template, place = np.array(sorted(prefix), dtype=np.int64).reshape(-1, 3).T
    whole = {t: found.hashes[found.first[t] : found.first[t + 1]] for t in range(len(phrases)) if size[t]}
    return Templates([label for label, _ in phrases + templates], keys, numbers, np.concatenate([np.zeros(0, np.int64), *members]), np.concatenate(([0], np.cumsum(size))), least, word, template, place, whole)


def count_words(docs: DataFrame, keys: np.ndarray) -> np.ndarray:
    """How often all texts have each word of keys (hashes, ascending)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(keys), dtype=np.int64)
        for _, words in scan(batches, ALPHANUMERIC):
            at = np.minimum(np.searchsorted(keys, words.hashes), len(keys) - 1)
            total += np.bincount(at[keys[at] == words.hashes], minlength=len(keys))
        yield pa.record_batch({"word": np.arange(len(keys)), "n": total})

    counts = np.zeros(len(keys), dtype=np.int64)
    for word, n in docs.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n")).collect():  # one row for each template word
        counts[word] = n
    return counts


def _spread(begin: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each run the positions begin, begin + 1, ...; and the run each belongs to."""
    of = np.repeat(np.arange(len(begin)), length)
    return np.arange(len(of)) - np.repeat(np.cumsum(length) - length, length) + begin[of], of


def find_blocks(words: Words, templates: Templates) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All blocks that meet a template: document, first word in it, template, and how many of its words the block has."""
    at = np.minimum(np.searchsorted(templates.keys, words.hashes), len(templates.keys) - 1)
    used = np.flatnonzero(templates.keys[at] == words.hashes)
    document = np.searchsorted(words.first, used, side="right") - 1
    # Blocks are numbered through all documents.
    before = np.concatenate(([0], np.cumsum(-(-np.diff(words.first) // STEP))))
    step = (used - words.first[document]) // STEP
    block, number = before[document] + step, templates.numbers[at[used]]
    n = len(templates.keys)
    entries = np.unique(np.concatenate((block * n + number, (block - 1)[step > 0] * n + number[step > 0])))
    block, number = entries // n, entries % n
    begin = np.flatnonzero(np.r_[True, block[1:] != block[:-1]][: len(block)])
    size = np.diff(np.r_[begin, len(block)])
    place, left = np.arange(len(block)) - np.repeat(begin, size), np.repeat(size, size)

    low, high = np.searchsorted(templates.prefix_word, number), np.searchsorted(templates.prefix_word, number, side="right")
    entry, of = _spread(low, high - low)
    template = templates.prefix_template[entry]
    whole = np.diff(templates.first)[template]
    rest = np.minimum(whole - templates.prefix_place[entry], (left - place)[of])
    passes = (left[of] >= templates.least[template]) & (rest >= templates.least[template])
    pairs = np.unique(block[of][passes] * len(templates.labels) + template[passes])
    block, template = pairs // len(templates.labels), pairs % len(templates.labels)

    member, of = _spread(templates.first[template], np.diff(templates.first)[template])
    wanted = block[of] * n + templates.members[member]
    held = entries[np.minimum(np.searchsorted(entries, wanted), len(entries) - 1)] == wanted if len(entries) else np.zeros(0, dtype=bool)
    shared = np.bincount(of[held], minlength=len(pairs))
    met = shared >= templates.least[template]
    block, template, shared = block[met], template[met], shared[met]
    document = np.searchsorted(before, block, side="right") - 1
    return document, (block - before[document]) * STEP, template, shared


def _places(words: Words, document: np.ndarray, start: np.ndarray, phrase: np.ndarray) -> np.ndarray:
    """Where the words of the phrase stand one after the other, beginning in the given blocks."""
    begin, end = words.first[document] + start, words.first[document + 1]
    at, of = _spread(begin, np.minimum(2 * STEP, end - begin))
    fits = at + len(phrase) <= end[of]
    for offset, word in enumerate(phrase):
        at, of = at[fits], of[fits]
        fits = words.hashes[at + offset] == word
    return np.unique(at[fits])


def _lists(document: np.ndarray, documents: int, **columns: pa.Array) -> pa.ListArray:
    """A list of structs for each document; rows are ordered by document."""
    ends = np.searchsorted(document, np.arange(documents + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(ends, pa.StructArray.from_arrays(list(columns.values()), list(columns)))


def scan_licenses(docs: DataFrame, phrases: list[tuple[str, str]] = PHRASES, templates: list[tuple[str, str]] = TEMPLATES, percent: int = CONTAINMENT) -> DataFrame:
    """License notices of each document: doc_id, n_words, places and blocks.

    places has each place of a phrase: label and start (word). blocks has each block of words that holds at least
    percent % of a template's distinct words: label, start and share. phrases and templates are pairs of label and text;
    a phrase has at most STEP + 1 words.
    """
    docs = documents(docs)
    keys = np.unique(_words([text for _, text in phrases + templates]).hashes)
    if not len(keys):
        raise ValueError("no template has a word")
    shared = docs.sparkSession.sparkContext.broadcast(index_templates(phrases, templates, percent, keys, count_words(docs, keys)))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        templates = shared.value
        labels = np.array(templates.labels, dtype=object)
        for part, words in scan(batches, ALPHANUMERIC):
            document, start, template, held = find_blocks(words, templates)
            at, which = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
            for t, phrase in templates.phrases.items():
                at.append(_places(words, document[template == t], start[template == t], phrase))
                which.append(np.full(len(at[-1]), t))
            order = np.lexsort((np.concatenate(which), np.concatenate(at)))
            at, which = np.concatenate(at)[order], np.concatenate(which)[order]
            of = np.searchsorted(words.first, at, side="right") - 1
            other = ~np.isin(template, list(templates.phrases))
            document, start, template, held = document[other], start[other], template[other], held[other]
            yield pa.record_batch({
                "doc_id": part["doc_id"],
                "n_words": np.diff(words.first).astype(np.int64),
                "places": _lists(of, part.num_rows, label=pa.array(labels[which], pa.string()), start=pa.array(at - words.first[of], pa.int64())),
                "blocks": _lists(document, part.num_rows, label=pa.array(labels[template], pa.string()), start=pa.array(start, pa.int64()), share=pa.array(held / np.diff(templates.first)[template], pa.float64())),
            })

    return docs.mapInArrow(find, "doc_id long, n_words long, places array<struct<label string, start long>>, blocks array<struct<label string, start long, share double>>")


def license_report(docs: DataFrame) -> DataFrame:
    """For each document the places of license phrases and the labels found.

    doc_id, n_words, n_base (places), first_word and last_word (of places, null without any), base_labels (of places),
    labels (of places and blocks) and score: the largest share of a template found, 1 for a phrase, 0 without either.
    """
    joined = lambda *names: F.array_join(F.array_sort(F.array_distinct(F.concat(*names))), ",")
    return scan_licenses(docs).select(
        "doc_id",
        "n_words",
        F.size("places").cast("long").alias("n_base"),
        F.array_min("places.start").alias("first_word"),
        F.array_max("places.start").alias("last_word"),
        joined("places.label").alias("base_labels"),
        joined("places.label", "blocks.label").alias("labels"),
        F.when(F.size("places") > 0, 1.0).otherwise(F.coalesce(F.array_max("blocks.share"), F.lit(0.0))).alias("score"),
    )


def license_report_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """license_report of the table `documents` of a folder."""
    return license_report(spark.read.parquet(f"{data_dir}/documents.parquet"))
