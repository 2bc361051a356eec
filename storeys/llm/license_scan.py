"""Finding licence notices in documents.

Fixed phrases name a licence outright.  Notices that are reworded or wrapped in
other text are found by an exact set-similarity join of texts with licence templates:
words are ordered by how rare they are in the whole corpus, a text must hold one
of a template's rarest words to be a candidate, texts too short or matching too
late are passed over, and in what remains every stretch of words up to twice as
long as the template, wherever it is broken into lines, is compared with it.
Nothing that meets the threshold is missed.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Phrases that name a licence, with its label.
PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}

# Notices by which works are put under a licence, with its label.
TEMPLATES = [
    ("mit", "Released under the MIT License"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files, to deal in the Software without restriction"),
    ("apache", "Licensed under the Apache License, Version 2.0"),
    ("gpl", "This work is licensed under the GNU General Public License, version 3"),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
            "General Public License as published by the Free Software Foundation"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted "
            "provided that the following conditions are met"),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0"),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License"),
]

# Share of a template's distinct words that one stretch must hold.
CONTAINMENT = 0.9
# Words in a stretch for each word of the template: a notice may have words added.
STRETCH = 2

_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
_LOWER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}


def words(text: str | None) -> list[str]:
    """Runs of letters and digits, A-Z lower-cased; other scripts count as letters."""
    return _WORD.findall((text or "").translate(_LOWER))


def most_together(run: list[str], own: set[str], reach: int) -> tuple[int, int, int]:
    """Most distinct words of ``own`` in any ``reach`` neighbouring words of ``run``,
    and the numbers of the first and last of them where that is first so."""
    places = [(at, word) for at, word in enumerate(run) if word in own]
    held, first, best = Counter(), 0, (0, 0, 0)
    for at, word in places:
        held[word] += 1
        while places[first][0] <= at - reach:
            gone = places[first][1]
            held[gone] -= 1
            if not held[gone]:
                del held[gone]
            first += 1
        if len(held) > best[0]:
            best = len(held), places[first][0], at
    return best


class TemplateIndex:
    """Templates by their rarest words, for the words' counts in a corpus."""

    def __init__(self, templates: list[tuple[str, str]], counts: dict[str, int], containment: float):
        distinct = [(label, set(words(text)), STRETCH * len(words(text))) for label, text in templates]
        ordered = sorted(set().union(*(own for _, own, _ in distinct)), key=lambda w: (counts.get(w, 0), w))
        self.rank = {word: at for at, word in enumerate(ordered)}
        self.needed = []
        self.templates = []
        self.prefixes = defaultdict(list)
        for number, (label, own, reach) in enumerate(distinct):
            tokens = sorted(own, key=self.rank.__getitem__)
            needed = math.ceil(round(containment * len(tokens), 9))
            self.templates.append((label, own, reach))
            self.needed.append(needed)
            # A text without any of these words lacks too many to reach the threshold.
            for position, word in enumerate(tokens[: len(tokens) - needed + 1]):
                self.prefixes[word].append((number, len(tokens) - position))
        self.vocabulary = self.rank.keys()

    def find(self, run: list[str]) -> Iterator[tuple[str, float, int, int]]:
        """(label, containment, first word, last word) of each template that some
        stretch of words contains, with the best such stretch."""
        tokens = sorted(set(run) & self.vocabulary, key=self.rank.__getitem__)
        seen = set()
        for position, word in enumerate(tokens):
            for number, template_rest in self.prefixes.get(word, ()):
                # The first common word: all others come later in both.
                if number in seen:
                    continue
                seen.add(number)
                needed = self.needed[number]
                if len(tokens) >= needed and min(template_rest, len(tokens) - position) >= needed:
                    label, own, reach = self.templates[number]
                    if len(own.intersection(tokens)) < needed:
                        continue
                    common, first, last = most_together(run, own, reach)
                    if common >= needed:
                        yield label, common / len(own), first, last


def word_counts(docs: DataFrame, text: str, vocabulary: set[str]) -> dict[str, int]:
    """How often each word of a fixed vocabulary occurs in all texts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = Counter()
        for batch in batches:
            for value in batch.column(0):
                found.update(filter(vocabulary.__contains__, words(value.as_py())))
        if found:
            yield pa.record_batch([pa.array(list(found)), pa.array(list(found.values()))], ["word", "n"])

    counted = docs.select(text).mapInArrow(run, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))
    return {row["word"]: row["n"] for row in counted.collect()}


def scan_text(text: str | None, index: TemplateIndex, phrases: dict[tuple[str, ...], str]) -> dict:
    """Phrase places and template matches of one text."""
    by_last = defaultdict(list)
    for phrase in phrases:
        by_last[phrase[-1]].append(phrase)
    starts, base, labels, score, before = [], set(), set(), 0.0, 0
    tail: list[str] = []
    longest = max(map(len, phrases), default=1) - 1
    lines = [words(line) for line in (text or "").split("\n")]
    for own in lines:
        distinct = set(own)
        if not distinct.isdisjoint(by_last):
            # Phrases may run over a line end, so the last words of earlier lines join in.
            run = tail + own
            for at in range(len(tail), len(run)):
                for phrase in by_last.get(run[at], ()):
                    start = at - len(phrase) + 1
                    if start >= 0 and tuple(run[start:at + 1]) == phrase:
                        starts.append(before - len(tail) + start)
                        base.add(phrases[phrase])
        before += len(own)
        tail = (tail + own)[-longest:] if longest else []
    notices = []
    for label, containment, first, last in index.find([word for own in lines for word in own]):
        labels.add(label)
        score = max(score, containment)
        notices.append({"label": label, "share": containment, "first_word": first, "last_word": last})
    return {
        "n_words": before, "n_base": len(starts), "first_word": min(starts, default=None),
        "last_word": max(starts, default=None), "base_labels": ",".join(sorted(base)),
        "labels": ",".join(sorted(base | labels)), "score": 1.0 if base else score,
        "notices": sorted(notices, key=lambda n: (n["first_word"], n["label"], n["last_word"])),
    }


def licence_mentions(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                     containment: float = CONTAINMENT, templates: list[tuple[str, str]] = TEMPLATES) -> DataFrame:
    """One row per document: (id, n_words, n_base, first_word, last_word,
    base_labels, labels, score, notices).

    ``n_base`` counts the places of :data:`PHRASES`; ``first_word`` and
    ``last_word`` are the least and greatest word number (from 0) at which one
    starts, else null.  ``labels`` adds those of ``templates`` (label, text) that
    a stretch of words contains, and ``notices`` says where: (label, share,
    first_word, last_word), the best stretch for each template.  ``score`` is the
    largest share of a template found, 1 where a phrase is found and 0 where
    nothing is.  A null text counts as empty; repeated rows are scanned alike, and
    other columns are not read.
    """
    vocabulary = {word for _, template in templates for word in words(template)}
    index = TemplateIndex(templates, word_counts(docs, text, vocabulary), containment)
    phrases = {tuple(words(phrase)): label for phrase, label in PHRASES.items()}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.RecordBatch.from_pylist([scan_text(t.as_py(), index, phrases) for t in batch.column(1)], schema)
            yield pa.record_batch([batch.column(0), *found.columns], ["id", *schema.names])

    schema = pa.schema([
        ("n_words", pa.int64()), ("n_base", pa.int64()), ("first_word", pa.int64()), ("last_word", pa.int64()),
        ("base_labels", pa.string()), ("labels", pa.string()), ("score", pa.float64()),
        ("notices", pa.list_(pa.struct([("label", pa.string()), ("share", pa.float64()), ("first_word", pa.int64()),
                                        ("last_word", pa.int64())])))])
    rows = docs.select(F.col(doc_id).alias("id"), text)
    return rows.mapInArrow(run, f"id {rows.dtypes[0][1]}, n_words bigint, n_base bigint, first_word bigint, "
                                "last_word bigint, base_labels string, labels string, score double, "
                                "notices array<struct<label:string,share:double,first_word:bigint,last_word:bigint>>"
                           ).withColumnRenamed("id", doc_id)
