"""License notices in texts: fixed phrases, and templates by set similarity.

A block (a line of text) holds a template when it contains at least
``CONTAINMENT`` of the template's distinct words.  The exact join avoids
comparing every block with every template: words are put in one global order,
rarest in the corpus first, and only blocks that share a word of a template's
short prefix are candidates.  A block with too few template words is skipped
before that (length filter), and so is a pair whose first shared word stands
too far back for enough others to follow (positional filter).

A notice may be wrapped over several lines.  A template is therefore also held by
any run of words, across line breaks, that is at most ``1 / CONTAINMENT`` times
as long as the template and contains as many of its words.
"""

from __future__ import annotations

import math
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Words of a text after lower-casing A to Z.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

#: Phrases that make a label wherever their words stand in a row.
PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}

#: Notices of public licenses by label.
TEMPLATES = {
    "apache": ("Licensed under the Apache License, Version 2.0",),
    "bsd": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided"
        " that the following conditions are met",
    ),
    "cc-by": ("This work is licensed under a Creative Commons Attribution 4.0 International License",),
    "gpl": (
        "This work is licensed under the GNU General Public License",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General"
        " Public License as published by the Free Software Foundation",
    ),
    "mit": (
        "Released under the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and"
        " associated documentation files, to deal in the Software without restriction",
    ),
    "mpl": ("This Source Code Form is subject to the terms of the Mozilla Public License",),
}

#: Least share of a template's words that a block contains.
CONTAINMENT = 0.8

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _words(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(WORD), F.lit(0))


def _wrapped_score(template: str, containment: float) -> Column:
    """The largest share of the template's words in a run of ``words``; null
    where no run holds enough."""
    parts = re.findall(WORD, template.lower())
    kinds = sorted(set(parts))
    needed, length = math.ceil(containment * len(kinds) - 1e-9), math.ceil(len(parts) / containment - 1e-9)
    whole = F.array(*map(F.lit, kinds))

    def best(places: Column) -> Column:
        """Most template words in a run that starts at one of their ``places``."""
        starts = F.filter(places, lambda at, k: F.get(places, k + (needed - 1)) - at < length)
        runs = F.transform(starts, lambda at: F.slice("words", at + 1, length))
        return F.array_max(F.transform(runs, lambda run: F.size(F.array_intersect(whole, run))))

    places = F.array_compact(F.transform("words", lambda word, at: F.when(F.array_contains(whole, word), at)))
    # An array of one element names the places, so that they are computed once.
    most = F.transform(F.array(places), best)[0]
    candidate = F.size(F.array_intersect(whole, F.col("held"))) >= needed
    return F.when(candidate & (most >= needed), most / len(kinds))


def _wrapped_hits(templates: dict[str, tuple[str, ...]], containment: float) -> Column:
    """(label, score) of the templates that a run of ``words`` contains well enough."""
    scores = [(label, _wrapped_score(text, containment)) for label, texts in templates.items() for text in texts]
    hits = F.array(*(F.struct(F.lit(label).alias("label"), score.alias("score")) for label, score in scores))
    return F.filter(hits, lambda hit: hit["score"].isNotNull())


def _template_sets(templates: dict[str, tuple[str, ...]]) -> list[tuple[str, frozenset[str]]]:
    return [(label, frozenset(re.findall(WORD, text.lower()))) for label, texts in templates.items() for text in texts]


def word_order(docs: DataFrame, vocabulary: list[str]) -> list[str]:
    """``vocabulary`` (all words of the templates) by the number of texts that
    hold each word, rarest first, equal ones by word."""
    held = F.array_intersect(F.array(*map(F.lit, vocabulary)), _words(_lowered()))
    counts = docs.select(F.explode(held).alias("word")).groupBy("word").count().collect()
    found = {row["word"]: row["count"] for row in counts}
    return sorted(vocabulary, key=lambda w: (found.get(w, 0), w))


def _lowered() -> Column:
    return F.translate(F.coalesce(F.col("text"), F.lit("")), _UPPER, _LOWER)


def _phrase_starts(words: Column, phrase: str) -> Column:
    """Places at which the words of ``phrase`` stand in a row."""
    parts = phrase.split()

    def place(word: Column, at: Column) -> Column:
        here = word == parts[0]
        for step, part in enumerate(parts[1:], 1):
            here = here & F.coalesce(F.get(words, at + step) == part, F.lit(False))
        return F.when(here, at)

    return F.filter(F.transform(words, place), lambda at: at.isNotNull())


def _template_scores(block: Column, order: list[str], templates: list, containment: float) -> Column:
    """(label, score) of the templates that ``block``, its template words in
    global order, contains well enough."""
    rank = {word: k for k, word in enumerate(order)}
    found = []
    for label, words in templates:
        listed = sorted(words, key=rank.__getitem__)
        needed = math.ceil(containment * len(listed) - 1e-9)
        prefix = F.array(*map(F.lit, listed[: len(listed) - needed + 1]))
        whole = F.array(*map(F.lit, listed))
        # First shared word: enough others must be able to follow it in the block.
        first = F.array_position(block, F.get(F.array_intersect(prefix, block), F.lit(0)))
        can_follow = F.size(block) - first + 1 >= needed
        candidate = (F.size(block) >= needed) & F.arrays_overlap(block, prefix) & can_follow
        score = F.size(F.array_intersect(whole, block)) / len(listed)
        found.append(F.when(candidate, F.struct(F.lit(label).alias("label"), score.alias("score"))))
    return F.filter(F.array(*found), lambda hit: hit["score"] >= containment - 1e-9)


def scan_licenses(
    docs: DataFrame,
    phrases: dict[str, str] = PHRASES,
    templates: dict[str, tuple[str, ...]] = TEMPLATES,
    containment: float = CONTAINMENT,
) -> DataFrame:
    """Per row of ``docs`` (doc_id, text) the license notices in its text:
    ``n_words``, ``phrase_starts`` (per phrase the word places, from 0),
    ``phrase_labels``, ``templates`` (label and score of each template found in
    a line, and of each found better across lines) and ``score``, 1 for a phrase, else the best template's containment,
    0 for neither.

    A null or empty text has no words and no labels.  Repeated rows are scanned
    each time.
    """
    sets = _template_sets(templates)
    order = word_order(docs, sorted(frozenset().union(*(words for _, words in sets))))
    least = min(math.ceil(containment * len(words) - 1e-9) for _, words in sets)
    listed = F.array(*map(F.lit, order))
    # A text without any word of a prefix has no template; most end here.
    rows = docs.select("doc_id", _lowered().alias("lower")).withColumn("words", _words(F.col("lower")))
    rows = rows.withColumn("n_words", F.size("words").cast("long"))
    rows = rows.withColumn("held", F.array_intersect(listed, F.col("words")))
    blocks = F.transform(F.split("lower", r"\n"), lambda line: F.array_intersect(listed, _words(line)))
    long_enough = F.filter(blocks, lambda block: F.size(block) >= least)
    any_template = F.size(_template_scores(F.col("held"), order, sets, containment)) > 0
    rows = rows.withColumn("blocks", F.when(any_template, long_enough).otherwise(F.array().cast("array<array<string>>")))
    hits = F.flatten(F.transform("blocks", lambda block: _template_scores(block, order, sets, containment)))
    none = F.array().cast("array<struct<label:string,score:double>>")
    wrapped = F.when(any_template & F.contains("lower", F.lit("\n")), _wrapped_hits(templates, containment))
    places = [
        F.when(F.contains("lower", F.lit(phrase.split()[0])), _phrase_starts(F.col("words"), phrase)).alias(label)
        for phrase, label in phrases.items()
    ]
    empty = F.array().cast("array<int>")
    rows = rows.select("doc_id", "n_words", hits.alias("hits"), F.coalesce(wrapped, none).alias("wrapped"), *places)

    def better(hit: Column) -> Column:
        return ~F.exists("hits", lambda line: (line["label"] == hit["label"]) & (line["score"] >= hit["score"]))

    rows = rows.withColumn("templates", F.concat("hits", F.filter("wrapped", better)))
    starts = F.struct(*(F.coalesce(F.col(f"`{label}`"), empty).alias(label) for label in phrases.values()))
    rows = rows.select("doc_id", "n_words", "templates", starts.alias("phrase_starts"))
    labels = F.array(
        *(F.when(F.size(F.col("phrase_starts")[label]) > 0, F.lit(label)) for label in phrases.values())
    )
    best = F.coalesce(F.array_max(F.transform("templates", lambda hit: hit["score"])), F.lit(0.0))
    rows = rows.withColumn("phrase_labels", F.array_compact(labels))
    return rows.withColumn("score", F.when(F.size("phrase_labels") > 0, 1.0).otherwise(best))
