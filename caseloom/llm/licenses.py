"""Detect licence notices with an exact set-containment join, using only built-in Spark functions.

Each text is split into overlapping blocks of words. A block matches a notice if it contains enough
of the notice's words, regardless of order or line wrapping. Prefix filtering orders words by
corpus frequency, so a block is only compared with a notice if it contains one of that notice's
rarest words (Chaudhuri, Ganti and Kaushik, "A primitive operator for similarity joins in data
cleaning", ICDE 2006). Length and positional filters prune the candidate pairs before verification.
"""

from __future__ import annotations

import json
import math
import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseloom.functions.binding import let
from caseloom.llm.expressions import (
    index_range,
    lower_ascii,
    text_or_empty,
    extract_words,
)
from caseloom.sources.scratch import materialize

# A word after ASCII lowercasing: a sequence of ASCII letters, digits and non-ASCII characters.
_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Licence names that are matched as exact phrases, mapped to their labels.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# Standard wordings of public licence notices, as (label, text).
NOTICES = (
    ("agpl", "under the terms of the GNU Affero General Public License"),
    ("all-rights-reserved", "All rights reserved"),
    ("apache", "Licensed under the Apache License, Version 2.0"),
    (
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
    ),
    ("cc-by", "licensed under a Creative Commons Attribution License"),
    ("cc-by-nc", "Licensed under CC BY-NC"),
    ("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    ("cc-by-nd", "Creative Commons Attribution-NoDerivatives"),
    ("cc-by-sa", "Licensed under CC BY-SA"),
    ("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    ("cc0", "CC0 Public Domain Dedication"),
    ("gpl", "licensed under the GNU General Public License"),
    (
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms "
        "of the GNU General Public License as published by the Free Software Foundation",
    ),
    (
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted",
    ),
    ("lgpl", "under the terms of the GNU Lesser General Public License"),
    ("mit", "Released under the MIT License"),
    (
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files",
    ),
    ("mpl", "subject to the terms of the Mozilla Public License"),
    (
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
)


def scan_licenses(
    docs: DataFrame,
    notices: Sequence[tuple[str, str]] = NOTICES,
    phrases: Mapping[str, str] = PHRASES,
    threshold: float = 0.9,
    block_stride: int = 32,
) -> DataFrame:
    """Detect licence names and licence notices in each document.

    A block starts every `block_stride` words and is twice that long. It matches a notice (label,
    text) if it contains at least a `threshold` fraction of the notice's distinct words. A notice
    too long to always fit in one block uses the smallest sufficient multiple of the stride, while
    shorter notices keep their narrower blocks. Returns for each row:

    - `doc_id` and `n_words`;
    - `n_base`, the number of `phrases` matches, with `first_word` and `last_word` (their minimum
      and maximum 0-based start position, or null) and `base_labels`;
    - `labels`: the phrase and notice labels, sorted and comma-separated like `base_labels`;
    - `score`: 1 if a phrase matches, else the highest containment of a matching notice, else 0;
    - `notices`: every match's `block_start` in words, `label` and `containment`.

    Null and empty texts have no words and empty labels. Rows with a duplicate or null `doc_id`
    are each scored on their own text.
    """
    if not 0 < threshold <= 1 or block_stride < 1:
        raise ValueError(
            "The threshold must be above 0 and at most 1, and the stride positive"
        )
    notice_words = [(label, set(_tokenize(text))) for label, text in notices]
    phrase_words = [(label, _tokenize(text)) for text, label in phrases.items()]
    if not all(words for _, words in [*notice_words, *phrase_words]):
        raise ValueError("Every notice and phrase needs a word")
    vocabulary = sorted(
        {word for _, words in [*notice_words, *phrase_words] for word in words}
    )
    tokenized_docs = materialize(
        _filter_to_vocabulary(docs, vocabulary), "licence-words"
    )

    strides = [_stride_for(text, block_stride) for _, text in notices]
    match = F.struct("block_start", "label", "containment")
    notice_matches = _find_matching_blocks(
        tokenized_docs, notice_words, threshold, strides
    ).groupBy("key")
    notice_matches = notice_matches.agg(
        F.sort_array(F.collect_set(match)).alias("notices")
    )
    phrase_matches = tokenized_docs.select(
        "key", "doc_id", "n_words", _find_phrase_positions(phrase_words).alias("named")
    )
    doc_matches = phrase_matches.join(notice_matches, "key", "left").withColumn(
        "notices", F.coalesce("notices", F.array())
    )

    def format_labels(labels: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(labels)), ",")

    has_phrase = (F.size("named") > 0).cast("double")
    return doc_matches.select(
        "doc_id",
        "n_words",
        F.size("named").cast("long").alias("n_base"),
        F.array_min("named.start").alias("first_word"),
        F.array_max("named.start").alias("last_word"),
        format_labels(F.col("named.label")).alias("base_labels"),
        format_labels(F.concat("named.label", "notices.label")).alias("labels"),
        F.greatest(has_phrase, F.array_max("notices.containment")).alias("score"),
        "notices",
    )


def _tokenize(text: str) -> list[str]:
    return re.findall(_WORD, text.encode().lower().decode())


def _stride_for(notice: str, base_stride: int) -> int:
    """Return the smallest multiple of `base_stride` at which `notice` always fits in one block.

    A sequence of at most stride + 1 words fits in one block wherever it starts.
    """
    return base_stride * max(1, math.ceil((len(_tokenize(notice)) - 1) / base_stride))


def _filter_to_vocabulary(docs: DataFrame, vocabulary: list[str]) -> DataFrame:
    """Keep each text's `words` in `vocabulary` and their positions (`places`); no others match."""

    def filter_words(words: Column) -> Column:
        return let(
            F.filter(index_range(F.size(words)), lambda i: words[i].isin(vocabulary)),
            lambda positions: F.struct(
                F.size(words).cast("long").alias("n_words"),
                positions.alias("places"),
                F.transform(positions, lambda i: words[i]).alias("words"),
            ),
        )

    join_key = F.concat_ws(":", "doc_id", F.xxhash64("text")).alias("key")
    filtered_words = let(
        extract_words(lower_ascii(text_or_empty()), _WORD), filter_words
    )
    return docs.select(join_key, "doc_id", filtered_words.alias("known")).select(
        "key", "doc_id", "known.*"
    )


def _find_phrase_positions(phrases: list[tuple[str, list[str]]]) -> Column:
    """Return an array with the `start` and `label` of every exact phrase match."""
    words, positions = F.col("words"), F.col("places")

    def find_occurrences(label: str, phrase: list[str]) -> Column:
        def matches_at(i: Column) -> Column:
            is_contiguous = (
                positions[i + len(phrase) - 1] - positions[i] == len(phrase) - 1
            )
            return is_contiguous & (F.slice(words, i + 1, len(phrase)) == F.lit(phrase))

        n_candidates = F.when(
            F.array_contains(words, phrase[0]), F.size(words) - len(phrase) + 1
        )
        return F.transform(
            F.filter(index_range(n_candidates), matches_at),
            lambda i: F.struct(
                positions[i].cast("long").alias("start"), F.lit(label).alias("label")
            ),
        )

    empty_matches = F.array().cast("array<struct<start: long, label: string>>")
    return F.concat(
        empty_matches, *[find_occurrences(label, phrase) for label, phrase in phrases]
    )


def _find_matching_blocks(
    tokenized_docs: DataFrame,
    notices: list[tuple[str, set[str]]],
    threshold: float,
    strides: list[int],
) -> DataFrame:
    """Return `key`, `block_start`, `label` and `containment` for matching block-notice pairs."""
    word_counts = dict(
        tokenized_docs.select(F.explode("words").alias("word"))
        .groupBy("word")
        .count()
        .collect()
    )
    words_by_frequency = sorted(
        {w for _, ws in notices for w in ws}, key=lambda w: (word_counts.get(w, 0), w)
    )
    ranks = {word: rank for rank, word in enumerate(words_by_frequency)}

    prefixes, word_strides = [], set()
    for (label, words), stride in zip(notices, strides):
        word_strides |= {(word, stride) for word in words}
        notice_tokens, min_overlap = sorted(map(ranks.get, words)), math.ceil(
            threshold * len(words) - 1e-9
        )
        notice = {
            "stride": stride,
            "label": label,
            "wanted": notice_tokens,
            "needed": min_overlap,
        }
        prefixes += [
            {"token": token, **notice}
            for token in notice_tokens[: len(notice_tokens) - min_overlap + 1]
        ]
    prefix_words = [
        words_by_frequency[token]
        for token in sorted({prefix["token"] for prefix in prefixes})
    ]

    def build_broadcast_table(rows: list[dict], schema: str) -> DataFrame:
        parsed = F.from_json(F.lit(json.dumps(rows)), f"array<struct<{schema}>>")
        return F.broadcast(
            tokenized_docs.sparkSession.range(1, numPartitions=1).select(
                F.inline(parsed)
            )
        )

    token_rows = [
        {"word": w, "token": ranks[w], "stride": stride}
        for w, stride in sorted(word_strides)
    ]
    token_lookup = build_broadcast_table(
        token_rows, "word string, token int, stride int"
    )
    prefix_index = build_broadcast_table(
        prefixes, "token int, stride int, label string, wanted array<int>, needed int"
    )
    last_block = F.floor(F.col("place") / F.col("stride"))
    blocks = (
        tokenized_docs.filter(F.exists("words", lambda word: word.isin(prefix_words)))
        .select("key", F.inline(F.arrays_zip("places", "words")).alias("place", "word"))
        .join(token_lookup, "word")
        .withColumn(
            "block",
            F.explode(F.sequence(F.greatest(last_block - 1, F.lit(0)), last_block)),
        )
        .groupBy("key", "stride", "block")
        .agg(F.sort_array(F.collect_set("token")).alias("tokens"))
    )
    length_filter = F.size("tokens") >= F.col("needed")
    positional_filter = F.size("tokens") - F.col("position") >= F.col("needed")
    overlap = F.size(F.array_intersect("tokens", "wanted"))
    return (
        blocks.select("*", F.posexplode("tokens").alias("position", "token"))
        .join(prefix_index, ["token", "stride"])
        .filter(length_filter & positional_filter & (overlap >= F.col("needed")))
        .withColumn("block_start", F.col("block") * F.col("stride"))
        .select(
            "key",
            "block_start",
            "label",
            (overlap / F.size("wanted")).alias("containment"),
        )
    )
