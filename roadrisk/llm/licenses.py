"""Scan documents for license notices using only built-in Spark functions."""

import re
import string
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadrisk.llm.batches import id_column, text_column
from roadrisk.llm.containment import containment_join
from roadrisk.workspace import materialize

# Runs of lower-case ASCII letters, digits and non-ASCII characters.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# License names mapped to their labels. Each name is matched as an exact word sequence.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# Labels and their standard notice text. Fuzzy matching tolerates rewrapping, reordering and minor edits.
TEMPLATES = (
    ("agpl", "GNU Affero General Public License"),
    ("all-rights-reserved", "All rights reserved."),
    ("apache", "Licensed under the Apache License, Version 2.0"),
    (
        "apache",
        "Unless required by applicable law or agreed to in writing, software distributed under the License is "
        'distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.',
    ),
    (
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted "
        "provided that the following conditions are met",
    ),
    ("cc-by", "Creative Commons Attribution License"),
    ("cc-by-nc", "CC BY-NC"),
    ("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    ("cc-by-nd", "Creative Commons Attribution-NoDerivatives"),
    ("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    ("cc0", "CC0 1.0 Universal Public Domain Dedication"),
    (
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
        "General Public License as published by the Free Software Foundation",
    ),
    (
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee "
        "is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    ("lgpl", "GNU Lesser General Public License"),
    ("mit", "Released under the MIT License"),
    (
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction',
    ),
    (
        "mpl",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    (
        "unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
)

_LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def scan_licenses(
    docs: DataFrame,
    phrases: Mapping[str, str] = PHRASES,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    threshold: float = 0.9,
    notice_words: int = 48,
) -> DataFrame:
    """Detect license names and notices in each document's full text, returning one row per input row.

    ``n_base`` counts exact matches of ``phrases``, ``first_word`` and ``last_word`` are the start positions of
    the first and last match (zero-based; null if none), and ``base_labels`` lists the matched labels. Texts are
    also split into overlapping blocks, so that any ``notice_words`` consecutive words fall within one block.
    ``labels`` adds the label of each template whose containment (the fraction of its words found in a block) is
    at least ``threshold``, and ``score`` is the highest such containment, or 0. Labels are deduplicated, sorted
    and comma-separated.

    A null or empty text has no words and no labels. Ids may be null or duplicated, and other columns are ignored.
    """
    template_words = [_split_words(text) for _, text in templates]
    stride = max([notice_words, *map(len, template_words)])
    vocabulary = sorted({word for words in template_words for word in words})

    lowercase_text = F.translate(
        text_column(), string.ascii_uppercase, string.ascii_lowercase
    )
    tokenized_docs = docs.select(
        id_column(),
        F.regexp_extract_all(lowercase_text, F.lit(WORD_PATTERN), 0).alias("words"),
    )
    words = F.col("words")

    def extract_block_tokens(start: Column) -> Column:
        return F.array_distinct(
            F.filter(
                F.slice(words, start, 2 * stride), lambda word: word.isin(vocabulary)
            )
        )

    block_starts = F.sequence(
        F.lit(1), F.greatest(F.size(words) - stride, F.lit(1)), F.lit(stride)
    )
    phrase_positions = F.array(
        *(_phrase_positions(words, _split_words(phrase)) for phrase in phrases)
    ).cast("array<array<long>>")
    summaries = tokenized_docs.select(
        F.monotonically_increasing_id().alias("row"),
        "doc_id",
        F.size(words).cast("long").alias("n_words"),
        phrase_positions.alias("places"),
        F.transform(block_starts, extract_block_tokens).alias("blocks"),
    )
    summaries = materialize(summaries, "license-blocks")

    matches = containment_join(
        summaries.select("row", F.explode("blocks").alias("tokens")),
        template_words,
        threshold,
    )
    template_label = _string_array_literal([label for label, _ in templates])[
        F.col("template")
    ]
    matches_by_row = matches.groupBy("row").agg(
        F.collect_set(template_label).alias("quoted"),
        F.max("containment").alias("score"),
    )
    phrase_labels = F.zip_with(
        "places",
        _string_array_literal(phrases.values()),
        lambda positions, label: F.when(F.size(positions) > 0, label),
    )
    all_positions = F.flatten("places")
    return summaries.join(matches_by_row, "row", "left").select(
        "doc_id",
        "n_words",
        F.size(all_positions).cast("long").alias("n_base"),
        F.array_min(all_positions).alias("first_word"),
        F.array_max(all_positions).alias("last_word"),
        _format_labels(phrase_labels).alias("base_labels"),
        _format_labels(F.concat(phrase_labels, F.coalesce("quoted", F.array()))).alias(
            "labels"
        ),
        F.coalesce("score", F.lit(0.0)).alias("score"),
    )


def _split_words(text: str) -> list[str]:
    return re.findall(WORD_PATTERN, text.translate(_LOWER_CASE))


def _phrase_positions(words: Column, phrase: list[str]) -> Column:
    """Return the zero-based start position of every occurrence of ``phrase`` in ``words``."""

    def match_phrase_at(word: Column, position: Column) -> Column:
        return F.when(
            (word == phrase[0])
            & (F.slice(words, position + 1, len(phrase)) == F.lit(phrase)),
            position,
        )

    positions = F.array_compact(F.transform(words, match_phrase_at))
    return F.when(F.array_contains(words, phrase[0]), positions).otherwise(F.array())


def _string_array_literal(values) -> Column:
    return F.lit(list(values)).cast("array<string>")


def _format_labels(labels: Column) -> Column:
    return F.array_join(F.sort_array(F.array_distinct(labels)), ",")
