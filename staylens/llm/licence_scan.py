"""Licence notices in text, found by the Dice coefficient of word bigrams.

Texts and notices are reduced to lower-case words, so line breaks, comment signs and
punctuation don't matter. A notice is compared with stretches of its own size. Any
stretch that is enough like it has one of a few of its bigrams, its anchors; so
comparisons are only made where an anchor stands, with the notice laid out around it.
Texts without an anchor are passed over, most of them because they lack a few words.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.llm.expressions import NON_WORD_RUN, ascii_lower, let, totals_before
from staylens.sources.tables import read_table

#: Notices by the name of their licence: short references, file headers and standard paragraphs.
TEMPLATES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    (
        "Apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License. You may obtain a copy of the License at",
    ),
    ("MIT", "Released under the MIT License"),
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files, to deal in the Software without restriction",
    ),
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction, including '
        "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
        "copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the "
        "following conditions:",
    ),
    (
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3"),
    (
        "GPL-3.0",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
        "option) any later version.",
    ),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2"),
    (
        "GPL-2.0",
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation; either version 2 of the License, or (at your "
        "option) any later version.",
    ),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3"),
    (
        "AGPL-3.0",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero "
        "General Public License as published by the Free Software Foundation, either version 3 of the License, or "
        "(at your option) any later version.",
    ),
    ("MPL-2.0", "This work is subject to the terms of the Mozilla Public License, version 2.0"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license"),
    (
        "BSD",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met:",
    ),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("CC0-1.0", "This work has been dedicated to the public domain"),
    ("proprietary", "All rights reserved"),
)
MIN_DICE = 0.8
#: Words by which a stretch may begin earlier or later than its anchor says, as words may be missing or added.
SHIFT = 2

_NOTICES = "array<struct<licence:string,dice:double,start:int,end:int,notice:string>>"


def _words(text: str) -> list[str]:
    return [w for w in re.split(NON_WORD_RUN, text.lower()) if w]


def _may_miss(pairs: set | list, min_dice: float) -> int:
    """How many of a notice's different bigrams a stretch ``min_dice`` like it may lack: all but d / (2 - d) of them."""
    return int(len(pairs) * (1 - min_dice / (2 - min_dice)) + 1e-9)


def required_words(templates, min_dice: float) -> list[str]:
    """A few long words of which any stretch ``min_dice`` like a notice has one.

    They stand in more of each notice's bigrams than may be missing. Each word taken is
    the one that brings the notices furthest, and longer words go first.
    """
    notices = [set(zip(words, words[1:])) for words in (_words(text) for _, text in templates)]
    missing = [_may_miss(pairs, min_dice) + 1 for pairs in notices]
    chosen = []
    while any(need > 0 for need in missing):
        touched = [Counter(word for pair in pairs for word in set(pair)) for pairs in notices]
        gain = lambda word: sum(min(n[word], need) for n, need in zip(touched, missing) if need > 0)
        words = {word for counts, need in zip(touched, missing) if need > 0 for word in counts}
        chosen.append(max(words, key=lambda word: (gain(word) > 0 and min(len(word), 6), gain(word), word)))
        for number, pairs in enumerate(notices):
            left = {pair for pair in pairs if chosen[-1] not in pair}
            missing[number] -= len(pairs) - len(left)
            notices[number] = left
    return chosen


def anchors(templates, min_dice: float) -> list[tuple[str, int, int]]:
    """Bigrams of which any stretch ``min_dice`` like a notice has one: the bigram, the notice's number, its place.

    Of one bigram more than may be missing, a stretch has at least one. The rarest are taken.
    """
    notices = [_words(text) for _, text in templates]
    common = Counter(word for words in notices for word in words)
    found = []
    for number, words in enumerate(notices):
        pairs = list(zip(words, words[1:]))
        different = sorted(dict.fromkeys(pairs), key=lambda pair: (min(common[w] for w in pair), pair))
        wanted = set(different[: _may_miss(different, min_dice) + 1])
        found += [(" ".join(pair), number, place) for place, pair in enumerate(pairs) if pair in wanted]
    return found


def anchor_pattern(bigrams: set[str]) -> str:
    """A pattern for the place in lower-case text where any of the bigrams begins, with a branch for each first word."""
    following = defaultdict(set)
    for first, second in map(str.split, bigrams):
        following[first].add(second)
    branches = [f"{re.escape(a)}{NON_WORD_RUN}(?:{'|'.join(map(re.escape, sorted(b)))})" for a, b in sorted(following.items())]
    inside = NON_WORD_RUN[1:-2]
    return f"(?<![^{inside}])(?=(?:{'|'.join(branches)})(?![^{inside}]))"


def licence_notices(text: Column, templates=TEMPLATES, min_dice: float = MIN_DICE) -> Column:
    """The notices in ``text``: structs of ``licence``, ``dice``, ``start``, ``end`` (in words) and the ``notice``.

    A stretch is compared with notices of its own number of words. Where stretches
    overlap, the one most like its notice counts; of equal ones the longer, then the
    earlier. If more than SHIFT words were added to or taken from a notice in one place, its
    last words may be cut off from the stretch. NULL and empty texts have none. Very
    long texts are searched whole.
    """
    marks = anchors(templates, min_dice)
    pattern = anchor_pattern({bigram for bigram, _, _ in marks})
    notices = [_words(notice) for _, notice in templates]
    names, sizes = F.lit([name for name, _ in templates]), F.lit([len(words) for words in notices])
    bigrams = F.array(*[F.lit(sorted({f"{a} {b}" for a, b in zip(words, words[1:])})) for words in notices])
    placed = F.array(*[F.struct(F.lit(b).alias("bigram"), F.lit(n).alias("number"), F.lit(p).alias("place")) for b, n, p in marks])
    split_words = lambda part: F.array_remove(F.split(part, NON_WORD_RUN), "")

    def found(words: Column, begins: Column) -> Column:
        def around(at: Column) -> Column:
            """Where each notice would begin that has the anchor at this word."""
            here = F.concat_ws(" ", F.get(words, at), F.get(words, at + 1))
            starts = lambda mark: F.transform(
                F.sequence(at - mark.place - SHIFT, at - mark.place + SHIFT),
                lambda start: F.struct(F.greatest(start, F.lit(0)).alias("start"), mark.number.alias("number")),
            )
            return F.flatten(F.transform(F.filter(placed, lambda mark: mark.bigram == here), starts))

        def compared(place: Column) -> Column:
            stretch = F.slice(words, place.start + 1, F.get(sizes, place.number))

            def dice(own: Column) -> Column:
                notice = F.get(bigrams, place.number)
                total = F.size(own) + F.size(notice)
                near = 2 * F.least(F.size(own), F.size(notice)) >= min_dice * total
                return F.when(near, 2 * F.size(F.array_intersect(own, notice)) / total)

            pairs = F.transform(F.sequence(F.lit(1), F.size(stretch) - 1), lambda i: F.concat_ws(" ", F.get(stretch, i - 1), F.get(stretch, i)))
            return F.struct(
                let(F.array_distinct(pairs), dice).alias("dice"),
                F.size(stretch).alias("words"),
                (-place.start).alias("before"),
                place.number.alias("number"),
            )

        places = F.array_distinct(F.flatten(F.transform(begins, around)))
        return F.filter(F.transform(places, compared), lambda c: c.dice >= min_dice)

    def best(words: Column, candidates: Column) -> Column:
        overlap = lambda a, b: (-a.before < b.words - b.before) & (-b.before < a.words - a.before)
        winners = F.filter(candidates, lambda c: ~F.exists(candidates, lambda other: overlap(c, other) & (other > c)))
        notice = lambda c: F.struct(
            F.get(names, c.number).alias("licence"),
            c.dice.alias("dice"),
            (-c.before).alias("start"),
            (c.words - c.before).alias("end"),
            F.array_join(F.slice(words, 1 - c.before, c.words), " ").alias("notice"),
        )
        return F.array_sort(F.transform(winners, notice), lambda a, b: a.start - b.start)

    def search(parts: Column) -> Column:
        # Every part but the first begins with an anchor, so the words before a part tell its place.
        words = F.flatten(parts)
        begins = F.slice(totals_before(F.transform(parts, lambda part: F.size(part))), 2, F.size(parts))
        begins = F.transform(begins, lambda at: at.cast("int"))
        return let(words, lambda w: let(found(w, begins), lambda candidates: best(w, candidates)))

    def with_words(lowered: Column) -> Column:
        # The line break keeps the first part from beginning with an anchor.
        parts = F.transform(F.split(F.concat(F.lit("\n"), lowered), pattern, -1), split_words)
        return F.when(lowered.rlike(pattern), let(parts, search)).otherwise(none)

    none = F.array().cast(_NOTICES)
    has_word = lambda lowered: reduce(or_, [F.contains(lowered, F.lit(word)) for word in required_words(templates, min_dice)])
    return F.when(let(F.lower(text), has_word), let(ascii_lower(text), with_words)).otherwise(none)


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the licences it names and the notices found."""
    docs = read_table(spark, data_dir, "documents")
    found = docs.select("doc_id", licence_notices(F.col("text")).alias("notices"))
    return found.select("doc_id", F.array_sort(F.array_distinct("notices.licence")).alias("licences"), "notices")
