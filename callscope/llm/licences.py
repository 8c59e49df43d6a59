"""Find licence notices in texts, also slightly changed ones.

Texts are read in overlapping windows a little longer than a notice, so that every notice
lies whole in one of them.  MinHash bands of a window retrieve the notices it may hold; there
are so many bands that a notice at the least containment is missed with a chance of MISSED
at most.  The share of the notice's shingles that the window really holds then decides, if
its version is there too.  Of several notices at one place only the best counts.
"""

from __future__ import annotations

import math
from collections import defaultdict
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, StringType, StructField, StructType

from callscope.llm.words import mix, split_words, text_slices, window_hashes

SHINGLE_WORDS = 5
LEAST_CONTAINMENT = 0.8
MISSED = 1e-6

GNU_LICENCES = [("GPL", "", "2.0", "2"), ("GPL", "", "3.0", "3"), ("LGPL", "Lesser ", "2.1", "2.1"),
                ("LGPL", "Lesser ", "3.0", "3"), ("AGPL", "Affero ", "3.0", "3")]
#: Common licence notices by SPDX identifier.
NOTICES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files (the \"Software\"), to deal in the Software without restriction"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    *((f"{short}-{version}", f"licensed under the GNU {name}General Public License, version {number}")
      for short, name, version, number in GNU_LICENCES),
    *((f"{short}-{version}-or-later", f"under the terms of the GNU {name}General Public License as published by the Free "
                                      f"Software Foundation, either version {number} of the License, or (at your option) any later version")
      for short, name, version, number in GNU_LICENCES),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
            "granted, provided that the above copyright notice and this permission notice appear in all copies"),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
            "the following conditions are met"),
    *((f"CC-{terms}-{version}", f"Licensed under CC {terms} {version}")
      for terms in ("BY", "BY-SA", "BY-NC", "BY-ND", "BY-NC-SA", "BY-NC-ND") for version in ("3.0", "4.0")),
]

FOUND = ArrayType(StructType([StructField("licence", StringType()), StructField("word", IntegerType()),
                              StructField("containment", DoubleType())]))


def bands_needed(similarity: float, missed: float = MISSED) -> int:
    """Bands of one minimum each with which a pair of this similarity shares one, but for ``missed``."""
    return math.ceil(math.log(missed) / math.log(1 - similarity)) if similarity < 1 else 1


@dataclass
class Notices:
    """Notices of the same length in shingles, and the windows that find them."""

    names: list[str]
    shingles: list[np.ndarray]
    versions: list[np.ndarray]  # hashes of each number with the word before it

    def __post_init__(self):
        length = max(map(len, self.shingles))
        self.step = max(1, length // 4)
        self.window = length + self.step - 1
        held = math.ceil(LEAST_CONTAINMENT * length)
        self.bands = bands_needed(held / (self.window + length - held))


def prepare(notices: list[tuple[str, str]]) -> list[Notices]:
    groups = defaultdict(list)
    for name, text in notices:
        words = split_words(pa.array([text]), bare=True)
        own = np.unique(window_hashes(words.hashes(), words.first, SHINGLE_WORDS)[0])
        if not len(own):
            raise ValueError(f"a notice needs {SHINGLE_WORDS} words: {text!r}")
        pairs, at = window_hashes(words.hashes(), words.first, 2)
        number = [chr(words.data[words.starts[i + 1]]).isdigit() for i in at]
        groups[len(own)].append((name, own, pairs[np.array(number, bool)]))
    return [Notices(*map(list, zip(*own))) for own in groups.values()]


def best_by_place(hits: list[tuple[float, int, int, int, str]]) -> list[tuple[str, int, float]]:
    """(licence, word, containment) by licence, from (-containment, word, first and last match, licence).

    A hit that shares most of its place with a better one of another licence doesn't count.
    """
    taken, found = [], {}
    for less, word, first, last, name in sorted(hits):
        if not any(other != name and 2 * (min(last, end) - max(first, begin) + 1) > min(last - first, end - begin) + 1
                   for begin, end, other in taken):
            taken.append((first, last, name))
            found.setdefault(name, (word, -less))
    return sorted((name, *place) for name, place in found.items())


def find_notices(texts: pa.Array, groups: list[Notices]) -> list[list[tuple[str, int, float]]]:
    """(licence, first word of the window, containment) of each text, by licence, best first."""
    words = split_words(texts, bare=True)
    hashes, at = window_hashes(words.hashes(), words.first, SHINGLE_WORDS)
    ends = np.searchsorted(at, words.first[1:])  # shingles up to each text's end
    owner = np.searchsorted(words.first, at, "right") - 1
    begins = np.concatenate([[0], ends[:-1]])
    hits_of: list[list[tuple[float, int, int, int, str]]] = [[] for _ in range(len(texts))]
    if not len(at):
        return [[] for _ in hits_of]
    pairs, pair_at = window_hashes(words.hashes(), words.first, 2)
    starts = [np.flatnonzero((np.arange(len(at)) - begins[owner]) % group.step == 0) for group in groups]
    maybe = [np.zeros((len(own), len(group.names)), bool) for own, group in zip(starts, groups)]
    for band in range(max(group.bands for group in groups)):
        salt = np.uint64(0x9E3779B97F4A7C15 * (band + 1) % 2**64)
        ranks = np.append(mix(hashes ^ salt), np.uint64(2**64 - 1))
        for own, group, hits in zip(starts, groups, maybe):
            if band < group.bands:
                stops = np.minimum(own + group.window, ends[owner[own]])
                lowest = np.minimum.reduceat(ranks, np.column_stack([own, stops]).ravel())[::2]
                for k, notice in enumerate(group.shingles):
                    hits[:, k] |= lowest == mix(notice ^ salt).min()
    for own, group, hits in zip(starts, groups, maybe):
        for window, k in np.argwhere(hits):
            start = own[window]
            doc = owner[start]
            own_hashes = hashes[start:min(start + group.window, ends[doc])]
            inside = np.isin(group.shingles[k], own_hashes).mean()
            if inside >= LEAST_CONTAINMENT:
                first, last = at[start + np.flatnonzero(np.isin(own_hashes, group.shingles[k]))[[0, -1]]]
                near = slice(*np.searchsorted(pair_at, [max(first - SHINGLE_WORDS, words.first[doc]),
                                                        min(last + SHINGLE_WORDS, words.first[doc + 1])]))
                if np.isin(group.versions[k], pairs[near]).all():
                    hits_of[doc].append((-inside, int(at[start] - words.first[doc]), int(first), int(last), group.names[k]))
    return [best_by_place(hits) for hits in hits_of]


def licences(text: Column, notices: list[tuple[str, str]] | None = None) -> Column:
    """Licences whose notices a text holds: name, word near which the best one begins, containment.

    Case and punctuation don't count.  Null and empty texts hold none.
    """
    groups = prepare(notices or NOTICES)

    @F.arrow_udf(FOUND)
    def find(texts: pa.Array) -> pa.Array:
        kind = pa.list_(pa.struct([("licence", pa.string()), ("word", pa.int32()), ("containment", pa.float64())]))
        parts = text_slices(pa.RecordBatch.from_arrays([texts], ["text"]), "text")
        return pa.array([[dict(zip(("licence", "word", "containment"), x)) for x in own]
                         for part in parts for own in find_notices(part.column("text"), groups)], kind)

    return find(F.coalesce(text.cast("string"), F.lit("")))


def document_licences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Licences found in every document."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return docs.select("doc_id", licences(F.col("text")).alias("licences"))
