"""Search for licence notices in documents.

Overlapping windows of a document are sketched with MinHash, and each value of the
sketch is a band of its own: a window that shares 40% of its shingles with a
template meets it in at least one of ``BANDS`` bands with a probability of
1 - 0.6 ** BANDS, over 0.99999.  Templates retrieved that way are then verified by
the exact share of their shingles that the document holds.  Notices of related
licences differ in a few words, so of those that fit the same place the best counts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickmart.llm.common import small_batches
from clickmart.sources.tables import read_table

#: Licence notices in common use, by SPDX identifier.
TEMPLATES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files (the \"Software\"), to deal in the Software without restriction"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "you may not use this file except in compliance with the License. You may obtain a copy of the License at"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
                "Public License as published by the Free Software Foundation, either version 3 of the License"),
    ("BSD-2-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted "
                     "provided that the following conditions are met"),
    ("BSD-3-Clause", "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or "
                     "promote products derived from this software without specific prior written permission"),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-2.0", "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General "
                "Public License as published by the Free Software Foundation; either version 2 of the License"),
    ("GPL-2.0", "it under the terms of the GNU General Public License version 2 as published by the Free Software Foundation"),
    ("LGPL-2.1", "modify it under the terms of the GNU Lesser General Public License as published by the Free Software "
                 "Foundation; either version 2.1 of the License"),
    ("LGPL-3.0", "modify it under the terms of the GNU Lesser General Public License as published by the Free Software "
                 "Foundation, either version 3 of the License"),
    ("AGPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero "
                 "General Public License as published by the Free Software Foundation, either version 3 of the License"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
            "granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
]
#: A licence whose notice begins with the whole notice of another one.
CONTAINS = {"BSD-3-Clause": "BSD-2-Clause"}
WIDTH, BANDS = 5, 24
#: Words of text that are sketched together.
PART = 1 << 16


def _word_hashes(text: bytes) -> np.ndarray:
    """Hash of each word, without case and without signs at either end."""
    digest = xxhash.xxh64_intdigest
    return np.array([digest(w.strip(b".,;:!?\"'()[]{}<>*#")) for w in text.lower().split()], np.uint64)


def shingles(text: bytes) -> np.ndarray:
    """Hash of every run of ``WIDTH`` words."""
    words = _word_hashes(text)
    count = len(words) - WIDTH + 1
    found = np.zeros(max(0, count), np.uint64)
    for k in range(WIDTH if count > 0 else 0):
        found = (found ^ words[k:k + count]) * np.uint64(0x9E3779B97F4A7C15)
        found ^= found >> np.uint64(31)
    return found


def sketches(found: np.ndarray, sizes: list[int]) -> Iterator[tuple[int, int, np.ndarray]]:
    """Size, band, and the least hash in every window of so many shingles; ``sizes`` are powers of two."""
    short = (found >> np.uint64(32)).astype(np.uint32)
    for band in range(BANDS):
        least, width = short * np.uint32(2654435761 + 2 * 40503 * band & 0xFFFFFFFF), 1
        while True:
            if width in sizes:
                yield width, band, least
            if 2 * width > min(max(sizes), len(found)):
                break
            least, width = np.minimum(least[:-width], least[width:]), 2 * width


class Templates:
    """The templates' shingles, and their band values by window size."""

    def __init__(self, templates: list[tuple[str, str]]):
        self.names = [name for name, _ in templates]
        self.shingles = [np.unique(shingles(text.encode())) for _, text in templates]
        self.sizes: dict[int, list[int]] = {}
        for i, own in enumerate(self.shingles):
            if len(own):
                self.sizes.setdefault(1 << (len(own) - 1).bit_length(), []).append(i)
        self.values = {}
        for size, members in self.sizes.items():
            least = np.array([[band.min() for _, _, band in sketches(self.shingles[i], [1])] for i in members], np.uint32)
            quick = np.zeros((BANDS, 1 << 16), bool)
            quick[np.arange(BANDS), least & np.uint32(0xFFFF)] = True
            self.values[size] = (np.array(members), least, quick)

    def retrieve(self, found: np.ndarray) -> set[tuple[int, int]]:
        """Template and window start wherever the two share a band."""
        hits: set[tuple[int, int]] = set()
        # The padding lets windows begin near the end of the text.
        padded = np.append(found, np.full(max(self.sizes, default=1), 2**64 - 1, np.uint64))
        for size, band, values in sketches(padded, list(self.sizes)):
            members, least, quick = self.values[size]
            maybe = np.flatnonzero(quick[band][values & np.uint32(0xFFFF)])
            for place in maybe[np.isin(values[maybe], least[:, band])].tolist():
                hits.update((int(i), place) for i in members[least[:, band] == values[place]])
        return hits


def verify(own: np.ndarray, found: np.ndarray) -> tuple[float, int]:
    """Largest share of a template's shingles in one stretch of a text, and where this stretch begins."""
    at = np.flatnonzero(np.isin(found, own))
    # A stretch has the template's length and room for a few inserted words.
    ends = np.searchsorted(at, at + len(own) + WIDTH)
    share, start = max(((len(np.unique(found[at[a:b]])) / len(own), -int(at[a])) for a, b in enumerate(ends)), default=(0, 0))
    return share, -start


def best_matches(matches: list[tuple[str, int, int, int, float]]) -> list[tuple[str, int, int, float]]:
    """The matches in one text, without those that another licence fits better at the same place or that a longer notice contains.

    A match is a licence, template, first word, length in words and containment; the length is left out of the result.
    """
    contained = {CONTAINS.get(name) for name, *_ in matches}
    return [(name, template, start, share) for name, template, start, length, share in matches if name not in contained
            and not any(other != name and better > share and begin < start + length and start < begin + size
                        for other, _, begin, size, better in matches)]


def find_templates(known: Templates, texts: list[bytes], containment: float) -> list[tuple[int, str, int, int, float]]:
    """Number of the text, licence, template, first word and containment of each template found."""
    found = [shingles(text) for text in texts]
    ends = np.cumsum([len(x) for x in found])
    joined = np.concatenate([*found, np.empty(0, np.uint64)])
    overlap, near = 2 * max(known.sizes, default=1), set()
    for i in range(0, len(joined), PART):
        for template, place in known.retrieve(joined[i:i + PART + overlap]):
            # The window may begin in one text and meet the template in the next.
            first, last = np.searchsorted(ends, [i + place, min(i + place + overlap // 2, len(joined) - 1)], "right")
            near.update((row, template) for row in range(first, min(last, len(texts) - 1) + 1))
    result: dict[int, list] = {}
    for row, template in sorted(near):
        share, start = verify(known.shingles[template], found[row])
        if share >= containment:
            length = len(known.shingles[template]) + WIDTH - 1
            result.setdefault(row, []).append((known.names[template], template, start, length, share))
    return [(row, *match) for row, matches in result.items() for match in best_matches(matches)]


def scan_licenses(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                  templates: list[tuple[str, str]] = TEMPLATES, containment: float = 0.8) -> DataFrame:
    """One row per document and licence template found in it.

    Columns: ``doc_id``, ``license``, ``template`` (its number in the list), ``first_word`` (where the best match
    begins) and ``containment`` (share of the template's shingles, at least ``containment``).  A null text and
    one of under ``WIDTH`` words match nothing.  Where licences fit the same words, the one that fits best counts.  Repeated rows give repeated matches.
    """
    small_batches(docs.sparkSession, "2m")
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("binary").alias("text"))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = Templates(templates)
        for batch in batches:
            hits = find_templates(known, [t.as_py() or b"" for t in batch["text"]], containment)
            row, name, number, word, share = zip(*hits) if hits else ((),) * 5
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].take(pa.array(row, pa.int64())), pa.array(name, pa.string()), pa.array(number, pa.int32()),
                 pa.array(word, pa.int64()), pa.array(share, pa.float64())],
                ["doc_id", "license", "template", "first_word", "containment"])

    kind = dict(rows.dtypes)["doc_id"]
    return rows.mapInArrow(scan, f"doc_id {kind}, license string, template int, first_word long, containment double")


def licenses_from_tables(spark: SparkSession, root: str) -> DataFrame:
    """Licence notices in the stored documents."""
    return scan_licenses(read_table(spark, root, "documents"))
