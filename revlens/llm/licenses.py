"""License notices in documents, with how much of a notice matches and where.

Winnowed fingerprints of long templates and the telling words of short ones form an
inverted index, which says where in a text to look for which template. Each place is
settled by an alignment of words within a narrow band, so changed, missing and
added words do not hide a notice. Only the words that tell licenses and their
versions apart have to be there, and no others of their kind in between.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.llm.words import sequence_hashes, text_bytes, word_hashes, word_starts

#: Words by which an alignment may drift from its start.
BAND = 8
COVERAGE = 0.8

#: Words that tell licenses apart, the most telling first.
DECIDING = (
    "apache mozilla mpl eclipse epl isc mit bsd 0bsd zlib boost unlicense cc0 wtfpl cddl eupl artistic ofl gfdl bsl affero lesser "
    "agpl lgpl gpl agplv3 lgplv3 gplv3 gplv2 documentation attribution general cc "
    "noncommercial noderivatives sharealike nc nd sa by clause v2 v3 0 1 2 3 4 5 6 7 8 9"
).split()
#: Those of them that name another license when added to a notice.
QUALIFYING = "affero lesser noncommercial noderivatives sharealike nc nd sa v2 v3 0 1 2 3 4 5 6 7 8 9".split()

#: Templates of so many words are found by fingerprints: of sequences of ``GRAM`` words, one in any ``WINNOW``.
LONG = 21
GRAM = 3
WINNOW = 2

LEADS = (
    "Licensed under",
    "Released under",
    "Distributed under",
    "Available under",
    "This work is licensed under",
    "Under the terms of",
)

#: How notices name licenses. A name without a version serves notices that give none or an unknown one.
NAMES = {
    "MIT": ["the MIT License"],
    "ISC": ["the ISC License"],
    "Apache": ["the Apache License"],
    "Apache-1.1": ["the Apache License, Version 1.1"],
    "Apache-2.0": ["the Apache License, Version 2.0", "Apache 2.0"],
    "BSD": ["the BSD License"],
    "BSD-2-Clause": ["the BSD 2-Clause License"],
    "BSD-3-Clause": ["the BSD 3-Clause License"],
    "0BSD": ["the 0BSD License"],
    "MPL": ["the Mozilla Public License"],
    "MPL-1.1": ["the Mozilla Public License, version 1.1", "the MPL 1.1"],
    "MPL-2.0": ["the Mozilla Public License, version 2.0", "the MPL 2.0"],
    "EPL": ["the Eclipse Public License"],
    "EPL-1.0": ["the Eclipse Public License, version 1.0", "the EPL 1.0"],
    "EPL-2.0": ["the Eclipse Public License, version 2.0", "the EPL 2.0"],
    "GPL": ["the GNU General Public License", "the GNU GPL"],
    "GPL-1.0": ["the GNU General Public License, version 1"],
    "GPL-2.0": ["the GNU General Public License, version 2", "the GNU GPL version 2", "the GPLv2"],
    "GPL-3.0": ["the GNU General Public License, version 3", "the GNU GPL version 3", "the GPLv3"],
    "LGPL": ["the GNU Lesser General Public License", "the GNU LGPL"],
    "LGPL-2.1": ["the GNU Lesser General Public License, version 2.1", "the GNU LGPL version 2.1"],
    "LGPL-3.0": ["the GNU Lesser General Public License, version 3", "the GNU LGPL version 3", "the LGPLv3"],
    "AGPL": ["the GNU Affero General Public License", "the GNU AGPL"],
    "AGPL-3.0": ["the GNU Affero General Public License, version 3", "the GNU AGPL version 3", "the AGPLv3"],
    "GFDL": ["the GNU Free Documentation License"],
    "GFDL-1.2": ["the GNU Free Documentation License, version 1.2"],
    "GFDL-1.3": ["the GNU Free Documentation License, version 1.3"],
    "Unlicense": ["the Unlicense"],
    "CC0-1.0": ["CC0 1.0", "the CC0 license"],
    "Zlib": ["the zlib License"],
    "BSL-1.0": ["the Boost Software License, Version 1.0"],
    "CDDL-1.0": ["the CDDL 1.0"],
    "EUPL-1.2": ["the EUPL 1.2"],
    "Artistic-2.0": ["the Artistic License 2.0"],
    "OFL-1.1": ["the SIL OFL 1.1"],
    "WTFPL": ["the WTFPL license"],
}
for _parts, _full in {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}.items():
    NAMES[f"CC-{_parts}"] = [f"CC {_parts}", f"a Creative Commons {_full} License"]
    for _version in ("1.0", "2.0", "2.5", "3.0", "4.0"):
        _kind = "International" if _version == "4.0" else "Unported" if _version == "3.0" else "Generic"
        NAMES[f"CC-{_parts}-{_version}"] = [
            f"CC {_parts} {_version}",
            f"a Creative Commons {_full} {_version} {_kind} License",
        ]

_FREE = "This program is free software: you can redistribute it and/or modify it under the terms of the GNU"
_BY_FSF = "General Public License as published by the Free Software Foundation"

#: Headings of license texts, and names that stand without an article.
TITLES = {
    "MIT": ["The MIT License (MIT)"],
    "Apache-2.0": ["Apache License Version 2.0, January 2004"],
    "GPL-2.0": ["GNU General Public License Version 2, June 1991"],
    "GPL-3.0": ["GNU General Public License Version 3, 29 June 2007"],
    "LGPL-2.1": ["GNU Lesser General Public License Version 2.1, February 1999"],
    "LGPL-3.0": ["GNU Lesser General Public License Version 3, 29 June 2007"],
    "AGPL-3.0": ["GNU Affero General Public License Version 3, 19 November 2007"],
}
for _license in ("GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "AGPL-3.0"):
    _name, _version = _license.split("-")
    _short = _version.removesuffix(".0")
    TITLES[_license] += [f"{lead} {_name} v{v}" for lead in LEADS[:3] for v in {_short, _version}]

#: Notices and permission texts of common licenses; a license may have several.
TEMPLATES: dict[str, str | list[str]] = {
    license: [f"{lead} {name}" for name in names for lead in LEADS]
    + [f"SPDX-License-Identifier: {license}", f"License: {license}", f"Licensed under {license}", *TITLES.get(license, [])]
    for license, names in NAMES.items()
} | {
    "MIT text": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software "
        "and associated documentation files, to deal in the Software without restriction, including "
        "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, "
        "and/or sell copies of the Software"
    ),
    "BSD text": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted "
        "provided that the following conditions are met"
    ),
    "BSD-3-Clause text": (
        "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or "
        "promote products derived from this software without specific prior written permission"
    ),
    "GPL text": f"{_FREE} {_BY_FSF}",
    "GPL-2.0 text": f"{_FREE} {_BY_FSF}; either version 2 of the License",
    "GPL-3.0 text": f"{_FREE} {_BY_FSF}, either version 3 of the License",
    "LGPL text": f"{_FREE} Lesser {_BY_FSF}",
    "LGPL-2.1 text": f"{_FREE} Lesser {_BY_FSF}; either version 2.1 of the License",
    "LGPL-3.0 text": f"{_FREE} Lesser {_BY_FSF}, either version 3 of the License",
    "AGPL text": f"{_FREE} Affero {_BY_FSF}",
    "AGPL-3.0 text": f"{_FREE} Affero {_BY_FSF}, either version 3 of the License",
    "MPL-2.0 text": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    "0BSD text": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee "
        "is hereby granted"
    ),
    "ISC text": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee "
        "is hereby granted, provided that the above copyright notice and this permission notice appear in all copies"
    ),
    "Unlicense text": "This is free and unencumbered software released into the public domain",
    "CC0 text": (
        "To the extent possible under law, the author has waived all copyright and related or neighboring rights "
        "to this work"
    ),
    "Zlib text": (
        "Permission is granted to anyone to use this software for any purpose, including commercial applications, "
        "and to alter it and redistribute it freely, subject to the following restrictions"
    ),
    "BSL text": (
        "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the "
        "software and accompanying documentation covered by this license to use, reproduce, display, distribute, "
        "execute, and transmit the Software"
    ),
}

#: Letters in small case; all other ASCII characters but digits part words.
_PLAIN = bytes(
    ord(chr(code).lower()) if code < 128 and chr(code).isalnum() else code if code > 127 else 32 for code in range(256)
)


class Match(NamedTuple):
    """A template in a text: share of its words found, and the bytes they span."""

    license: str
    coverage: float
    start: int
    end: int


class Template(NamedTuple):
    """The words of a template, and those that have to be in a match."""

    license: str
    words: np.ndarray
    values: list[int]
    deciding: frozenset[int]


def _hashes(text: str) -> np.ndarray:
    return word_hashes(text.encode().translate(_PLAIN))


def winnowed(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of a text and their places: of any ``WINNOW`` neighbouring sequences of words, the smallest hash.

    Two texts that share ``GRAM + WINNOW - 1`` words in a row share a fingerprint.
    """
    hashes = sequence_hashes(words, GRAM)
    count = len(hashes) - WINNOW + 1
    if count < 1:
        return hashes, np.arange(len(hashes))
    choices = np.stack([hashes[i : i + count] for i in range(WINNOW)])
    places = np.unique(np.arange(count) + choices.argmin(axis=0))
    return hashes[places], places


class TemplateIndex:
    """An inverted index of templates, in which every sufficient match has an entry.

    Long templates are indexed by winnowed fingerprints. Their matches miss no more than one word
    in five, so some run of four words is whole. Short ones, in which a single
    change may touch every sequence, are indexed by their telling words.
    """

    def __init__(self, templates: dict[str, str | list[str]]):
        ranks = {word: rank for rank, word in enumerate(_hashes(" ".join(DECIDING)).tolist())}
        self.qualifying = frozenset(_hashes(" ".join(QUALIFYING)).tolist())
        self.places: dict[int, list[tuple[Template, int]]] = {}
        for name, texts in templates.items():
            for text in [texts] if isinstance(texts, str) else texts:
                words = _hashes(text)
                values = words.tolist()
                # In a long text, such words are as dispensable as others unless they name a version.
                deciding = frozenset(ranks.keys() & values)
                if len(values) >= LONG:
                    deciding &= self.qualifying
                template = Template(name, words, values, deciding)
                if len(values) >= LONG:
                    for key, place in zip(*(part.tolist() for part in winnowed(words))):
                        self.places.setdefault(key, []).append((template, place))
                    continue
                if deciding:
                    places = [values.index(min(deciding, key=ranks.get))]
                else:
                    lengths = [len(word) for word in text.encode().translate(_PLAIN).split()]
                    missing = len(values) - math.ceil(COVERAGE * len(values))
                    places = sorted(range(len(values)), key=lambda i: -lengths[i])[: missing + 1]
                for place in places:
                    self.places.setdefault(values[place], []).append((template, place))
        self.hashes = np.sort(np.array(list(self.places), np.uint64))

    def find(self, text: bytes) -> list[Match]:
        """The templates of which ``text`` holds ``COVERAGE`` or more, without overlaps."""
        plain = text.translate(_PLAIN)
        words = word_hashes(plain)
        if not len(words) or not len(self.hashes):
            return []
        found = set()
        for keys, places in ((words, None), winnowed(words)):
            near = np.minimum(np.searchsorted(self.hashes, keys), len(self.hashes) - 1)
            for hit in np.flatnonzero(self.hashes[near] == keys).tolist():
                found.update(self._matches_at(words, hit if places is None else int(places[hit]), int(keys[hit])))
        if not found:
            return []
        starts = word_starts(plain)
        best: list[Match] = []
        taken: list[tuple[int, int]] = []
        for matched, share, left, right, name, own in sorted(found, key=lambda m: (-m[0], -m[1], *m[2:])):
            # Licenses named in one sentence share its beginning, but not their names.
            if all(right < first or own > last for first, last in taken):
                taken.append((own, right))
                last = int(starts[right])
                best.append(Match(name, share, int(starts[left]), last + len(plain[last:].split(None, 1)[0])))
        return sorted(best, key=lambda match: (match.start, match.end))

    def _matches_at(self, words: np.ndarray, hit: int, key: int) -> list[tuple[int, float, int, int, str, int]]:
        """Matches around a word that the index has under ``key``.

        Each has the number of words matched, their share, the first and last of them, the license and
        where its name starts.
        """
        around: dict[tuple[int, int], frozenset[int]] = {}
        candidates = []
        for template, place in self.places[key]:
            first = max(0, hit - place - BAND)
            end = hit - place + len(template.values) + 2 * BAND
            if (first, end) not in around:
                around[first, end] = frozenset(words[first:end].tolist())
            there = around[first, end]
            if template.deciding <= there:
                most = sum(word in there for word in template.values)
                if most >= COVERAGE * len(template.values):
                    candidates.append((most, most / len(template.values), first, end, template))
        found = []
        best = (0, 0.0)
        for most, share, first, end, template in sorted(candidates, key=lambda c: (-c[0], -c[1])):
            if (most, share) <= best:
                break
            matched, left, right = align(template.words, words[first:end])
            span = frozenset(words[first + left : first + right + 1].tolist())
            foreign = (span & self.qualifying) - template.deciding
            # So few words are a notice only side by side.
            apart = len(template.values) < 4 and right - left >= len(template.values)
            if matched >= COVERAGE * len(template.values) and template.deciding <= span and not foreign and not apart:
                share = matched / len(template.values)
                own = next((i for i in range(left, right + 1) if int(words[first + i]) in template.deciding), left)
                own = left if len(template.values) >= LONG else own
                found.append((matched, share, first + left, first + right, template.license, first + own))
                if first + left <= hit <= first + right:
                    best = max(best, (matched, share))
        return found


def align(template: np.ndarray, words: np.ndarray) -> tuple[int, int, int]:
    """Most template words found in order in ``words``, and the first and last of them there.

    Only places within a band around the diagonal are tried. Among equally good
    alignments the one over the fewest words wins.
    """
    # Each cell holds (words matched, minus the start, last match) of its best alignment.
    none = (0, 0, -1)
    above = [none] * (len(words) + 1)
    for row, word in enumerate(template.tolist()):
        current = [none] * (len(words) + 1)
        for column in range(max(0, row - BAND), min(len(words), row + 3 * BAND)):
            best = max(above[column + 1], current[column])
            if words[column] == word:
                matched, start, _ = above[column]
                grown = (matched + 1, start if matched else -column, column)
                if grown[:2] > best[:2]:
                    best = grown
            current[column + 1] = best
        for column in range(min(len(words), row + 3 * BAND), len(words)):
            current[column + 1] = current[column]
        above = current
    matched, start, last = max(above)
    return matched, -start, last


def find_licenses(
    docs: DataFrame,
    templates: dict[str, str | list[str]] = TEMPLATES,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """One row per license notice found, in the order of the text.

    Returns the document's id, ``license``, ``coverage`` (share of the template's
    words) and the bytes ``start`` to ``end`` of the UTF-8 text. Null and empty
    texts hold none. ``templates`` is a short list of texts, sent to every task.
    Repeated rows are reported once each; other columns are ignored.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = TemplateIndex(templates)
        for batch in batches:
            rows, sources = [], []
            for number, text in enumerate(text_bytes(batch.column("text"))):
                for match in index.find(text):
                    rows.append(match)
                    sources.append(number)
            columns = list(zip(*rows)) if rows else [()] * 4
            types = [pa.string(), pa.float64(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(pa.array(sources, pa.int64()))]
                + [pa.array(column, kind) for column, kind in zip(columns, types)],
                ["id", *Match._fields],
            )

    selected = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    schema = f"id {selected.schema['id'].dataType.simpleString()}, license string, coverage double, start long, end long"
    return selected.mapInArrow(scan, schema).withColumnRenamed("id", id_column)
