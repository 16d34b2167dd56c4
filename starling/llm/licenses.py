"""Licence notices inside documents.

A document is read in overlapping windows of word shingles. Each window has one
MinHash value per band, and a window that shares one with a notice retrieves it
as a candidate. The number of bands follows from the least similarity that a
window holding a notice can have, so that hardly any is missed. Candidates are
then verified by how many of the notice's shingles the place really contains.
Most licences have several notices: usual wordings, standard headers, full texts.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable
from functools import lru_cache
from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, StringType, StructField, StructType

from starling.llm.license_texts import FULL_TEXTS
from starling.session import ship_package

#: The most usual notice of each licence, by the name that is reported.
NOTICES = {
    "All rights reserved": "All rights reserved",
    "Apache-2.0": "Licensed under the Apache License, Version 2.0",
    "BSD": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    "CC-BY-4.0": "Licensed under CC BY 4.0",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0",
    "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0",
    "GPL-2.0": "licensed under the GNU General Public License, version 2",
    "GPL-3.0": "licensed under the GNU General Public License, version 3",
    "MIT": "Released under the MIT License",
    "MIT terms": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
    "MPL-2.0": "subject to the terms of the Mozilla Public License, v. 2.0",
}
#: Titles by which a notice may call a licence.
TITLES = {
    "AGPL": ["GNU Affero General Public License", "Affero General Public License", "GNU AGPL", "AGPL"],
    "AGPL-3.0": ["AGPLv3", "GNU AGPLv3"],
    "Apache": ["Apache License", "Apache Software License", "Apache Public License"],
    "Apache-2.0": ["Apache 2.0", "Apache 2 License", "Apache v2", "Apache version 2"],
    "BSD": [f"{kind}BSD{style} License" for kind in ("", "New ", "Modified ", "Revised ", "Simplified ", "3-Clause ", "2-Clause ") for style in ("", "-style")]
    + ["BSD 3-Clause", "BSD 2-Clause"],
    "CC-BY": ["CC BY"],
    "CC0-1.0": ["CC0", "Creative Commons Zero", "Creative Commons CC0"],
    "GPL": ["GNU General Public License", "General Public License", "GNU GPL", "GPL"],
    "GPL-2.0": ["GPLv2", "GNU GPLv2"],
    "GPL-3.0": ["GPLv3", "GNU GPLv3"],
    "ISC": ["ISC License"],
    "LGPL": ["GNU Lesser General Public License", "Lesser General Public License", "GNU Library General Public License", "GNU LGPL", "LGPL"],
    "LGPL-2.1": ["LGPLv2.1", "GNU LGPLv2.1"],
    "LGPL-3.0": ["LGPLv3", "GNU LGPLv3"],
    "MIT": ["MIT License", "MIT/X11 License", "MIT/Expat License", "Expat License", "X11 License", "MIT-style License", "MIT Open Source License"],
    "MPL": ["Mozilla Public License", "MPL"],
    "Unlicense": ["Unlicense"],
}
#: Words that make a title a notice; a text that only names a licence has none.
LEADS = ("under the", "under a", "under an", "licensed under", "released under", "distributed under", "available under", "terms of the", "conditions of the", "governed by a", "governed by the", "license and the", "license or the")
#: Names that a version is added to where one follows, and how it may follow.
VERSIONED = re.compile(r"AGPL|Apache|GPL|LGPL|MPL|CC-[A-Z-]+")
VERSION = re.compile(
    r"(?:unported |international |licen[sc]e )*(?:as published by the free software foundation )?(?:either )?(?:version |ver |v )?v?([1-4])(?: ([0-9]))?(?= |$)"
)
#: Other usual wordings, and the headings that full texts begin with.
WORDINGS = [
    ("AGPL-3.0", "GNU Affero General Public License Version 3, 19 November 2007"),
    ("AGPL-3.0", "version 3 of the GNU Affero General Public License"),
    ("Apache-2.0", "Apache License Version 2.0, January 2004"),
    ("Apache-2.0", "either of Apache License, Version 2.0"),
    ("CC0-1.0", "CC0 1.0 Universal"),
    ("CC0-1.0", "has waived all copyright and related or neighboring rights to"),
    ("GPL-2.0", "GNU General Public License Version 2, June 1991"),
    ("GPL-2.0", "version 2 of the GNU General Public License"),
    ("GPL-3.0", "GNU General Public License Version 3, 29 June 2007"),
    ("GPL-3.0", "version 3 of the GNU General Public License"),
    ("ISC", "ISC License Copyright"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    ("ISC", "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted"),
    ("LGPL-2.1", "GNU Lesser General Public License Version 2.1, February 1999"),
    ("LGPL-2.1", "version 2.1 of the GNU Lesser General Public License"),
    ("LGPL-3.0", "GNU Lesser General Public License Version 3, 29 June 2007"),
    ("LGPL-3.0", "version 3 of the GNU Lesser General Public License"),
    ("CC-BY-3.0", "under CC BY 3.0"),
    ("CC-BY-4.0", "under CC BY 4.0"),
    ("MIT", "distributed under MIT"),
    ("MIT", "licensed under MIT"),
    ("MIT", "released under MIT"),
    ("MIT", "or MIT license at your option"),
    ("MIT", "is MIT licensed"),
    ("MIT", "The MIT License (MIT)"),
    ("MIT", "MIT License Copyright"),
    ("MPL-2.0", "Mozilla Public License Version 2.0"),
    ("Unlicense", "This is free and unencumbered software released into the public domain"),
]


def _templates() -> tuple[tuple[str, str], ...]:
    """All notices as (reported name, text), several for most names."""
    found = [*NOTICES.items(), *WORDINGS]
    for name, titles in TITLES.items():
        found += [(name, f"{lead} {title}") for title in titles for lead in LEADS]
        found.append((name, f"SPDX-License-Identifier: {name}"))
    spelled = {"BY": ["Attribution"], "NC": ["NonCommercial", "Non-Commercial"], "SA": ["ShareAlike", "Share Alike"], "ND": ["NoDerivatives", "NoDerivs", "No Derivatives"]}
    for kind in ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND"):
        titles = product(*(spelled[part] for part in kind.split("-")))
        found += [(f"CC-{kind}", f"Creative Commons {' '.join(title)}") for title in titles]
        found += [(f"CC-{kind}", f"creativecommons.org/licenses/{kind}"), (f"CC-{kind}", f"SPDX-License-Identifier: CC-{kind}")]
        found += [(f"CC-{kind}", f"{lead}CC {kind}") for lead in ("", *(f"{lead} " for lead in LEADS))] if kind != "BY" else []
    found += [(name, text.replace("License", "Licence").replace("license", "licence")) for name, text in found]
    once = {(name, *Scanner.words(text)): (name, text) for name, text in found}
    return (*once.values(), *FULL_TEXTS.items())


#: Words in a shingle, and shingles in half a window; windows overlap by half.
SHINGLE, HALF = 3, 8
#: Least share of a notice's shingles that a match contains, and the chance to
#: miss one. The shortest notice is one shingle of a whole window.
CONTAINED, MISSED = 0.9, 1e-4
BANDS = math.ceil(math.log(MISSED) / math.log(1 - 1 / (2 * HALF)))

_MATCHES = ArrayType(StructType([StructField("name", StringType()), StructField("word", IntegerType()), StructField("contained", DoubleType())]))


def _shingles(words: list[str]) -> np.ndarray:
    """A 32-bit hash for each run of ``SHINGLE`` words, valid in this process."""
    single = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    count = max(len(words) - SHINGLE + 1, 0)
    mixed = np.zeros(count, np.uint64)
    for k in range(SHINGLE):
        mixed = mixed * np.uint64(0x9E3779B97F4A7C15) + single[k : k + count]
    return (mixed >> np.uint64(32)).astype(np.uint32)


class Notice:
    """One notice's shingles, and where those that occur once in it stand."""

    def __init__(self, name: str, shingles: np.ndarray) -> None:
        self.name, self.shingles = name, shingles
        self.values, self.places, counts = np.unique(shingles, return_index=True, return_counts=True)
        self.single = counts == 1

    def starts(self, part: np.ndarray) -> np.ndarray:
        """Where the notice would begin, counted from the start of ``part``, for
        each shingle of it that ``part`` holds."""
        at = np.minimum(np.searchsorted(self.values, part), self.values.size - 1)
        held = np.flatnonzero((self.values[at] == part) & self.single[at])
        return held - self.places[at[held]]


class Scanner:
    """Finds ``notices``, pairs of a name and a text, in texts."""

    def __init__(self, notices: Iterable[tuple[str, str]]) -> None:
        random = np.random.default_rng(3)
        self.factors = random.integers(0, 1 << 31, BANDS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
        self.shifts = random.integers(0, 1 << 32, BANDS, dtype=np.uint32)
        self.notices = [Notice(name, _shingles(self.words(text))) for name, text in notices]
        self.held = np.zeros((BANDS, 1 << 16), bool)  # by the low bits of a band's value
        self.found: dict[tuple[int, int], set[int]] = {}
        for k, notice in enumerate(self.notices):
            rows = self.windows(notice.shingles)
            # A long notice has many windows to be found by, so each needs few bands.
            each = math.ceil(BANDS / max(len(rows), 1))
            for at, row in enumerate(rows):
                for band in (np.arange(at * each, (at + 1) * each) % BANDS).tolist():
                    self.held[band, row[band] & 0xFFFF] = True
                    self.found.setdefault((band, int(row[band])), set()).add(k)

    @staticmethod
    def words(text: str) -> list[str]:
        return re.findall(r"[^\W_]+", text.lower())

    def windows(self, shingles: np.ndarray) -> np.ndarray:
        """The MinHash values of each window, one row a window."""
        if not shingles.size:
            return np.empty((0, BANDS), np.uint32)
        halves = np.pad(shingles, (0, -shingles.size % HALF), "edge").reshape(-1, HALF)
        low = np.full((len(halves), BANDS), 0xFFFFFFFF, np.uint32)
        for at in range(0, len(halves), 64):  # stays in the processor's cache
            part = low[at : at + 64]
            for column in halves[at : at + 64].T:
                np.minimum(part, column[:, None] * self.factors + self.shifts, out=part)
        return np.minimum(low[:-1], low[1:]) if len(low) > 1 else low

    def places(self, words: list[str]) -> list[tuple[int, int, float, str]]:
        """First word, end, contained share and name of every notice's places."""
        shingles = _shingles(words)
        rows = self.windows(shingles)
        hits = np.argwhere(self.held[np.arange(BANDS), rows & 0xFFFF]).tolist()
        likely = {(k, window) for window, band in hits for k in self.found.get((band, int(rows[window, band])), ())}
        found, ends, failed = [], {}, {}
        for k, window in sorted(likely):
            notice, begin = self.notices[k], window * HALF
            size = notice.shingles.size
            starts = notice.starts(shingles[begin : begin + 2 * HALF])
            if starts.size < min(size, HALF) // 2:
                continue
            for start in np.unique(starts + begin).tolist():
                # A place near one that failed lies in the words looked at there.
                if start < ends.get(k, -size) or k in failed and abs(start - failed[k]) <= size // 8:
                    continue
                low = max(start - size // 4, 0)
                share = float(np.isin(notice.shingles, shingles[low : start + size + size // 4]).mean())
                if share < CONTAINED:
                    failed[k] = start
                else:
                    ends[k] = start + max(size * 3 // 4, 1)
                    start, end, name = max(start, 0), start + size + SHINGLE - 1, notice.name
                    if VERSIONED.fullmatch(name) and (version := VERSION.match(" ".join(words[end : end + 12]))):
                        name = f"{name}-{version[1]}.{version[2] or 0}"
                        end += len(version[0].split())
                    found.append((start, end, share, name))
        return found

    def scan(self, text: str) -> list[tuple[str, int, float]]:
        """Name, first word and contained share of each notice in the text, for
        every separate place that holds one.

        A place that lies for the most part in a longer one is part of that
        notice, as a licence's title is of the title with its version.
        """
        kept: list[tuple[int, int, float, str]] = []
        for start, end, share, name in sorted(self.places(self.words(text)), key=lambda p: ((p[0] - p[1]) * p[2], p)):
            if all(2 * (min(end, b) - max(start, a)) <= end - start for a, b, _, _ in kept):
                kept.append((start, end, share, name))
        return sorted((name, start, share) for start, _, share, name in kept)


TEMPLATES = _templates()


@lru_cache(maxsize=4)
def _scanner(notices: tuple[tuple[str, str], ...] | None) -> Scanner:
    return Scanner(TEMPLATES if notices is None else notices)


def license_matches(text: Column, notices: dict[str, str] | None = None) -> Column:
    """The notices found in ``text``, an array of (name, word, contained) in order
    of their names and places; empty for a null text. Texts are read whole. ``notices``
    (name to text) are looked for instead of the usual ones."""
    key = None if notices is None else tuple(sorted(notices.items()))

    @F.pandas_udf(_MATCHES)
    def scan(texts: pd.Series) -> pd.Series:
        found = _scanner(key).scan
        return pd.Series([[dict(zip(("name", "word", "contained"), match)) for match in found(text or "")] for text in texts], dtype=object)

    ship_package(SparkSession.active())
    return scan.asNondeterministic()(text)


def scan_documents(docs: DataFrame, notices: dict[str, str] | None = None) -> DataFrame:
    """``doc_id`` and the licence notices of every row of ``docs``.

    Other columns are ignored, so none can clash; repeated rows stay repeated.
    """
    return docs.select("doc_id", license_matches(F.col("text"), notices).alias("licenses")).withColumn("n_licenses", F.size("licenses"))
