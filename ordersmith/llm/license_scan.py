"""Licence notices in documents: MinHash bands over text windows, then exact containment."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersmith.llm.text import WORD_HASHES, lower_cased, mixed, window_hashes
from ordersmith.sources.tables import table_path

# Common licence notices by their SPDX names; a licence can have several.
NOTICES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an \"AS IS\" BASIS"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License"),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("proprietary", "All rights reserved."),
]
SHINGLE_WORDS = 5
LEAST_CONTAINED_PERCENT = 80
# Two windows with a Jaccard similarity of 0.8 agree in one of the bands with a probability
# of 1 - (1 - 0.8^2)^10, more than 0.9999.
BANDS, BAND_ROWS = 10, 2
SEEDS = mixed(np.arange(1, BANDS * BAND_ROWS + 1, dtype=np.uint64))
# Windows start this part of their length after one another.
STEPS = 8
MARKS = b".,;:!?()[]\"'"


def plain_hashes(text: str | None) -> np.ndarray:
    """Hashes of the lower-cased words without the marks around them."""
    return WORD_HASHES.of([w.strip(MARKS) or w for w in lower_cased(text).split()])


def band_keys(shingles: np.ndarray, size: int, step: int) -> np.ndarray:
    """Band hashes (windows x BANDS) of the windows of ``size`` shingles that start every ``step``.

    The smallest hash of each step is shared by all windows over it.
    """
    starts, per_window = np.arange(0, len(shingles), step), -(-size // step)
    least = []
    for seed in SEEDS:
        steps = np.minimum.reduceat(mixed(shingles ^ seed), starts)
        steps = np.pad(steps, (0, per_window - 1), mode="maximum")
        least.append(np.lib.stride_tricks.sliding_window_view(steps, per_window).min(axis=1))
    rows = np.stack(least).reshape(BANDS, BAND_ROWS, -1)
    keys = rows[:, 0] * np.uint64(3) + rows[:, 1]
    return mixed(keys + SEEDS[:BANDS, None]).T


@dataclass
class Notices:
    """Notices by size, with the bands that lead to each."""

    notices: list[tuple[str, str]]
    sizes: dict[tuple[int, int], tuple[np.ndarray, dict[int, set[int]]]] = field(default_factory=dict)
    sets: list[np.ndarray] = field(default_factory=list)
    versions: list[np.ndarray] = field(default_factory=list)
    likely: np.ndarray = field(default_factory=lambda: np.zeros(2**16, bool))

    def __post_init__(self):
        found = defaultdict(lambda: defaultdict(set))
        for k, (_, text) in enumerate(self.notices):
            hashes = plain_hashes(text)
            words = min(SHINGLE_WORDS, len(hashes))
            shingles = window_hashes(hashes, words)
            self.sets.append(np.unique(shingles))
            self.versions.append(plain_hashes(" ".join(w for w in text.split() if any(c.isdigit() for c in w))))
            self.likely[shingles & np.uint64(2**16 - 1)] = True
            for key in band_keys(shingles, len(shingles), len(shingles))[0].tolist():
                found[words, len(shingles)][key].add(k)
        self.sizes = {size: (np.array(sorted(keys), np.uint64), dict(keys)) for size, keys in found.items()}

    def regions(self, shingles: np.ndarray, size: int) -> Iterator[tuple[int, int]]:
        """Parts of a text that have shingles of a notice, with ``size`` more on either side."""
        hits = np.flatnonzero(self.likely[shingles & np.uint64(2**16 - 1)])
        hits = hits[np.isin(shingles[hits], np.concatenate(self.sets))] if len(hits) else hits
        for part in np.split(hits, np.flatnonzero(np.diff(hits) > 2 * size) + 1):
            if len(part):
                yield max(0, int(part[0]) - size), int(part[-1]) + size + 1

    def scan(self, text: str | None) -> list[dict]:
        """The notices in ``text``: licence, place, number of words, and percentage of shingles found."""
        hashes, best = plain_hashes(text), {}
        by_words = {words: window_hashes(hashes, words) for words, _ in self.sizes}
        for (words, size), (known, notices) in self.sizes.items():
            step = max(1, size // STEPS)
            for first, last in self.regions(by_words[words], size):
                shingles = by_words[words][first:last]
                keys = band_keys(shingles, size, step)
                for window, band in zip(*np.nonzero(np.isin(keys, known))):
                    start = max(0, int(window) * step - step)
                    here = shingles[start : int(window) * step + size + step]
                    for k in notices[int(keys[window, band])]:
                        contained = 100 * int(np.isin(self.sets[k], here).sum()) // len(self.sets[k])
                        if contained < LEAST_CONTAINED_PERCENT:
                            continue
                        at = first + start + int(np.flatnonzero(np.isin(here, self.sets[k]))[0])
                        # Another version of a licence shares most shingles, so its number must be there.
                        if not np.isin(self.versions[k], hashes[at : at + size + words - 1]).all():
                            continue
                        if contained > best.get((k, at), (0,))[0]:
                            best[k, at] = contained, size + words - 1
        found, end = [], {}
        for (k, at), (contained, length) in sorted(best.items()):
            if at >= end.get(k, 0):
                found.append({"license": self.notices[k][0], "start_word": at, "n_words": length, "contained": contained})
                end[k] = at + length
        return found


def license_notices(docs: DataFrame, notices: list[tuple[str, str]] | None = None) -> DataFrame:
    """(doc_id, license, start_word, n_words, contained) of each licence notice in (doc_id, text) rows.

    ``notices``: pairs of a licence and the text of a notice, NOTICES by default.
    ``contained`` is the percentage of the notice's word shingles that the text has there,
    LEAST_CONTAINED_PERCENT at least; words with digits, such as versions, must be there too.  Null and empty texts have none; rows with a null id
    and repeated rows are scanned like any other.
    """
    known = Notices(notices or NOTICES)
    kind = pa.list_(pa.struct([("license", pa.string()), ("start_word", pa.int64()), ("n_words", pa.int64()), ("contained", pa.int64())]))

    @F.arrow_udf("array<struct<license: string, start_word: long, n_words: long, contained: long>>")
    def scan(texts: pa.Array) -> pa.Array:
        return pa.array([known.scan(x) for x in texts.to_pylist()], kind)

    return docs.select("doc_id", F.explode(scan("text")).alias("n")).select("doc_id", "n.*")


def license_notices_report(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices in the documents in ``folder``."""
    return license_notices(spark.read.parquet(table_path(folder, "documents")))
