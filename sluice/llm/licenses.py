"""Licence scans: which licence notices a text holds, whole or nearly whole, and where.

Texts are read as shingles of five words.  Overlapping windows as long as a
notice get a MinHash signature; if a band of it equals the same band of the
notice's signature, the notice is a candidate there.  A candidate counts only if
enough of the notice's shingles really occur in and around the window.

With BANDS bands of ROWS values, a window that shares the fraction j of its
shingles with a notice is found with probability 1 - (1 - j**ROWS)**BANDS.  The
stride is an eighth of a window, so a notice of which 80% is present has a
window with j of at least 0.58 and is found with a probability of 0.999.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from sluice.llm.textbytes import chunks, lower_ascii, mix, run_hashes, span_hashes, use_text_batches, word_spans

SHINGLE, BANDS, ROWS = 5, 17, 2
_SEEDS = np.random.default_rng(3).integers(0, 2**64, BANDS * ROWS, dtype=np.uint64)
_NONE = np.uint64(2**64 - 1)
_PLAIN = np.arange(256, dtype=np.uint8)
_PLAIN[[c for c in range(128) if not chr(c).isalnum()]] = 0x20

#: Common licence notices, as projects print them: short wordings, the openings of grants and standard headers,
#: and the titles of long licence texts.
NOTICES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "MIT": "Released under the MIT License.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "MIT (grant)": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
    "BSD (conditions)": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    "GPL (notice)": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "MIT (licensed)": "licensed under the MIT License",
    "MIT (distributed)": "distributed under the MIT License",
    "MIT (available)": "available under the MIT License",
    "MIT (terms)": "terms of the MIT License",
    "ISC (licensed)": "licensed under the ISC License",
    "ISC (grant)": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
    "BSD (licensed)": "licensed under the BSD License",
    "CC-BY-4.0": "Licensed under CC BY 4.0.",
    "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0.",
    "CC-BY-4.0 (notice)": "licensed under a Creative Commons Attribution 4.0 International License",
    "CC-BY-SA-4.0 (notice)": "licensed under a Creative Commons Attribution-ShareAlike 4.0 International License",
    "CC-BY-NC-4.0 (notice)": "licensed under a Creative Commons Attribution-NonCommercial 4.0 International License",
    "LGPL (notice)": "free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation",
    "AGPL (notice)": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation",
    "MPL-1.1": "The contents of this file are subject to the Mozilla Public License Version 1.1",
    "Apache-2.0 (text)": "Apache License Version 2.0, January 2004",
    "GPL-2.0 (text)": "GNU GENERAL PUBLIC LICENSE Version 2, June 1991",
    "GPL-3.0 (text)": "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007",
    "LGPL-2.1 (text)": "GNU LESSER GENERAL PUBLIC LICENSE Version 2.1, February 1999",
    "LGPL-3.0 (text)": "GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007",
    "AGPL-3.0 (text)": "GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007",
}


def _shingles(data: np.ndarray, offsets: np.ndarray, gap: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(shingles, first, last)``: all texts' shingle hashes with ``gap`` empty places after each text.

    A text of fewer than five words has no shingle.
    """
    data = _PLAIN[lower_ascii(data)]
    begin, end, of_text = word_spans(data, offsets)
    runs = run_hashes(span_hashes(data, begin, end), SHINGLE)
    count = np.maximum(np.diff(of_text) - (SHINGLE - 1), 0)
    first = np.cumsum(count + gap) - (count + gap)
    out = np.full(int((count + gap).sum()), _NONE)
    shift = np.repeat(np.arange(len(count)), count)
    inside = np.arange(len(shift)) - np.repeat(np.cumsum(count) - count, count)
    out[first[shift] + inside] = runs[of_text[:-1][shift] + inside]
    return out, first, first + count


def _minima(shingles: np.ndarray, seed: np.uint64, lengths: list[int], starts: list[np.ndarray]) -> list[np.ndarray]:
    """For each length: the smallest seeded hash in the windows of that length at ``starts``."""
    values = mix(shingles ^ seed)
    values[shingles == _NONE] = _NONE
    out, reach = [], 1
    for length, at in zip(lengths, starts, strict=True):
        while 2 * reach <= length:
            values = np.minimum(values[: len(values) - reach], values[reach:])
            reach *= 2
        out.append(np.minimum(values[at], values[at + length - reach]))
    return out


class NoticeIndex:
    """The notices' shingles and band values, by the number of shingles of a notice."""

    def __init__(self, notices: Mapping[str, str]):
        self.names = sorted(notices)
        self.shingles = []
        for name in self.names:
            raw = np.frombuffer(notices[name].encode(), np.uint8)
            found, _, last = _shingles(raw, np.array([0, len(raw)]), 0)
            if not last[0]:
                raise ValueError(f"notice {name!r} has fewer than {SHINGLE} words")
            self.shingles.append(np.unique(found))
        self.lengths = sorted({len(x) for x in self.shingles})
        self.members = [[i for i, x in enumerate(self.shingles) if len(x) == n] for n in self.lengths]
        self.values = np.array([[mix(x ^ seed).min() for x in self.shingles] for seed in _SEEDS])

    def scan(self, data: np.ndarray, offsets: np.ndarray, least: float) -> Iterator[tuple[int, int, float, int]]:
        """``(text, notice, share, place)`` of each notice found in each text, at its best place (in words).

        Of notices that overlap, only the one with the largest share counts, then the longest.
        """
        longest = self.lengths[-1]
        shingles, first, last = _shingles(data, offsets, longest)
        starts = []
        for length in self.lengths:
            stride = max(1, length // 8)
            many = np.maximum(last - first + stride - 1, 0) // stride
            owner = np.repeat(np.arange(len(first)), many)
            starts.append(first[owner] + stride * (np.arange(len(owner)) - np.repeat(np.cumsum(many) - many, many)))
        hits: set[tuple[int, int]] = set()
        for band in range(BANDS):
            rows = range(band * ROWS, (band + 1) * ROWS)
            found = [_minima(shingles, _SEEDS[r], self.lengths, starts) for r in rows]
            for k, members in enumerate(self.members):
                known = np.sort(self.values[rows[0], members])
                near = np.flatnonzero(known[np.minimum(np.searchsorted(known, found[0][k]), len(known) - 1)] == found[0][k])
                for notice in members:
                    same = np.logical_and.reduce([f[k][near] == self.values[r, notice] for f, r in zip(found, rows, strict=True)])
                    hits.update((notice, int(at)) for at in starts[k][near[same]])
        best: dict[tuple[int, int], tuple[float, int]] = {}
        for notice, at in sorted(hits):
            text = int(np.searchsorted(first, at, side="right")) - 1
            own = self.shingles[notice]
            low, high = max(first[text], at - len(own) // 2), min(last[text], at + len(own) + len(own) // 2)
            share = float(np.isin(own, shingles[low:high]).mean())
            if share >= least and share > best.get((text, notice), (0.0, 0))[0]:
                place = int(low + np.isin(shingles[low:high], own).argmax() - first[text])
                best[text, notice] = share, place
        taken: dict[int, list[tuple[int, int]]] = {}
        kept = []
        for (text, notice), (share, place) in sorted(best.items(), key=lambda x: (-x[1][0], -len(self.shingles[x[0][1]]), x[0])):
            end = place + len(self.shingles[notice])
            if all(end <= a or place >= b for a, b in taken.setdefault(text, [])):
                taken[text].append((place, end))
                kept.append((text, notice, share, place))
        return iter(sorted(kept))


def find_licenses(docs: DataFrame, notices: Mapping[str, str] = NOTICES, least: float = 0.8) -> DataFrame:
    """``(doc_id, license, share, word)``: one row per document and notice found in its text.

    Of overlapping notices only the best match is reported.  ``share`` is the part of the notice's shingles that occur, at least ``least``;
    ``word`` is where they begin, in words from 0.  Case and punctuation don't
    count.  A text that is null or has fewer than five words holds no notice;
    repeated rows are reported each.
    """
    use_text_batches(docs.sparkSession)
    index = docs.sparkSession.sparkContext.broadcast(NoticeIndex(notices))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, _, data, offsets in chunks(batch.column("text")):
                rows = list(index.value.scan(data, offsets, least))
                at, notice, share, word = zip(*rows, strict=True) if rows else ((),) * 4
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").take(pa.array([first + i for i in at], pa.int64())),
                        pa.array([index.value.names[i] for i in notice], pa.string()),
                        pa.array(share, pa.float64()),
                        pa.array(word, pa.int64()),
                    ],
                    names=["doc_id", "license", "share", "word"],
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(scan, f"doc_id {kind}, license string, share double, word long")


def license_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every licence notice in every document."""
    return find_licenses(spark.read.parquet(f"{tables_dir}/documents.parquet"))
