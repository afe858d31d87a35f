"""Licence notices in documents: winnowed fingerprints of templates pick candidates, a banded
alignment of the words measures them."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from itertools import product

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeworks.llm.corpus import documents, raw, steps
from gaugeworks.llm.words import Words, split_words, window_hashes

GRAM = 3  # words of a fingerprint
WINNOW = 3  # of so many fingerprints in a row at least one is kept
COVERAGE = 0.8  # of a template's words that a match must have

# Words that tell a licence from its relatives stand in braces: a match must have them all, with no
# such word of another licence in between.
GNU = [("GPL", "GNU {General Public} License", ("1", "2", "3")),
       ("LGPL", "GNU {Lesser General Public} License", ("2", "2.1", "3")),
       ("LGPL", "GNU {Library General Public} License", ("2",)),
       ("AGPL", "GNU {Affero General Public} License", ("3",)),
       ("GFDL", "GNU {Free Documentation} License", ("1.1", "1.2", "1.3"))]
CC_PARTS = {"NC": ("NonCommercial", "Non-Commercial"), "SA": ("ShareAlike", "Share Alike"),
            "ND": ("NoDerivatives", "NoDerivs", "No Derivatives", "No Derivative Works")}
CC_KINDS = ((), ("SA",), ("NC",), ("ND",), ("NC", "SA"), ("NC", "ND"))
CC_VERSIONS = {"1.0": "Generic", "2.0": "Generic", "2.5": "Generic", "3.0": "Unported", "4.0": "International"}


def _gnu_notices() -> Iterator[tuple[str, str]]:
    for short, title, versions in GNU:
        for v in versions:
            full = v if "." in v else f"{v}.0"
            for number in sorted({v, full}):
                yield f"{short}-{full}", f"This work is licensed under the {title}, version {{{number}}}."
                yield f"{short}-{full}", f"This work is licensed under the {title} {{v{number}}}."
            terms = f"under the terms of the {title}"
            published = "as published by the Free Software Foundation"
            yield f"{short}-{full}", f"{terms} {published}, either version {{{v}}} of the License"
            yield f"{short}-{full}", (f"it {terms} {published}, either version {{{v}}} of the License, "
                                      "or (at your option) any later version.")
            yield f"{short}-{full}", f"it {terms} version {{{v}}} {published}."


def _creative_commons_notices() -> Iterator[tuple[str, str]]:
    for kind in CC_KINDS:
        for version, scope in CC_VERSIONS.items():
            short = "-".join(("BY", *kind))
            name = f"CC-{short}-{version}"
            for joint in ("-", " ") if kind else ("-",):
                yield name, f"Licensed under {{CC {short.replace('-', joint)} {version}}}."
                for parts in product(*(CC_PARTS[k] for k in kind)):
                    title = joint.join(("Attribution", *parts))
                    yield name, (f"This work is licensed under a Creative Commons {{{title} {version}}} "
                                 f"{scope} License.")


# Notices as licensors word them: identifier and text.
TEMPLATES = [
    ("MIT", "Released under the {MIT} License."),
    ("MIT", "Licensed under the {MIT} License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
            "software and associated documentation files (the \"Software\"), to deal in the Software "
            "without restriction, including without limitation the rights to use, copy, modify, merge, "
            "publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons "
            "to whom the Software is furnished to do so, subject to the following conditions"),
    ("Apache-1.1", "Licensed under the {Apache} License, Version {1.1}"),
    ("Apache-2.0", "Licensed under the {Apache} License, Version {2.0}"),
    ("Apache-2.0", "Unless required by applicable law or agreed to in writing, software distributed "
                   "under the License is distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR "
                   "CONDITIONS OF ANY KIND, either express or implied."),
    ("MPL-1.1", "The contents of this file are subject to the {Mozilla} Public License Version {1.1}"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the {Mozilla} Public License, v. {2.0}."),
    ("BSD", "Released under the {BSD} License."),
    ("BSD", "Licensed under the {BSD} License."),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are "
            "permitted provided that the following conditions are met"),
    ("ISC", "Released under the {ISC} License."),
    ("ISC", "Licensed under the {ISC} License."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
            "without fee is hereby granted, provided that the above copyright notice and this permission "
            "notice appear in all copies."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("CC0-1.0", "dedicated to the public domain under {CC0 1.0}."),
    *_gnu_notices(),
    *_creative_commons_notices(),
]
EDGES = re.compile(r"^[^\w]+|[^\w]+$")


def _plain(word: str) -> str:
    """Lower case without punctuation around it, as words are compared."""
    return EDGES.sub("", word.lower())


def _hashes(words: list[str]) -> np.ndarray:
    return np.array([xxhash.xxh3_64_intdigest(w.encode()) for w in words], np.uint64)


def _marked(text: str) -> frozenset[int]:
    """Places of a template's words in braces."""
    inside, places = False, set()
    for i, word in enumerate(text.split()):
        inside |= "{" in word
        if inside:
            places.add(i)
        inside &= "}" not in word
    return frozenset(places)


class TemplateIndex:
    """An inverted index from the winnowed fingerprints of templates to (template, position)."""

    def __init__(self, templates: list[tuple[str, str]]):
        self.names = [name for name, _ in templates]
        self.words = [_hashes([_plain(w) for w in text.split()]) for _, text in templates]
        self.marked = [_marked(text) for _, text in templates]
        # Per template: words that identify other licences and that its own never has.
        own = defaultdict(set)
        for name, words in zip(self.names, self.words):
            own[name].update(words.tolist())
        telling = {int(words[i]) for words, marked in zip(self.words, self.marked) for i in marked}
        foreign = {name: frozenset(telling - words) for name, words in own.items()}
        self.foreign = [foreign[name] for name in self.names]
        self.places: dict[int, list[tuple[int, int]]] = defaultdict(list)
        for t, words in enumerate(self.words):
            grams, _ = window_hashes(words, np.array([0, len(words)]), GRAM)
            picked = {int(i + np.argmin(grams[i:i + WINNOW])) for i in range(max(1, len(grams) - WINNOW + 1))
                      } if len(grams) else set()
            for i in sorted(picked):
                self.places[int(grams[i])].append((t, i))
        self.keys = np.array(sorted(self.places), np.uint64)


def align(template: np.ndarray, words: np.ndarray, diagonal: int, band: int,
          marked: frozenset[int] = frozenset(), foreign: frozenset[int] = frozenset()
          ) -> tuple[int, int, int]:
    """Most words of ``template`` found in order in ``words``: (matched, first, last + 1).

    Only cells within ``band`` of the diagonal (position in words less that in the template)
    are filled, so the work is the template's length times the band. The words at the places
    ``marked`` must all be found, without a ``foreign`` word between them; else matched is
    negative.
    """
    none = (0, 0, 0)  # matched, -first, -last: more matches first, then the tighter end
    fail = (-len(template) - 1, 0, 0)
    row, start, text = {}, none, words.tolist()
    for i, word in enumerate(template.tolist()):
        new: dict[int, tuple[int, int, int]] = {}
        between = bool(marked) and min(marked) <= i < max(marked)
        for j in range(max(0, i + diagonal - band), min(len(text), i + diagonal + band + 1)):
            best = fail if i in marked else row.get(j, start)
            if not (between and text[j] in foreign):
                best = max(best, new.get(j - 1, fail))
            if text[j] == word:
                before = row.get(j - 1, start)
                first = before[1] if before[0] else -j
                best = max(best, (before[0] + 1, first, -j))
            new[j] = best
        row = new
        if i in marked:
            start = fail
    matched, first, last = max(row.values(), default=none)
    return matched, -first, 1 - last


def _matches(text_words: np.ndarray, hits: list[tuple[int, int, int]], index: TemplateIndex,
             coverage: float) -> list[tuple[int, int, int, int]]:
    """(template, matched, first, last + 1) of the candidates (template, place in it, place in
    the text) that an alignment confirms, without those inside a better one."""
    tried: dict[int, int] = {}
    found = []
    for t, place, at in sorted(hits, key=lambda x: (x[0], x[2] - x[1])):
        template, diagonal = index.words[t], at - place
        band = 2 + len(template) // 8
        if t in tried and diagonal - tried[t] <= band:
            continue
        tried[t] = diagonal
        low = max(0, diagonal - band)
        part = text_words[low:diagonal + len(template) + band]
        if not {int(template[i]) for i in index.marked[t]} <= set(part.tolist()):
            continue
        matched, first, last = align(template, part, diagonal - low, band, index.marked[t], index.foreign[t])
        if matched >= coverage * len(template):
            found.append((t, matched, low + first, low + last))
    best = []
    for m in sorted(found, key=lambda m: (-m[1], -m[1] / len(index.words[m[0]]), m[0])):
        if all(m[3] <= b[2] or b[3] <= m[2] for b in best):
            best.append(m)
    return sorted(best, key=lambda m: m[2])


@lru_cache(maxsize=1)
def _index(templates: tuple[tuple[str, str], ...]) -> TemplateIndex:
    return TemplateIndex(list(templates))


def scan_licences(docs: DataFrame, templates: list[tuple[str, str]] = TEMPLATES,
                  coverage: float = COVERAGE) -> DataFrame:
    """Notices found in ``docs``, one row each: doc_id, licence, coverage (share of the
    template's words matched), start and end (exclusive) in code points.

    Documents without a notice, and null or empty texts, give no row. Repeated rows are
    scanned each. Of overlapping matches the one with more matched words is reported. Words in
    braces in a template identify its licence and must all be there.
    """
    wanted = tuple(templates)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = _index(wanted)
        for batch in steps(batches):
            words = split_words(batch.column(1), lower=True)
            each = _hashes([_plain(w) for w in words.distinct.to_pylist()])
            hashes = each[words.codes] if len(each) else np.zeros(0, np.uint64)
            grams, first = window_hashes(hashes, words.ends, GRAM)
            slot = np.minimum(np.searchsorted(index.keys, grams), len(index.keys) - 1)
            hit = np.flatnonzero(index.keys[slot] == grams)
            by_text = defaultdict(list)
            for g, at in zip(grams[hit].tolist(), first[hit].tolist()):
                text = int(np.searchsorted(words.ends, at, side="right")) - 1
                by_text[text] += [(t, place, at - int(words.ends[text])) for t, place in index.places[g]]
            rows = [row for i, hits in by_text.items()
                    for row in _report(batch, words, hashes, i, hits, index, coverage)]
            yield pa.Table.from_pylist(rows, OUT).combine_chunks().to_batches()[0] if rows else (
                pa.record_batch([pa.array([], f.type) for f in OUT], schema=OUT))

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        scan, "doc_id long, licence string, coverage double, start int, end int")


OUT = pa.schema([("doc_id", pa.int64()), ("licence", pa.string()), ("coverage", pa.float64()),
                 ("start", pa.int32()), ("end", pa.int32())])


def _report(batch: pa.RecordBatch, words: Words, hashes: np.ndarray, i: int,
            hits: list[tuple[int, int, int]], index: TemplateIndex, coverage: float) -> Iterator[dict]:
    data, bounds = raw(batch.column(1))
    lo, hi, base = int(words.ends[i]), int(words.ends[i + 1]), int(bounds[i])
    for t, matched, first, last in _matches(hashes[lo:hi], hits, index, coverage):
        start, final = int(words.at[lo + first]), lo + last - 1
        end = int(words.at[final]) + len(words.distinct[int(words.codes[final])].as_py().encode())
        before = len(data[base:start].tobytes().decode())
        yield {"doc_id": batch.column(0)[i].as_py(), "licence": index.names[t],
               "coverage": matched / len(index.words[t]), "start": before,
               "end": before + len(data[start:end].tobytes().decode())}


def licence_notices(spark: SparkSession, root: str) -> DataFrame:
    """Per licence notice in the documents: which licence, how much of it, and where."""
    return scan_licences(documents(spark, root))
