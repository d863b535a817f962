"""License notices in texts: exact phrases, and short notices with a few typing errors.

A notice with at most k errors, cut into k + 1 parts, leaves at least one part untouched. So the
parts are searched for as plain substrings, which is fast, and only around a hit does bounded-error
matching decide whether the whole notice is there and where.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monsoon.llm import textbytes as tb
from monsoon.sources.tables import read_table

#: Phrases that name a license when their words stand one after another.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
#: Names and notices of common licenses, to find with errors: text, label, most errors.
NOTICES = [
    ("gnu general public license", "gpl", 3),
    ("gnu lesser general public license", "lgpl", 3),
    ("gnu affero general public license", "agpl", 3),
    ("gnu free documentation license", "gfdl", 3),
    ("apache license", "apache", 1),
    ("licensed under the apache license, version 2.0", "apache", 5),
    ("released under the mit license", "mit", 3),
    ("permission is hereby granted, free of charge, to any person obtaining a copy", "mit", 8),
    ("redistribution and use in source and binary forms", "bsd", 5),
    ("permission to use, copy, modify, and/or distribute this software for any purpose", "isc", 8),
    ("mozilla public license", "mpl", 2),
    ("eclipse public license", "epl", 2),
    ("european union public licence", "eupl", 3),
    ("boost software license", "boost", 2),
    ("open software license", "osl", 2),
    ("sil open font license", "ofl", 2),
    ("open database license", "odbl", 2),
    ("this is free and unencumbered software released into the public domain", "unlicense", 7),
    ("dedicated to the public domain", "public-domain", 3),
    ("licensed under cc by", "cc-by", 2),
    ("creative commons attribution", "cc-by", 3),
    ("creative commons zero", "cc0", 2),
    ("all rights reserved", "all-rights-reserved", 2),
]


def seeds(notice: bytes, errors: int) -> list[tuple[bytes, int]]:
    """``notice`` in ``errors + 1`` parts of nearly equal length, with their offsets."""
    cuts = [len(notice) * i // (errors + 1) for i in range(errors + 2)]
    return [(notice[a:b], a) for a, b in zip(cuts, cuts[1:])]


def fuzzy_spans(text: bytes, notice: str, errors: int) -> list[tuple[int, int, int]]:
    """Start, end and number of errors of each place in lower-case ``text`` that reads ``notice``
    with at most ``errors`` letters added, dropped or replaced."""
    raw = notice.encode()
    zones: list[list[int]] = []
    for part, offset in seeds(raw, errors):
        at = text.find(part)
        while at >= 0:
            zones.append([max(at - offset - errors, 0), at - offset + len(raw) + errors])
            at = text.find(part, at + 1)
    if not zones:
        return []
    pattern = regex.compile(rb"(?b)\b(?:" + regex.escape(raw, literal_spaces=True) + b"){e<=%d}\\b" % errors)
    found, done = [], 0
    for low, high in sorted(zones):
        if high <= done:
            continue
        m = pattern.search(text, max(low, done), min(high + 1, len(text)))
        if m:
            found.append((m.start(), m.end(), sum(m.fuzzy_counts)))
            done = m.end()
    return found


def _phrase_hits(words: tb.Words) -> Iterator[tuple[str, np.ndarray]]:
    for phrase, label in PHRASES.items():
        part = next(tb.text_slices(pa.array([phrase])))
        wanted = tb.find_words(part, tb.LETTERS_DIGITS).hashes
        at = np.flatnonzero(words.hashes == wanted[0])
        for i, h in enumerate(wanted[1:], 1):
            at = at[at + i < len(words.hashes)]
            at = at[words.hashes[at + i] == h]
        inside = tb.row_of(words.rows, at) == tb.row_of(words.rows, at + len(wanted) - 1)
        yield label, at[inside]


_NOTICE = pa.struct([("label", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("errors", pa.int32())])


def _scan(notices: list[tuple[str, str, int]]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in tb.text_slices(batch["text"]):
                data = tb.lower_ascii(part.data)
                words = tb.find_words(tb.Slice(part.first, data, part.offsets), tb.LETTERS_DIGITS)
                n = len(part)
                count, first, last = np.zeros(n, np.int64), np.full(n, np.iinfo(np.int64).max), np.full(n, -1)
                base: list[set] = [set() for _ in range(n)]
                for label, at in _phrase_hits(words):
                    rows = tb.row_of(words.rows, at)
                    place = at - words.rows[rows]
                    np.add.at(count, rows, 1)
                    np.minimum.at(first, rows, place)
                    np.maximum.at(last, rows, place)
                    for row in np.unique(rows):
                        base[row].add(label)
                found: list[list] = [[] for _ in range(n)]
                whole = data.tobytes()
                for notice, label, errors in notices:
                    # which rows hold a seed at all is found on the slice as one text
                    rows = set()
                    for seed, _ in seeds(notice.encode(), errors):
                        at = whole.find(seed)
                        while at >= 0:
                            row = int(np.searchsorted(part.offsets, at, side="right")) - 1
                            rows.add(row)
                            at = whole.find(seed, int(part.offsets[row + 1]))
                    for row in sorted(rows):
                        text = whole[part.offsets[row] : part.offsets[row + 1]]
                        found[row] += [
                            {"label": label, "start": a, "end": b, "errors": e} for a, b, e in fuzzy_spans(text, notice, errors)
                        ]
                none = count == 0
                yield pa.RecordBatch.from_arrays(
                    [
                        batch["id"].slice(part.first, n),
                        pa.array(np.diff(words.rows)),
                        pa.array(count),
                        pa.array(first, mask=none),
                        pa.array(last, mask=none),
                        pa.array([sorted(x) for x in base], type=pa.list_(pa.string())),
                        pa.array(found, type=pa.list_(_NOTICE)),
                    ],
                    ["id", "n_words", "n_phrases", "first_word", "last_word", "phrase_labels", "notices"],
                )

    return run


def license_notices(
    docs: DataFrame, notices: list[tuple[str, str, int]] = NOTICES, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """License phrases and notices of each document.

    ``notices`` lists what to find with errors: a text in lower case, its label, and the most letters
    that may be added, dropped or replaced. It needs more letters than that.

    Returns ``id``, ``n_words``, ``n_phrases`` (exact places of ``PHRASES``, words as runs of
    letters and digits), ``first_word`` and ``last_word`` (where the first and last of them start),
    ``phrase_labels``, and ``notices``: label, byte range and errors of each notice found.

    A null or empty text has no words and no notices. Rows are looked at one by one, so repeated
    ids or rows each get their own result. Other columns are ignored.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return texts.mapInArrow(
        _scan(notices),
        "id long, n_words long, n_phrases long, first_word long, last_word long, phrase_labels array<string>, "
        "notices array<struct<label:string,start:bigint,end:bigint,errors:int>>",
    )


def run_license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """License labels of each document, and how sure the best of its notices is."""
    found = license_notices(read_table(spark, data_dir, "documents"))
    labels = F.array_sort(F.array_distinct(F.concat("phrase_labels", "notices.label")))
    nearest = F.array_min("notices.errors")
    return found.select(
        F.col("id").alias("doc_id"),
        "n_words",
        F.col("n_phrases").alias("n_base"),
        "first_word",
        "last_word",
        F.concat_ws(",", "phrase_labels").alias("base_labels"),
        F.concat_ws(",", labels).alias("labels"),
        F.when(F.col("n_phrases") > 0, 1.0).when(nearest.isNotNull(), 1 / (1 + nearest)).otherwise(0.0).alias("score"),
        "notices",
    )
