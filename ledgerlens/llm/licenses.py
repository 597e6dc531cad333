"""Licence notices in texts, found through a positional index of rare licence words.

Each template is indexed under its rarest words, with their positions in it.
A text is looked up by the rarest licence words that it holds: only templates
whose rarest required word it has are considered.  From each place of that
word follows where the template would have to start, and its other rare words
must stand at their relative positions.  What remains is verified against the
phrases that the template must contain.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.text import read_documents, text_udf

# Upper case to lower case; everything in ASCII but letters and digits to a space.
_TO_WORDS = bytes(ord(chr(b).lower()) if b < 128 and chr(b).isalnum() else b if b >= 128 else 32 for b in range(256))
FOUND = ("n_words bigint, places array<struct<label: string, start: bigint, stated: boolean>>, score double")


def license_words(value: bytes | None) -> list[bytes]:
    """The words of a UTF-8 text: runs of digits, letters and characters beyond ASCII, with A-Z lower-cased."""
    return value.translate(_TO_WORDS).split() if value else []


@dataclass(frozen=True)
class Template:
    """A licence's wording.  ``phrases`` must all occur, by default the whole wording.

    ``stated`` marks short statements that name the licence outright.
    """

    label: str
    wording: str
    phrases: tuple[str, ...] = ()
    stated: bool = False


# Identifiers of common licences in the SPDX list, and the labels used here.
SPDX = {
    "MIT": "mit", "Apache-2.0": "apache-2", "BSD-2-Clause": "bsd-2", "BSD-3-Clause": "bsd-3", "ISC": "isc", "Zlib": "zlib",
    "GPL-2.0": "gpl-2", "GPL-3.0": "gpl-3", "LGPL-2.1": "lgpl", "LGPL-3.0": "lgpl", "AGPL-3.0": "agpl", "MPL-2.0": "mpl-2",
    "EPL-2.0": "epl-2", "BSL-1.0": "boost", "Unlicense": "unlicense", "CC0-1.0": "cc0", "CC-BY-4.0": "cc-by",
    "CC-BY-SA-4.0": "cc-by-sa", "CC-BY-NC-4.0": "cc-by-nc",
}


def _gnu_header(label: str, name: str, version: str) -> Template:
    """The notice that the GNU licences ask to put into each source file."""
    named, numbered = f"terms of the gnu {name} public license", f"either version {version} of the license"
    return Template(label, f"is free software you can redistribute it and or modify it under the {named} as published by the "
                           f"free software foundation {numbered} or at your option any later version", (named, numbered))


TEMPLATES = (
    # Outright statements.
    Template("mit", "under the mit license", stated=True),
    Template("apache-2", "apache license version 2", stated=True),
    Template("cc-by-nc", "cc by nc", stated=True),
    # Standard texts and file headers, by passages that no version of them lacks.
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and "
             "associated documentation files the software to deal in the software without restriction",
             ("permission is hereby granted free of charge", "deal in the software without restriction")),
    Template("bsd", "redistribution and use in source and binary forms with or without modification are permitted "
             "provided that the following conditions are met",
             ("redistribution and use in source and binary forms", "provided that the following conditions are met")),
    Template("bsd-3", "may be used to endorse or promote products derived from this software without specific prior written permission"),
    Template("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee "
             "is hereby granted", ("distribute this software for any purpose with or without fee",)),
    Template("zlib", "in no event will the authors be held liable for any damages arising from the use of this software"),
    Template("unlicense", "this is free and unencumbered software released into the public domain"),
    Template("boost", "boost software license version 1"),
    Template("epl-2", "eclipse public license v 2"),
    _gnu_header("gpl-2", "general", "2"), _gnu_header("gpl-3", "general", "3"),
    _gnu_header("lgpl", "lesser general", "2 1"), _gnu_header("lgpl", "lesser general", "3"), _gnu_header("agpl", "affero general", "3"),
    Template("mpl-2", "this source code form is subject to the terms of the mozilla public license v 2"),
    # Titles of the full texts.
    Template("gpl-3", "gnu general public license version 3"),
    Template("gpl-2", "gnu general public license version 2"),
    Template("lgpl", "gnu lesser general public license"),
    Template("agpl", "gnu affero general public license"),
    Template("mpl-2", "mozilla public license version 2"),
    Template("cc-by", "creative commons attribution 4 0 international"),
    Template("cc-by-sa", "creative commons attribution sharealike 4 0 international"),
    Template("cc-by-nc", "creative commons attribution noncommercial 4 0 international"),
    Template("cc-by-sa", "cc by sa"),
    Template("cc0", "creative commons zero"),
    Template("cc0", "cc0 1 0 universal"),
    Template("all-rights-reserved", "all rights reserved"),
    *(Template(label, f"spdx license identifier {name}") for name, label in SPDX.items()),
)


def document_frequencies(docs: DataFrame, vocabulary: Sequence[bytes], text_col: str = "text") -> dict[bytes, int]:
    """In how many of all texts each word of a small vocabulary occurs."""
    wanted = frozenset(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for text in batch[0]:
                counts.update(wanted.intersection(license_words(text.as_py())))
        yield pa.RecordBatch.from_pydict({"word": pa.array(list(counts), pa.binary()), "n": pa.array(counts.values(), pa.int64())})

    rows = docs.select(F.col(text_col).cast("binary")).mapInArrow(count, "word binary, n bigint").groupBy("word").agg(F.sum("n").alias("n"))
    return {bytes(r["word"]): r["n"] for r in rows.collect()}


def build_index(frequencies: dict[bytes, int], templates: Sequence[Template] = TEMPLATES) -> list[list[tuple[bytes, int]]]:
    """Each template's rarest words with their positions, the rarest first: an eighth of its words, two at least.

    The first one comes from a phrase that the template must contain, so that no notice is missed for lack of it.
    """
    index = []
    for template in templates:
        words = license_words(template.wording.encode())
        rarity = lambda w: (frequencies.get(w, 0), w)
        required = {w for p in template.phrases or (template.wording,) for w in license_words(p.encode())}
        first = min(required, key=rarity)
        others = sorted(set(words) - {first}, key=rarity)[:max(2, len(words) // 8) - 1]
        index.append([(w, words.index(w)) for w in (first, *others)])
    return index


def scan_licenses(text: Column, index: list[list[tuple[bytes, int]]], templates: Sequence[Template] = TEMPLATES,
                  min_share: float = 0.5, slack: int = 8) -> Column:
    """A struct of ``n_words``, the ``places`` of licences in a text, and a ``score``.

    A place needs the share ``min_share`` of its template's indexed words at
    their relative positions.  A template that is one phrase must then stand
    there word for word; the phrases of a longer one may be up to ``slack``
    words away from where they should be.  ``score`` is the largest share
    among the verified places, and 0 without one.  Null counts as empty.
    """

    def start():
        wordings = [license_words(t.wording.encode()) for t in templates]
        phrases = []
        for template, wording in zip(templates, wordings):
            parts = [license_words(p.encode()) for p in template.phrases]
            phrases.append([(p, next(i for i in range(len(wording)) if wording[i:i + len(p)] == p)) for p in parts])
        by_first = defaultdict(list)
        for number, postings in enumerate(index):
            by_first[postings[0][0]].append(number)

        def verified(words: list[bytes], number: int, at: int) -> bool:
            if not phrases[number]:
                return words[at:at + len(wordings[number])] == wordings[number]
            return all(any(words[i:i + len(p)] == p for i in range(max(0, at + offset - slack), at + offset + slack + 1))
                       for p, offset in phrases[number])

        def one(value: bytes | None) -> dict:
            words = license_words(value)
            found = []
            for i, word in enumerate(words):
                for number in by_first.get(word, ()):
                    postings = index[number]
                    at = i - postings[0][1]
                    if at < 0:
                        continue
                    share = sum(words[at + offset:at + offset + 1] == [w] for w, offset in postings) / len(postings)
                    if share >= min_share and verified(words, number, at):
                        found.append((at, number, share))
            places = [{"label": templates[number].label, "start": at, "stated": templates[number].stated} for at, number, _ in sorted(found)]
            return {"n_words": len(words), "places": places, "score": max((share for *_, share in found), default=0.0)}

        return one

    return text_udf(start, FOUND)(text.cast("binary"))


def document_licenses(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's licence labels, and where the outright statements of a licence begin."""
    docs = read_documents(spark, tables).select("doc_id", "text")
    vocabulary = {w for t in TEMPLATES for w in license_words(t.wording.encode())}
    index = build_index(document_frequencies(docs, sorted(vocabulary)))
    found = docs.select("doc_id", scan_licenses(F.col("text"), index).alias("f")).select(
        "doc_id", "f.*", F.filter("f.places", lambda p: p["stated"]).alias("stated"))
    labels = lambda places: F.array_join(F.array_sort(F.array_distinct(F.transform(places, lambda p: p["label"]))), ",")
    starts = F.transform("stated", lambda p: p["start"])
    return found.select(
        "doc_id", "n_words", F.size("stated").cast("bigint").alias("n_base"), F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"), labels(F.col("stated")).alias("base_labels"),
        labels(F.col("places")).alias("labels"), "score")
