"""Runs of words that repeat with a period, such as a sentence written over and over.

A run is a stretch of words with smallest period ``q`` that is at least
``REPEATS`` periods and ``MIN_WORDS`` words long and that no neighbouring word
extends.  Periods below ``SHORT`` are found by comparing every word with the
one a period later.  Longer ones are found at scales that double.  At scale
``w``, for periods from ``w`` to ``2w - 1``, every window of ``w`` positions
marks the one whose next ``2w`` words have the least hash.  Within a run the
marks repeat a period apart, and no nearer ones are equal, so each pair of
neighbouring equal marks gives a place and a period, which are extended to
both sides by comparing words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.text import arrays_udf

MIN_WORDS, REPEATS, SHORT = 6, 4, 8
RUNS = "struct<n_words: bigint, runs: array<struct<start: bigint, length: bigint, period: bigint>>, collapsed: string>"


def _fold(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each pair of hashes."""
    mixed = left * np.uint64(0x9E3779B97F4A7C15) + right
    mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return mixed ^ (mixed >> np.uint64(29))


def _extreme(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """The least or greatest of each ``width`` neighbouring values; ``width`` is a power of two."""
    step = 1
    while step < width:
        values = pick(values[:-step], values[step:])
        step *= 2
    return values


def _shared(words: np.ndarray, at: int, period: int, step: int) -> int:
    """How many words from ``at`` on, forwards or (``step`` -1) backwards, equal those a period later."""
    length, size = 0, 4 * period
    while True:
        a = at + step * length
        if step > 0:
            left, right = words[a:a + size], words[a + period:a + period + size]
        else:
            left, right = words[max(0, a - size + 1):a + 1][::-1], words[max(0, a - size + 1) + period:a + period + 1][::-1]
        n = min(len(left), len(right))
        apart = np.flatnonzero(left[:n] != right[:n])
        if len(apart) or n < size:
            return length + (int(apart[0]) if len(apart) else n)
        length, size = length + size, 2 * size


def _is_run(words: np.ndarray, start: int, length: int, period: int) -> bool:
    """Whether a stretch with this period is long enough and has no smaller one."""
    if length < max(MIN_WORDS, REPEATS * period):
        return False
    # As the stretch holds several periods, a smaller one would divide this one.
    root = words[start:start + period]
    return not any(period % part == 0 and np.array_equal(root, words[start + part:start + part + period])
                   for part in range(1, period // 2 + 1))


def _short_runs(words: np.ndarray) -> Iterator[tuple[int, int, int]]:
    for period in range(1, min(SHORT, len(words))):
        same = np.concatenate(([False], words[:-period] == words[period:], [False]))
        edges = np.flatnonzero(same[1:] != same[:-1])
        starts, lengths = edges[::2], edges[1::2] - edges[::2] + period
        for i in np.flatnonzero(lengths >= max(MIN_WORDS, REPEATS * period)):
            yield int(starts[i]), int(lengths[i]), period


def _long_runs(words: np.ndarray, sizes: np.ndarray) -> Iterator[tuple[int, int, int]]:
    places, width, grams = np.arange(len(words)), 1, _fold(words.astype(np.uint64), np.uint64(1))
    while sizes.max(initial=0) > REPEATS * max(width, SHORT):
        # Only texts that can hold a run of this scale stay; each ends in a word of its own.
        enough = sizes > REPEATS * width
        kept = np.repeat(enough, sizes)
        places, grams, sizes = places[kept], grams[kept], sizes[enough]
        grams = _fold(grams, np.concatenate((grams[width:], np.zeros(width, np.uint64))))
        if width >= SHORT:
            least = _extreme(grams, width, np.minimum)
            edge = np.zeros(width - 1, np.uint64)
            marks = np.flatnonzero(_extreme(np.concatenate((edge, least, edge)), width, np.maximum) == grams)
            order = np.argsort(grams[marks], kind="stable")
            marks = marks[order]
            gap, equal = np.diff(marks), np.diff(grams[marks]) == 0
            seeds = np.flatnonzero(equal & (gap >= width) & (gap < 2 * width))
            period, at = gap[seeds], places[marks[seeds]]
            done = (0, 0)
            for i in np.lexsort((at, period)):
                p, a = int(period[i]), int(at[i])
                if (p, a) < done:
                    continue
                start = a + 1 - _shared(words, a, p, -1)
                end = a + _shared(words, a, p, 1)
                done = (p, end)
                yield start, end - start + p, p
        width *= 2


def find_runs(words: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The runs of several texts as rows of start, length and period, by start and period.

    ``words`` has a number for each word, text after text, ``sizes`` the
    words of each text.  The last word of a text must be one that occurs
    nowhere else: it keeps runs from reaching into the next text.
    """
    found = {run for finder in (_short_runs(words), _long_runs(words, sizes)) for run in finder if _is_run(words, *run)}
    return np.array(sorted((s, p, n) for s, n, p in found), np.int64).reshape(-1, 3)[:, [0, 2, 1]]


def _texts_runs(texts: pa.Array) -> pa.Array:
    split = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    of, flat = pc.list_parent_indices(split), pc.list_flatten(split)
    real = pc.not_equal(flat, "")
    flat, of = flat.filter(real), of.filter(real).to_numpy()
    counts = np.bincount(of, minlength=len(texts))
    ends = np.cumsum(counts)
    numbers = np.insert(pc.dictionary_encode(flat).indices.to_numpy().astype(np.int64), ends, -1 - np.arange(len(texts)))
    runs = find_runs(numbers, counts + 1)
    text = np.searchsorted(ends + np.arange(len(texts)), runs[:, 0])
    first = np.r_[0, ends][text]
    runs[:, 0] -= first + text
    dropped = np.zeros(len(flat) + 1, np.int64)
    np.add.at(dropped, first + runs[:, 0] + runs[:, 2], 1)
    np.add.at(dropped, first + runs[:, 0] + runs[:, 1], -1)
    stays = np.cumsum(dropped)[:-1] == 0
    offsets = np.r_[0, np.cumsum(stays)][np.r_[0, ends]].astype(np.int32)
    collapsed = pc.binary_join(pa.ListArray.from_arrays(offsets, flat.filter(pa.array(stays))), " ")
    listed = pa.ListArray.from_arrays(
        np.r_[0, np.cumsum(np.bincount(text, minlength=len(texts)))].astype(np.int32),
        pa.StructArray.from_arrays([pa.array(runs[:, i]) for i in range(3)], ["start", "length", "period"]))
    return pa.StructArray.from_arrays([pa.array(counts), listed, collapsed], ["n_words", "runs", "collapsed"])


def periodic_runs(text: Column) -> Column:
    """The periodic runs of a text and the text with each run cut to its first period.

    Gives ``n_words``, ``runs`` (``start`` as a word number from 0, ``length``
    and ``period`` in words; by start, then period) and ``collapsed``, the
    remaining words joined by single spaces.  A word goes if any run holds it
    after that run's first period.  Words are parts without ASCII white space.
    A null or empty text has no words and no runs.
    """
    return arrays_udf(_texts_runs, RUNS)(text)


def document_runs(docs: DataFrame) -> DataFrame:
    """``doc_id``, the number of runs, the longest one and digests of all runs and of the collapsed text.

    Of equally long runs the one that starts first counts, then the one of
    the shorter period; ``exponent_milli`` is a thousand times its length in
    periods, rounded down.  A text without runs has nulls there.
    """
    found = docs.select("doc_id", periodic_runs(F.col("text")).alias("found")).select("doc_id", "found.*")
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"], -r["start"], -r["period"])))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", *[r[c].cast("string") for c in ("start", "length", "period")]), F.lit("\n")))
    return found.withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("bigint").alias("n_runs"),
        (-F.col("longest.col2")).alias("start"), F.col("longest.length").alias("length"), (-F.col("longest.col3")).alias("period"),
        F.expr("1000 * longest.length div -longest.col3").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
