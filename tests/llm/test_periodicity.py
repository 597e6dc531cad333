"""Periodic runs against a search that tries every period."""

from __future__ import annotations

import hashlib
import random

import pytest

from ledgerlens.llm import periodicity


def expected_runs(words: list[str]) -> list[tuple[int, int, int]]:
    found = []
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            stretch = words[start:end + period]
            if len(stretch) >= max(6, 4 * period) and all(stretch[:-p] != stretch[p:] for p in range(1, period)):
                found.append((start, len(stretch), period))
            start = max(end, start + 1)
    return sorted(found, key=lambda run: (run[0], run[2]))


def made_up(draw: random.Random, n: int) -> list[str]:
    """Words of a small or large vocabulary, with some stretches made to repeat."""
    words = [str(draw.randrange(draw.choice([1, 2, 3, 10, 1000]))) for _ in range(n)]
    for _ in range(3 if n > 10 else 0):
        start, period = draw.randrange(n), draw.randrange(1, max(2, n // 5))
        for i in range(start + period, min(n, start + draw.randrange(n))):
            words[i] = words[i - period]
    return words


def test_runs_equal_brute_force(spark):
    draw = random.Random(5)
    texts = [made_up(draw, draw.choice([1, 5, 6, 20, 50, 200, 700])) for _ in range(200)]
    rows = [(i, " \n".join(words)) for i, words in enumerate(texts)] + [(900, None), (901, ""), (902, " \t\n"), (903, "é\x1cé")]
    docs = spark.createDataFrame([*rows, rows[3]], "doc_id bigint, text string").repartition(3)
    found = docs.select("doc_id", periodicity.periodic_runs(docs["text"]).alias("f")).select("doc_id", "f.*").collect()
    assert len(found) == len(rows) + 1
    for row in found:
        words = texts[row["doc_id"]] if row["doc_id"] < 900 else ["é\x1cé"] if row["doc_id"] == 903 else []
        runs = expected_runs(words)
        dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert [tuple(run) for run in row["runs"]] == runs
        assert row["n_words"] == len(words)
        assert row["collapsed"] == " ".join(w for i, w in enumerate(words) if i not in dropped)


def test_digests_and_longest_run(spark):
    docs = spark.createDataFrame([(1, "x " + "a b " * 4 + "y " * 8), (2, None)], "doc_id bigint, text string")
    one, none = sorted(periodicity.document_runs(docs).collect())
    assert one[1:6] == (2, 1, 8, 2, 4000)
    assert one["runs_sha256"] == hashlib.sha256(b"1,8,2\n9,8,1\n").hexdigest()
    assert one["collapsed_sha256"] == hashlib.sha256(b"x a b y").hexdigest()
    nothing = hashlib.sha256(b"").hexdigest()
    assert tuple(none) == (2, 0, None, None, None, None, nothing, nothing)
    assert periodicity.document_runs(docs.limit(0)).count() == 0


@pytest.mark.parametrize("text,n_runs", [("a " * 500_000, 1), ("a b c d e f g h i j k l " * 50_000, 1), ("a" * 1_000_000, 0), (" " * 1_000_000, 0)])
def test_very_long_texts(spark, text, n_runs):
    docs = spark.createDataFrame([(1, text)], "doc_id bigint, text string")
    assert periodicity.document_runs(docs).first()["n_runs"] == n_runs
