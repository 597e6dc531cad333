"""Best matches against comparing every pair."""

from __future__ import annotations

import numpy as np
import pytest

from ledgerlens.llm.metric_tree import best_matches


def expected(rows: list[tuple], k: int) -> list[tuple]:
    rows = [(i, v) for i, v in rows if i is not None and v is not None and all(x is not None and np.isfinite(x) for x in v)]
    size = max(len(v) for _, v in rows)
    ids, found = np.array([i for i, _ in rows]), np.array([np.floor(256 * np.float32(v + [0.0] * (size - len(v))).astype(float)) for _, v in rows])
    out = []
    for i in np.flatnonzero(ids % 10 == 0):
        scores = found @ found[i]
        best = [j for j in np.lexsort((ids, -scores)) if ids[j] != ids[i]][:k]
        out += [(int(ids[i]), rank, int(ids[j]), int(scores[j])) for rank, j in enumerate(best, 1)]
    return sorted(out)


@pytest.mark.parametrize("limits", [{}, {"tree_rows": 150, "block_rows": 7}])
def test_matches_equal_brute_force(spark, limits):
    draw = np.random.default_rng(3)
    centres = draw.normal(size=(6, 8))
    vectors = (centres[draw.integers(6, size=900)] + 0.2 * draw.normal(size=(900, 8))).tolist()
    vectors[300:700] = [vectors[300]] * 400  # a large group of equal vectors, whose scores tie
    odd = [(1000, None), (1010, [1.0, None]), (1020, [float("nan")]), (1030, [float("inf")] * 8), (1040, []), (1050, [0.5, -2.0]), (None, [1.0])]
    rows = [*enumerate(vectors), *odd]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>").repartition(4)
    found = best_matches(table, table.filter("vec_id % 10 = 0"), **limits)
    assert sorted(map(tuple, found.collect())) == expected(rows, 5)


def test_few_and_no_vectors(spark):
    table = spark.createDataFrame([(0, [1.0]), (10, [2.0]), (11, [3.0])], "vec_id bigint, embedding array<float>")
    found = best_matches(table, table.filter("vec_id % 10 = 0"))
    assert sorted(map(tuple, found.collect())) == [
        (0, 1, 11, 256 * 768), (0, 2, 10, 256 * 512), (10, 1, 11, 512 * 768), (10, 2, 0, 512 * 256)]
    assert best_matches(table.limit(0), table).count() == best_matches(table, table.limit(0)).count() == 0
    alone = table.filter("vec_id = 0")
    assert best_matches(alone, alone).count() == 0
