"""Operators on small hand-made tables, against brute-force Python where the rule is not SQL."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from ledgerlens.operators import graph, joins, ordered
from ledgerlens.operators.filters import filter_by_spec, filter_date_range, filter_risk, keyword_filter
from ledgerlens.plans.ledger_reports import with_row_keys


def test_filter_risk_is_inclusive_and_monotone(spark):
    df = spark.createDataFrame([(2999,), (3000,), (3001,), (0,), (10000,)], "risk int")
    assert sorted(r[0] for r in filter_risk(df, 3000).collect()) == [3000, 3001, 10000]
    counts = [filter_risk(df, t).count() for t in (0, 1, 2999, 3000, 3001, 10000, 10001)]
    assert counts == sorted(counts, reverse=True) and counts[0] == 5


def test_date_range_is_half_open(spark):
    df = spark.createDataFrame([(dt.date(2025, 4, 1),), (dt.date(2025, 5, 31),), (dt.date(2025, 6, 1),), (None,)],
                               "d date")
    got = sorted(r[0] for r in filter_date_range(df, "d", dt.date(2025, 4, 1), dt.date(2025, 6, 1)).collect())
    assert got == [dt.date(2025, 4, 1), dt.date(2025, 5, 31)]


def _results(spark):
    return spark.createDataFrame(
        [("r1", 1, 1500, "2025-01-01", "00123"), ("r1", 2, 1499, "2025-03-01", "00123"),
         ("r1", 3, 2000, "2025-07-01", "00123"), ("r1", 4, 2000, "2025-02-01", "123"),
         ("r2", 5, 9000, "2025-02-01", "00123"), ("r1", 6, 2000, "2025-6-30", "00123")],
        "analysis_result_id string, rowid long, risk int, effective_date string, company_code string")


def test_filter_by_spec_ands_conditions_and_compares_codes_as_text(spark):
    q = {"analysis_result_id": "r1", "company_code": "00123", "risk": {"$gte": 1500},
         "effective_date": {"$gte": "2025-01-01", "$lt": "2025-07-01"}}
    got = sorted(r["rowid"] for r in filter_by_spec(_results(spark), q, date_text_fields=["effective_date"]).collect())
    assert got == [1, 6]


def test_filter_by_spec_empty_and_errors(spark):
    df = _results(spark)
    assert filter_by_spec(df, {}).count() == df.count()
    with pytest.raises(ValueError, match="operator"):
        filter_by_spec(df, {"risk": {"$gt": 1}})
    with pytest.raises(ValueError, match="field"):
        filter_by_spec(df, {"nope": 1})


def test_keyword_filter_ignores_case_but_not_spaces(spark):
    # Made-up memo texts.
    df = spark.createDataFrame([("Office in ZÜRICH",), ("zürich",), (None,), ("zu rich",), (" Zürich ",)], "memo string")
    assert keyword_filter(df, "Zürich", ["memo"]).count() == 3
    assert keyword_filter(df, " zürich ", ["memo"]).count() == 1


def test_resolve_assignees_names_unmatched_and_ambiguous_addresses(spark):
    # Made-up addresses.
    routing = spark.createDataFrame([("100", "a@x.example"), ("200", "b@x.example"), ("300", "c@x.example"),
                                     ("100", "a@x.example")], "company_code string, email string")
    users = spark.createDataFrame([("u1", "a@x.example"), ("u2", "b@x.example"), ("u3", "b@x.example"),
                                   ("u4", "C@x.example")], "id string, email string")
    with pytest.raises(joins.AssignmentError) as err:
        joins.resolve_assignees(routing, users)
    assert "b@x.example" in str(err.value) and "c@x.example" in str(err.value)
    ok = joins.resolve_assignees(routing.filter("company_code = '100'"), users).collect()
    assert [(r["company_code"], r["assigned_id"]) for r in ok] == [("100", "u1")]


def test_route_rows_fails_on_unmapped_or_null_codes(spark):
    assignees = spark.createDataFrame([("00123", "u1")], "company_code string, assigned_id string")
    good = spark.createDataFrame([(1, "00123")], "rowid long, company_code string")
    assert joins.route_rows(good, "company_code", assignees).collect()[0]["assigned_id"] == "u1"
    for code in ("123", None):
        bad = spark.createDataFrame([(1, "00123"), (2, code)], "rowid long, company_code string")
        with pytest.raises(joins.AssignmentError):
            joins.route_rows(bad, "company_code", assignees)


def test_new_tasks_key_ignores_status_and_respects_run(spark):
    tasks = spark.createDataFrame([("a", "r1", 1, 10, "RESOLVED"), ("a", "r1", None, 11, "OPEN")],
                                  "analysis_id string, analysis_result_id string, transaction_id long, row_id long, "
                                  "status string")
    cands = spark.createDataFrame([("a", "r1", 1, 10), ("a", "r2", 1, 10), ("a", "r1", None, 11), ("a", "r1", 2, 12)],
                                  "analysis_id string, analysis_result_id string, txid long, rowid long")
    got = sorted((r["analysis_result_id"], r["rowid"]) for r in joins.new_tasks(
        cands, tasks, candidate_key=["analysis_id", "analysis_result_id", "txid", "rowid"]).collect())
    assert got == [("r1", 12), ("r2", 10)]


def test_task_outcomes_report_smallest_existing_id(spark):
    tasks = spark.createDataFrame([("t9", "a", "r1", 1, 10), ("t2", "a", "r1", 1, 10)],
                                  "task_id string, analysis_id string, analysis_result_id string, "
                                  "transaction_id long, row_id long")
    cands = spark.createDataFrame([("a", "r1", 1, 10), ("a", "r1", 1, 11)],
                                  "analysis_id string, analysis_result_id string, txid long, rowid long")
    rows = {r["rowid"]: r for r in joins.task_outcomes(
        cands, tasks, candidate_key=["analysis_id", "analysis_result_id", "txid", "rowid"]).collect()}
    assert (rows[10]["outcome"], rows[10]["task_id"]) == ("existing", "t2")
    assert rows[11]["outcome"] == "created" and rows[11]["task_id"].startswith("tsk-")


def test_assign_period_is_inclusive_at_both_ends(spark):
    periods = spark.createDataFrame([("a", 1, dt.date(2024, 1, 1), dt.date(2024, 12, 31))],
                                    "analysis_id string, period_id long, start_date date, end_date date")
    lines = spark.createDataFrame([("a", dt.date(2024, 1, 1)), ("a", dt.date(2024, 12, 31)),
                                   ("a", dt.date(2025, 1, 1)), ("a", None), ("b", dt.date(2024, 6, 1))],
                                  "analysis_id string, effective_date date")
    got = [(r["effective_date"], r["period_id"]) for r in joins.assign_period(lines, periods).collect()]
    assert sorted(got, key=str) == sorted([(dt.date(2024, 1, 1), 1), (dt.date(2024, 12, 31), 1),
                                           (dt.date(2025, 1, 1), None), (None, None),
                                           (dt.date(2024, 6, 1), None)], key=str)
    assert joins.outside_periods(lines, periods).count() == 3


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_sequence_gaps_match_brute_force(spark, seed):
    rnd = random.Random(seed)
    values = [rnd.randint(-50, 400) for _ in range(300)] + [None, None]
    df = spark.createDataFrame([(v,) for v in values], "txid long")
    got = sorted(tuple(r) for r in ordered.sequence_gaps(df, "txid", n_slices=rnd.choice([1, 3, 7])).collect())
    s = sorted({v for v in values if v is not None})
    want = sorted((a + 1, b - 1, b - a - 1) for a, b in zip(s, s[1:]) if b - a > 1)
    assert got == want


def _mus_brute(amounts, n, start):
    total = sum(abs(a) for a in amounts)
    points = [(Fraction(start) + k) * Fraction(total) / n for k in range(n)]
    out, c = [], Fraction(0)
    for a in amounts:
        lo, c = c, c + abs(Fraction(a))
        out.append(sum(1 for p in points if lo < p <= c))
    return out


@pytest.mark.parametrize("seed", [5, 6])
def test_monetary_unit_sample_matches_brute_force(spark, seed):
    rnd = random.Random(seed)
    amounts = [Decimal(rnd.choice([1, -1]) * rnd.randint(1, 500000)) / 100 for _ in range(200)]
    amounts[7] = Decimal("250000.00")
    rows = [(i, a) for i, a in enumerate(amounts)]
    df = spark.createDataFrame(rows + [(999, Decimal(0)), (1000, None)], "k long, amount decimal(18,2)")
    got = {r["k"]: r["hits"] for r in ordered.monetary_unit_sample(df, "amount", ["k"], n=37, start="0.5",
                                                                   n_slices=4).collect()}
    want = _mus_brute(amounts, 37, Fraction(1, 2))
    assert got == {i: h for i, h in enumerate(want) if h > 0}
    assert sum(got.values()) == 37
    interval = sum(abs(a) for a in amounts) / 37
    assert all(i in got for i, a in enumerate(amounts) if abs(a) >= interval)


def test_monetary_unit_sample_sorts_one_slice_in_a_task(spark):
    # Equal amounts and as many points as rows: every row is selected, so the result shows where each was sorted.
    rows = spark.range(1200).select(F.col("id").alias("k"), F.lit(Decimal("5.00")).cast("decimal(18,2)").alias("amount"))
    sample = ordered.monetary_unit_sample(rows, "amount", ["k"], n=1200, n_slices=12)
    sizes = [r["count"] for r in sample.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 1200 and len(sizes) == 12 and max(sizes) < 200


def test_number_copies_counts_every_copy_even_in_chunks(spark):
    rows = [("x", 1)] * 10 + [("y", 2)] * 2 + [("z", None)]
    df = spark.createDataFrame(rows, "a string, b int")
    got = sorted((r["a"], r["occurrence"]) for r in ordered.number_copies(df, chunk=3).collect())
    assert got == sorted([("x", i) for i in range(1, 11)] + [("y", 1), ("y", 2), ("z", 1)])


def test_row_keys_are_stable_across_partitionings(spark):
    ts = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    rows = [(None, "s1", 1, 1, ts, "m"), (None, "s1", 1, 1, ts, "m"), (None, "s2", 1, 1, ts, "m"), (7, "s1", 2, 1, ts, "")]
    df = spark.createDataFrame(rows, "rowid long, source_id string, txid long, line_no int, entry_ts timestamp, memo string")
    a = sorted(r["row_key"] for r in with_row_keys(df).collect())
    b = sorted(r["row_key"] for r in with_row_keys(df.repartition(3).orderBy(F.rand(3))).collect())
    assert a == b and len(set(a)) == 4 and "7" in a
    assert all(not k.isdigit() for k in a if k != "7")


def _components_brute(edges, vertices):
    parent = {v: v for v in vertices}

    def find(v):
        while parent[v] != v:
            parent[v] = parent[parent[v]]
            v = parent[v]
        return v
    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {v: find(v) for v in vertices}


def test_transaction_account_components_match_union_find(spark):
    rnd = random.Random(11)
    lines = [(rnd.randint(1, 60), f"{rnd.randint(1000, 1099)}", Decimal("1.00")) for _ in range(150)]
    df = spark.createDataFrame(lines, "txid long, account string, amount decimal(18,2)")
    got = {r["account"]: (r["component"], r["n_accounts"]) for r in graph.transaction_account_components(df).collect()}
    by_tx = {}
    for tx, acct, _ in lines:
        by_tx.setdefault(tx, set()).add(acct)
    edges = [(min(s), a) for s in by_tx.values() for a in s]
    comp = _components_brute(edges, {a for _, a, _ in lines})
    sizes = {}
    for c in comp.values():
        sizes[c] = sizes.get(c, 0) + 1
    assert got == {a: (c, sizes[c]) for a, c in comp.items()}


def test_account_pair_flows_match_brute_force(spark):
    rnd = random.Random(4)
    lines = [(rnd.randint(1, 20), f"A{rnd.randint(1, 6)}", Decimal(rnd.randint(-500, 500))) for _ in range(120)]
    lines.append((99, "A1", None))
    df = spark.createDataFrame(lines, "txid long, account string, amount decimal(18,2)")
    got = {(r[0], r[1]): (r[2], r[3]) for r in graph.account_pair_flows(df).collect()}
    want = {}
    for tx in {t for t, _, _ in lines}:
        rows = [(a, m) for t, a, m in lines if t == tx and m is not None]
        for d in {a for a, m in rows if m > 0}:
            pos = sum(m for a, m in rows if a == d and m > 0)
            for c in {a for a, m in rows if m < 0}:
                n, g = want.get((d, c), (0, Decimal(0)))
                want[(d, c)] = (n + 1, g + pos)
    assert got == want


def test_check_exactly_one_reports_zero_and_several(spark):
    parents = spark.createDataFrame([("a",), ("b",), ("c",)], "k string")
    children = spark.createDataFrame([("a",), ("b",), ("b",)], "k string")
    got = {r["k"]: r["n_matches"] for r in joins.check_exactly_one(parents, children, ["k"]).collect()}
    assert got == {"b": 2, "c": 0}


def test_filter_equals_ands_values(spark):
    from ledgerlens.operators.filters import filter_equals

    df = spark.createDataFrame([("x", 1), ("x", 2), ("y", 1)], "a string, b int")
    assert [tuple(r) for r in filter_equals(df, {"a": "x", "b": 1}).collect()] == [("x", 1)]
    assert filter_equals(df, {}).count() == 3


def test_keyword_filter_uses_searchable_flags(spark):
    from pyspark.sql import types as T

    schema = T.StructType([
        T.StructField("memo", T.StringType(), metadata={"keyword_search": True}),
        T.StructField("code", T.StringType(), metadata={"keyword_search": False}),
    ])
    # Made-up texts.
    df = spark.createDataFrame([("Alpha", "beta"), ("gamma", "ALPHA")], schema)
    assert [r["memo"] for r in keyword_filter(df, "alpha").collect()] == ["Alpha"]


@pytest.mark.parametrize("n_slices", [1, 7])
def test_rows_are_numbered_within_a_key_that_spans_slices(spark, n_slices):
    rows = [(key, i * 7 % 500) for key in ("large", None) for i in range(500)] + [("small", 3), ("small", None)]
    table = spark.createDataFrame(rows, "k string, v int").repartition(5)
    found = ordered.number_rows(table, "k", ["v"], "n", n_slices).collect()
    assert len(found) == len(rows)
    assert all(r["n"] == r["v"] + 1 for r in found if r["k"] != "small")
    assert {(r["v"], r["n"]) for r in found if r["k"] == "small"} == {(None, 1), (3, 2)}
