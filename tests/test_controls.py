"""Control tests against rows written by hand; all people and amounts are made up."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from ledgerlens.plans import controls

LINE = "source_id string, txid bigint, company_code string, account string, currency string, amount decimal(18,2), entered_by string, entry_ts timestamp"


def at(day: int, month: int = 3) -> dt.datetime:
    return dt.datetime(2025, month, day, 12, tzinfo=dt.timezone.utc)


def save(spark, folder, lines, **tables):
    spark.createDataFrame([(s, t, c, a, u, Decimal(x) if x is not None else None, e, d) for s, t, c, a, u, x, e, d in lines],
                          LINE).write.parquet(f"{folder}/journal_lines.parquet")
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def test_postings_just_below_a_limit(spark, tmp_path):
    lines = [("f", 1, "1", "a", "usd ", 95, "ann", at(1)), ("g", 1, "1", "a", "usd ", 95, "ann", at(1)), ("f", 2, "1", "a", "USD", 90, "ann", at(1)),
             ("f", 3, "1", "a", "USD", 100, "ann", at(1)), ("f", 4, "1", "a", "USD", 95, "ann", at(2)), ("f", 5, "1", "a", "USD", 95, "bob", at(1))]
    folder = save(spark, tmp_path, lines, approval_limits=([("ann", "USD", Decimal(100))], "entered_by string, currency string, limit_amount decimal(18,2)"))
    assert [tuple(r) for r in controls.threshold_splitting(spark, folder).collect()] == [
        ("ann", dt.date(2025, 3, 1), "USD", Decimal(100), 2, Decimal(185), [1, 2])]


def test_who_approved(spark, tmp_path):
    lines = [("f", t, "1", "a", "USD", 1, "Ann ", at(1)) for t in (1, 2, 3)]
    folder = save(spark, tmp_path, lines, journal_approvals=([(1, "ANN", at(1)), (2, "bob", at(1)), (9, "bob", at(1))], "txid bigint, approved_by string, approved_ts timestamp"))
    assert sorted(tuple(r) for r in controls.segregation_of_duties(spark, folder).collect()) == [
        (1, "self_approved", ["ann"], ["ann"]), (3, "not_approved", ["ann"], [])]


def test_reversals(spark, tmp_path):
    def entry(txid, sign, when, account="b", currency=None):
        return [("f", txid, "1", "a", currency, 5 * sign, "ann", when), ("f", txid, "1", account, currency, -5 * sign, "ann", when)]

    lines = [*entry(1, 1, at(30)), *entry(2, -1, at(1, 4)), *entry(3, -1, at(2, 4)), *entry(4, 1, at(30), "c"), *entry(5, 1, at(3, 4)),
             ("f", 6, "1", "a", "USD", None, "ann", at(1))]
    found = sorted((r["txid"], r["reversed_by"], r["next_month"]) for r in controls.reversed_transactions(spark, save(spark, tmp_path, lines)).collect())
    assert found == [(1, 2, True), (2, 5, False), (3, 5, False)]
