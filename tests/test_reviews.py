"""Reviews across runs, and suggested account categories."""

from __future__ import annotations

import os
import tempfile
import uuid

import pytest

from ledgerlens.operators.joins import AssignmentError
from ledgerlens.plans import account_mapping, reviews
from ledgerlens.plans.common import LedgerTables
from ledgerlens.plans.tasks import routing_rules
from ledgerlens.sources.tables import overwrite_table
from tests.conftest import assert_same_rows, duck, tables_dir


def scratch() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_scoring_and_assigning_again_adds_nothing(spark, scale):
    root, t = scratch(), LedgerTables(spark, tables_dir(scale))
    tasks = reviews.score_and_assign_reviews(spark, tables_dir(scale), root)
    assert assert_same_rows(tasks.drop("analysis_result_id"), duck(scale), reviews.ASSIGNED_REVIEWS_SQL) > 0
    recorded = spark.read.parquet(f"{root}/runs")
    assert recorded.join(t.analysis_runs.withColumnRenamed("completed_ts", "old"), "analysis_id").filter("completed_ts <= old").isEmpty()
    again = reviews.assign_latest(spark.read.parquet(f"{root}/lines"), recorded, routing_rules(t.routing, "default"), t.reviewers, f"{root}/tasks")
    assert again.count() == 0 and spark.read.parquet(f"{root}/tasks").count() == tasks.count()


def test_an_unresolved_address_stops_before_tasks_are_written(spark):
    root = scratch()
    with pytest.raises(AssignmentError):
        reviews.score_and_assign_reviews(spark, tables_dir(), root, rule_set="legacy")
    assert not os.path.exists(f"{root}/tasks")


def test_reviews_are_carried_forward_once(spark):
    table = f"{scratch()}/tasks"
    assert reviews.carry_forward_reviews(spark, tables_dir(), table).count() > 0
    assert reviews.carry_forward_reviews(spark, tables_dir(), table).count() == 0


def test_review_status_replaces_the_whole_table(spark):
    t, names = LedgerTables(spark, tables_dir()), [f"t_{uuid.uuid4().hex}" for _ in range(4)]
    for name, table in zip(names, (t.result_lines, t.analysis_runs, t.review_tasks)):
        table.createOrReplaceTempView(name)
    overwrite_table(spark.createDataFrame([(1, "old")], "a int, b string"), names[3], path=f"{scratch()}/status")
    assert_same_rows(reviews.publish_review_status(spark, *names), duck(), reviews.REVIEW_STATUS_SQL)


def test_category_suggestions(spark):
    chart = {"1001": "Cash", "1002": "Cash", "1010": "Cash", "1101": "Stock", "1102": "Stock", "1103": "Cash", "20": "Debt"}

    def suggest(chart, accounts):
        learned = spark.createDataFrame(list(chart.items()), "account string, category string")
        wanted = spark.createDataFrame([(a,) for a in accounts], "account string").join(learned, "account", "left")
        return {r["account"]: r for r in account_mapping.suggest_categories(wanted, learned).collect()}

    found = suggest(chart, [*chart, " 20", "20-A", "1105", "9", ""])
    assert {a: found[a]["suggestion"] for a in [" 20", "20-A", "1105", "9", ""]} == {
        " 20": "Debt", "20-A": "Debt", "1105": "Stock", "9": "Cash", "": "Cash"}
    assert found["1103"]["suggestion"] == "Stock" and found["20"]["suggestion"] == "Cash"
    assert all(0 < r["confidence"] < 1 for r in found.values())
    for account in chart:
        assert suggest(chart | {account: "Other"}, [account])[account]["suggestion"] == found[account]["suggestion"]
    nothing = suggest({}, ["1"])["1"]
    assert nothing["suggestion"] is None and nothing["confidence"] == 0


def test_suggestions_for_verified_accounts_are_right(spark):
    found = account_mapping.suggest_account_mappings(spark, tables_dir()).join(
        LedgerTables(spark, tables_dir()).accounts.select("account", "category"), "account", "left").collect()
    tested = [r for r in found if r["verified"]]
    right = sum(r["suggestion"] == r["category"] for r in tested) / len(tested)
    assert right >= 0.9 and abs(sum(r["confidence"] for r in tested) / len(tested) - right) < 0.1
    assert len(found) > len(tested)
