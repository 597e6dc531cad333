"""Jobs that change stored tables: what changes, what stays, and that a second call changes nothing."""

from __future__ import annotations

import datetime as dt
import tempfile
import uuid

import pytest
from pyspark.sql import functions as F

from ledgerlens.operators.joins import AssignmentError
from ledgerlens.plans import upkeep
from ledgerlens.plans.common import LedgerTables
from ledgerlens.sources.tables import overwrite_table
from tests.conftest import assert_same_rows, duck, normalized_rows, tables_dir


@pytest.fixture
def table(spark):
    """A fresh catalog table from a DataFrame; dropped after the test."""
    names = []

    def make(df):
        names.append(f"upkeep_{uuid.uuid4().hex}")
        overwrite_table(df, names[-1])
        return names[-1]

    yield make
    for name in names:
        spark.sql(f"DROP TABLE {name}")


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_ledger_and_archive_hold_every_line_once(spark, table, scale):
    t, archive = LedgerTables(spark, tables_dir(scale)), tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/archive"
    ledger = table(t.journal_lines)
    assert_same_rows(upkeep.replace_redelivered_files(spark, ledger, t.source_files, archive), duck(scale),
                     upkeep.REPLACE_REDELIVERED_FILES_SQL)

    def rows():
        both = spark.table(ledger).unionByName(spark.read.parquet(archive).select(*t.journal_lines.columns))
        return normalized_rows(both.collect())

    assert spark.read.parquet(archive).count() > 0
    assert rows() == normalized_rows(t.journal_lines.collect())
    upkeep.replace_redelivered_files(spark, ledger, t.source_files, archive)
    assert rows() == normalized_rows(t.journal_lines.collect())


def test_latest_delivery_with_lines_wins(spark, table, monkeypatch):
    day = lambda d: dt.datetime(2025, 1, d)
    sources = spark.createDataFrame(
        [("a", "x", "f.csv", day(1)), ("b", "x", "f.csv", day(2)), ("c", "x", "f.csv", day(2)), ("d", "x", "f.csv", day(9)),
         ("e", "y", "f.csv", day(3)), ("g", "x", "F.csv", day(1))], "source_id string, analysis_id string, file_name string, uploaded_ts timestamp")
    lines = [(1, "a"), (2, "a"), (1, "b"), (1, "c"), (1, "c"), (1, "e"), (1, "g"), (5, "unlisted"), (6, None)]
    ledger = table(spark.createDataFrame(lines, "rowid bigint, source_id string"))
    archive = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/archive"

    def fail(*_):
        raise OSError("made up for the test: the job stops between archive and ledger")

    with monkeypatch.context() as patch:
        patch.setattr(upkeep, "switch_table", fail)
        with pytest.raises(OSError):
            upkeep.replace_redelivered_files(spark, ledger, sources, archive)
    left = upkeep.replace_redelivered_files(spark, ledger, sources, archive)
    assert normalized_rows(left.collect()) == normalized_rows(lines[3:])
    replaced = spark.read.parquet(archive).select("rowid", "source_id", "replaced_by").collect()
    assert sorted(map(tuple, replaced)) == [(1, "a", "c"), (1, "b", "c"), (2, "a", "c")]
    # A later delivery of the same file replaces the one that replaced the others.
    spark.createDataFrame([(7, "d")], "rowid bigint, source_id string").write.insertInto(ledger)
    left = upkeep.replace_redelivered_files(spark, ledger, sources, archive)
    assert normalized_rows(left.collect()) == normalized_rows([*lines[5:], (7, "d")])
    assert spark.read.parquet(archive).count() == 5


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_stranded_tasks_move_once(spark, table, scale):
    t = LedgerTables(spark, tables_dir(scale))
    tasks, routing = table(t.review_tasks), t.routing.filter("rule_set = 'default'")
    moves = upkeep.reassign_stranded_tasks(spark, tasks, t.result_lines, routing, t.reviewers)
    assert assert_same_rows(moves, duck(scale), upkeep.REASSIGN_STRANDED_TASKS_SQL) > 0
    moved = moves.filter("new_assigned_id is not null").select("task_id", "new_assigned_id")
    assert moved.count() > 0
    expected = t.review_tasks.join(moved, "task_id", "left").withColumn(
        "assigned_id", F.coalesce("new_assigned_id", "assigned_id")).select(*t.review_tasks.columns)
    after = normalized_rows(spark.table(tasks).collect())
    assert after == normalized_rows(expected.collect())
    again = upkeep.reassign_stranded_tasks(spark, tasks, t.result_lines, routing, t.reviewers)
    assert again.filter("new_assigned_id is not null").count() == 0
    assert again.count() == moves.count() - moved.count()
    assert normalized_rows(spark.table(tasks).collect()) == after


def test_no_task_moves_when_routing_has_a_gap(spark, table):
    t = LedgerTables(spark, tables_dir())
    tasks = table(t.review_tasks)
    with pytest.raises(AssignmentError, match="@"):
        upkeep.reassign_stranded_tasks(spark, tasks, t.result_lines, t.routing.filter("rule_set = 'legacy'"), t.reviewers)
    with pytest.raises(AssignmentError, match="company_code"):
        upkeep.reassign_stranded_tasks(spark, tasks, t.result_lines, t.routing.filter("rule_set = 'default'").limit(1), t.reviewers)
    assert normalized_rows(spark.table(tasks).collect()) == normalized_rows(t.review_tasks.collect())
