"""Jobs without exact reference SQL: estimates within their bounds, models, analysis runs, row keys."""

from __future__ import annotations

import datetime as dt
import decimal
import tempfile

import pytest
from pyspark.sql import functions as F

from ledgerlens.plans import analysis, ledger_reports, publish, results
from ledgerlens.plans.common import LedgerTables
from tests.conftest import duck, tables_dir


@pytest.fixture(scope="module")
def con():
    return duck("sf0.01")


def test_approx_distinct_within_five_percent(spark, con):
    got = {r["column_name"]: r for r in ledger_reports.approx_distinct_profile(spark, tables_dir()).collect()}
    cols = [c[0] for c in con.sql("DESCRIBE journal_lines").fetchall()]
    assert sorted(got) == sorted(cols)
    for c in cols:
        n, nulls, nd = con.sql(f'SELECT count(*), count(*) - count("{c}"), count(DISTINCT "{c}") FROM journal_lines').fetchall()[0]
        r = got[c]
        assert (r["n_rows"], r["n_nulls"]) == (n, nulls)
        assert abs(r["n_distinct_est"] - nd) <= 0.05 * nd
        assert (r["n_distinct_est"] == 0) == (nd == 0)


def test_approx_quantiles_rank_error_within_one_percent(spark, con):
    got = ledger_reports.approx_amount_quantiles(spark, tables_dir()).collect()
    values = {}
    for acct, amt in con.sql("SELECT account, abs(amount) FROM journal_lines WHERE amount IS NOT NULL").fetchall():
        values.setdefault(acct, []).append(amt)
    assert len(got) == len(values)
    for r in got:
        v = sorted(values[r["account"]])
        n = len(v)
        assert r["n"] == n
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            x = r[name]
            lo = sum(1 for y in v if y < x) + 1
            hi = sum(1 for y in v if y <= x)
            assert hi >= q * n - 0.01 * n - 1 and lo <= q * n + 0.01 * n + 1, (r["account"], name)


def test_describe_result_tables_counts(spark, con):
    rows = publish.describe_result_tables(spark, tables_dir()).collect()
    assert {(r["logical_name"]) for r in rows} == {"gl_journal_lines", "tasks"}
    for r in rows:
        table = "result_lines" if r["logical_name"] == "gl_journal_lines" else "review_tasks"
        n, nulls, nd = con.sql(f'SELECT count(*), count(*) - count("{r["field"]}"), count(DISTINCT "{r["field"]}") '
                               f"FROM {table}").fetchall()[0]
        assert (r["n_rows"], r["n_nulls"], r["n_distinct"]) == (n, nulls, nd), r["field"]
        assert r["keyword_search"] == (r["data_type"] == "string") and r["filter_only"] is False


def test_row_keys_on_the_ledger(spark, con):
    df = ledger_reports.assign_row_ids(spark, tables_dir())
    assert df.count() == con.sql("SELECT count(*) FROM journal_lines").fetchall()[0][0]
    with_id = df.filter(F.col("rowid").isNotNull())
    assert with_id.filter(F.col("row_key") != F.col("rowid").cast("string")).count() == 0
    derived = df.filter(F.col("rowid").isNull())
    assert derived.select("row_key").distinct().count() == derived.count()
    assert derived.filter(F.col("row_key").rlike("^[0-9]+$")).count() == 0
    copies = con.sql("SELECT (SELECT count(*) FROM journal_lines) - (SELECT count(*) FROM (SELECT DISTINCT * FROM journal_lines))").fetchall()[0][0]
    assert df.filter(F.col("occurrence") > 1).count() == copies


def test_analysis_blocks_on_unverified_accounts_and_writes_nothing(spark):
    t = LedgerTables(spark, tables_dir())
    first = t.source_files.agg(F.min("analysis_id")).collect()[0][0]
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/results"
    ledger = analysis.analysis_ledger(t.journal_lines, t.source_files, first)
    outcome = analysis.run_analysis(ledger, t.source_files, t.accounts, t.fiscal_periods, root)
    assert outcome.blocked and outcome.unverified.count() > 0 and outcome.lines is None
    import os
    assert not os.path.exists(root)
    report = outcome.validation.filter("blocking").collect()
    assert report and all(r["check"] == "unverified_account" for r in report)


def test_analysis_scores_verified_ledger_and_keeps_runs_apart(spark, con):
    t = LedgerTables(spark, tables_dir())
    verified = t.journal_lines.join(t.accounts.filter("verified").select("account"), "account", "left_semi")
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/results"
    one = analysis.run_analysis(verified, t.source_files, t.accounts, t.fiscal_periods, root)
    two = analysis.run_analysis(verified.filter("txid % 2 = 0"), t.source_files, t.accounts, t.fiscal_periods, root)
    assert not one.blocked and one.analysis_result_id != two.analysis_result_id
    assert one.lines.count() == verified.count()
    table = analysis.result_lines_table(spark, root)
    assert table.filter(F.col("analysis_result_id") == one.analysis_result_id).count() == verified.count()
    assert one.lines.filter((F.col("risk") < 0) | (F.col("risk") > 10000)).count() == 0
    tx = one.transactions
    assert tx.count() == verified.select("txid").distinct().count()


ANALYSIS_SQL = """
WITH a AS (SELECT min(analysis_id) AS id FROM source_files),
l AS (SELECT j.* FROM journal_lines j JOIN source_files s ON s.source_id = j.source_id
      JOIN accounts c ON c.account = j.account AND c.verified
      WHERE s.analysis_id = (SELECT id FROM a)),
st AS (SELECT account, count(*) AS n, sum(abs(amount)) AS t FROM l WHERE amount IS NOT NULL GROUP BY account)
SELECT l.rowid, l.txid, l.source_id, l.account, l.effective_date, l.amount,
       CAST(100 * (CASE WHEN dayofweek(l.effective_date) IN (0, 6) THEN 20 ELSE 0 END
                 + CASE WHEN l.effective_date = last_day(l.effective_date) THEN 20 ELSE 0 END
                 + CASE WHEN l.amount < 0 THEN 25 ELSE 0 END
                 + CASE WHEN 5 * abs(l.amount) * st.n > 9 * st.t THEN 35 ELSE 0 END) AS INTEGER) AS risk
FROM l LEFT JOIN st ON st.account = l.account
"""


def test_analysis_scores_equal_brute_force_over_the_analysed_ledger(spark, con):
    from tests.conftest import normalized_rows

    t = LedgerTables(spark, tables_dir())
    first = t.source_files.agg(F.min("analysis_id")).collect()[0][0]
    verified = t.journal_lines.join(t.accounts.filter("verified").select("account"), "account", "left_semi")
    ledger = analysis.analysis_ledger(verified, t.source_files, first)
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/results"
    outcome = analysis.run_analysis(ledger, t.source_files, t.accounts, t.fiscal_periods, root)
    got = outcome.lines.drop("analysis_result_id")
    assert normalized_rows(got.collect()) == normalized_rows(con.sql(ANALYSIS_SQL).fetchall())
    tx = outcome.transactions.drop("analysis_result_id").collect()
    want_tx = con.sql(f"""SELECT txid, max(risk), count(*), CAST(sum(amount) AS DECIMAL(28,2)), min(effective_date)
                         FROM ({ANALYSIS_SQL}) GROUP BY txid""").fetchall()
    assert normalized_rows(tx) == normalized_rows(want_tx)


def test_publish_and_export_failure_paths(spark):
    df = spark.createDataFrame([(1, 3000)], "rowid long, risk int")
    with pytest.raises(KeyError):
        publish.publish_results(df, 0, tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/t")
    with pytest.raises(ValueError, match="logical"):
        publish.export_table({"gl_journal_lines": df}, "nope", {})
    with pytest.raises(ValueError, match="operator"):
        publish.export_table({"gl_journal_lines": df}, "gl_journal_lines", {"risk": {"$lte": 1}})
    with pytest.raises(ValueError, match="fields"):
        publish.export_table({"gl_journal_lines": df}, "gl_journal_lines", {}, ["rowid", "nope"])


def test_result_links_name_the_organization_of_the_engagement(spark, tmp_path):
    stored = "https://h.example/app/organization/{}/engagement/e/analysis/r"
    rows = [("own", "e1", "COMPLETED", stored.format("b")), ("shared", "e1", "COMPLETED", None), ("failed", "e1", "FAILED", stored.format("a")),
            ("other", "e2", "COMPLETED", "not a link")]
    spark.createDataFrame(rows, "analysis_result_id string, engagement_id string, status string, result_url string").write.parquet(
        str(tmp_path / "analysis_runs.parquet"))
    links = {r[0]: r[1] for r in results.build_result_links(spark, str(tmp_path), "host").collect()}
    assert links == {"own": "https://host/app/organization/b/engagement/e1/analysis/own/analyze/risk-overview",
                     "shared": "https://host/app/organization/a/engagement/e1/analysis/shared/analyze/risk-overview", "other": None}


def test_result_links_are_null_without_a_stored_organization(spark, tmp_path):
    runs = LedgerTables(spark, tables_dir()).analysis_runs
    runs.withColumn("result_url", F.lit(None).cast("string")).write.parquet(str(tmp_path / "analysis_runs.parquet"))
    links = results.build_result_links(spark, str(tmp_path))
    assert links.count() > 0 and links.filter("link is not null").count() == 0
    named = results.build_result_links(spark, str(tmp_path), organization="acme")
    assert named.filter(~F.col("link").contains("/organization/acme/")).count() == 0


def test_results_are_published_as_a_catalog_table(spark):
    published = publish.publish_results_table(spark, tables_dir(), table="published_for_test")
    assert spark.table("published_for_test").count() == published.count() > 0
    again = publish.publish_results_table(spark, tables_dir(), threshold=5000, table="published_for_test")
    assert again.filter("risk < 5000").count() == 0 and dict(again.dtypes)["posted_date"] == "date"
