"""The standard journal-entry tests run together, and whether the results cover the ledger."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators.ordered import latest_result_lines
from ledgerlens.plans import controls, ledger_reports
from ledgerlens.plans.common import LATEST_RUNS_SQL, LedgerTables
from ledgerlens.session import work_path

TESTS = {job.__name__: job for job in (
    ledger_reports.weekend_entries, ledger_reports.off_hours_entries, ledger_reports.backdated_entries,
    ledger_reports.period_cutoff_entries, ledger_reports.round_amount_entries, ledger_reports.large_amount_vs_account_mean,
    ledger_reports.duplicate_line_candidates, ledger_reports.user_account_novelty, ledger_reports.rare_account_pairs,
    ledger_reports.transaction_balance_check, controls.segregation_of_duties, controls.reversed_transactions,
    controls.threshold_splitting,
)}


def run_journal_tests(spark: SparkSession, tables_dir: str, results_root: str | None = None) -> DataFrame:
    """For each transaction that fails a journal-entry test, the names of those it fails.

    The result is written to ``<results_root>/transactions`` and, with the
    number of transactions for each of ``TESTS``, 0 included, to
    ``<results_root>/summary``.
    """
    root = results_root or work_path(spark, "journal-tests")

    def failed(name: str) -> DataFrame:
        found = TESTS[name](spark, tables_dir)
        txid = F.explode("txids") if "txids" in found.columns else F.col("txid")
        return found.select(txid.alias("txid"), F.lit(name).alias("test"))

    tests = F.array_sort(F.collect_set("test"))
    every = reduce(DataFrame.unionByName, map(failed, TESTS)).groupBy("txid").agg(tests.alias("tests"))
    every.select("txid", F.size("tests").alias("n_tests"), "tests").write.mode("overwrite").parquet(f"{root}/transactions")
    result = spark.read.parquet(f"{root}/transactions")
    counts = result.select(F.explode("tests").alias("test")).groupBy("test").agg(F.count(F.lit(1)).alias("n_transactions"))
    names = spark.createDataFrame([(name,) for name in TESTS], "test string")
    names.join(counts, "test", "left").fillna(0).write.mode("overwrite").parquet(f"{root}/summary")
    return result


def reconcile_results_with_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions with lines that only the ledger or only the latest runs' results have.

    Lines match by transaction, account and amount, one to one.  Both sides
    are counted per such key in a single grouping, so no line is joined with
    another.  Ledger rows alike in all but their source count once.
    """
    t = LedgerTables(spark, tables_dir)
    key = ["txid", "account", "amount"]
    side = lambda lines, ledger: lines.select(*key, F.lit(int(ledger)).alias("ledger"))
    ledger = side(t.journal_lines.drop("source_id").distinct(), True)
    lines = ledger.unionByName(side(latest_result_lines(t.result_lines, t.analysis_runs), False))
    n_ledger = F.sum("ledger")
    counts = lines.groupBy(*key).agg(n_ledger.alias("n_ledger"), (F.count(F.lit(1)) - n_ledger).alias("n_results"))
    only = lambda a, b: F.greatest(F.col(a) - F.col(b), F.lit(0))
    unscored = only("n_ledger", "n_results")
    return counts.groupBy("txid").agg(
        F.sum("n_ledger").alias("n_ledger"), F.sum("n_results").alias("n_results"), F.sum(unscored).alias("n_unscored"),
        F.sum(only("n_results", "n_ledger")).alias("n_unknown"),
        F.sum(F.coalesce(F.abs("amount") * unscored, F.lit(0))).cast("decimal(28,2)").alias("unscored_amount"),
    ).filter("n_unscored > 0 or n_unknown > 0")


# Reference SQL (DuckDB) for the job above; see ``ledgerlens.plans.common``.

RECONCILE_RESULTS_WITH_LEDGER_SQL = f"""
WITH led AS (SELECT txid, account, amount, count(*) AS n FROM (SELECT DISTINCT * EXCLUDE (source_id) FROM journal_lines) GROUP BY ALL),
res AS (
  SELECT r.txid, r.account, r.amount, count(*) AS n FROM result_lines r
  JOIN ({LATEST_RUNS_SQL}) l ON l.analysis_result_id = r.analysis_result_id GROUP BY ALL),
b AS (
  SELECT coalesce(led.txid, res.txid) AS txid, led.amount, coalesce(led.n, 0) AS nl, coalesce(res.n, 0) AS nr
  FROM led FULL JOIN res ON led.txid = res.txid AND led.account = res.account AND led.amount IS NOT DISTINCT FROM res.amount)
SELECT txid, CAST(sum(nl) AS BIGINT) AS n_ledger, CAST(sum(nr) AS BIGINT) AS n_results,
       CAST(sum(greatest(nl - nr, 0)) AS BIGINT) AS n_unscored, CAST(sum(greatest(nr - nl, 0)) AS BIGINT) AS n_unknown,
       CAST(sum(coalesce(abs(amount), 0) * greatest(nl - nr, 0)) AS DECIMAL(28,2)) AS unscored_amount
FROM b GROUP BY txid HAVING sum(abs(nl - nr)) > 0
"""
