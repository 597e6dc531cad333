"""Queries over exported scoring results (``result_lines``) and runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.dates import text_date_window
from ledgerlens.functions.links import link_host, linked_result_id, result_link
from ledgerlens.functions.risk import risk_percent as risk_percent_expr
from ledgerlens.operators import aggregations as agg
from ledgerlens.operators import joins, ordered
from ledgerlens.operators.filters import filter_by_spec, filter_risk
from ledgerlens.plans.common import DEFAULT_RUN_SQL, LATEST_RUNS_SQL, LedgerTables, default_run, ymd_sql

DEFAULT_HOST = "review.ledgerco.example"
DEFAULT_WINDOW = ("2025-04-01", "2025-06-01")


def lines_at_or_above_risk(spark: SparkSession, tables_dir: str, threshold: int = 3000) -> DataFrame:
    """Result lines with ``risk >= threshold``; 3000 means 30% and 0 keeps every line."""
    return filter_risk(LedgerTables(spark, tables_dir).result_lines, threshold)


def lines_in_date_window(spark: SparkSession, tables_dir: str, start: str = DEFAULT_WINDOW[0],
                         end: str = DEFAULT_WINDOW[1]) -> DataFrame:
    """Result lines whose text effective date, read as a date, lies in ``[start, end)``."""
    results = LedgerTables(spark, tables_dir).result_lines
    return results.filter(text_date_window("effective_date", start, end))


def filter_results_by_spec(spark: SparkSession, tables_dir: str, query: dict | None = None,
                           run: str | None = None) -> DataFrame:
    """Result lines matching a query dictionary; dates compare as dates.

    The default query asks for run ``run`` (default: the newest completed
    run with results), company ``00123``, risk of at least 1500 and an
    effective date in the first half of 2025.
    """
    t = LedgerTables(spark, tables_dir)
    if query is None:
        query = {
            "analysis_result_id": default_run(t, run), "company_code": "00123", "risk": {"$gte": 1500},
            "effective_date": {"$gte": "2025-01-01", "$lt": "2025-07-01"},
        }
    return filter_by_spec(t.result_lines, query, date_text_fields=("effective_date", "posted_date"))


def risk_percent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored risk shown as a percentage with two decimals."""
    results = LedgerTables(spark, tables_dir).result_lines
    return results.select("analysis_result_id", "rowid", "risk", risk_percent_expr("risk").alias("risk_pct"))


def latest_result_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Result lines of each analysis's most recent completed run."""
    t = LedgerTables(spark, tables_dir)
    return ordered.latest_result_lines(t.result_lines, t.analysis_runs)


def rollup_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transaction results per run: highest risk, lines, net amount, earliest date."""
    return agg.rollup_transactions(LedgerTables(spark, tables_dir).result_lines)


def risk_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and amounts of the latest runs per company and ten-point risk band."""
    t = LedgerTables(spark, tables_dir)
    return agg.risk_overview(ordered.latest_result_lines(t.result_lines, t.analysis_runs))


def risk_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines, high-risk lines and mean risk per month of the latest runs."""
    t = LedgerTables(spark, tables_dir)
    return agg.risk_by_month(ordered.latest_result_lines(t.result_lines, t.analysis_runs))


def top_risk_transactions(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` riskiest transactions per company in the latest runs."""
    t = LedgerTables(spark, tables_dir)
    latest = ordered.latest_result_lines(t.result_lines, t.analysis_runs)
    tx_risk = latest.groupBy("analysis_result_id", "txid").agg(F.max("risk").alias("risk"))
    tx_company = latest.select("analysis_result_id", "txid", "company_code").distinct()
    tx = tx_company.join(tx_risk, ["analysis_result_id", "txid"])
    top = ordered.top_k_per_group(
        tx, "company_code", [F.col("risk").desc(), F.col("txid").asc(), F.col("analysis_result_id").asc()], k)
    return top.select("company_code", F.col("rank").cast("int").alias("rank"), "analysis_result_id", "txid", "risk")


def result_run_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line-by-line comparison of each analysis's latest and previous run."""
    t = LedgerTables(spark, tables_dir)
    return ordered.compare_runs(t.result_lines, t.analysis_runs)


def parse_result_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Host and linked result id of every run's result link."""
    runs = LedgerTables(spark, tables_dir).analysis_runs
    return runs.select("analysis_result_id", link_host("result_url").alias("host"),
                       linked_result_id("result_url").alias("linked_result_id"))


def build_result_links(spark: SparkSession, tables_dir: str, host: str = DEFAULT_HOST,
                       organization: str | None = None) -> DataFrame:
    """Risk-overview link of every completed run.

    Without ``organization`` it is that of the run's engagement: the one in
    the run's own stored link, else the smallest in the links of other runs of
    the same engagement.  Without either the link is null.
    """
    runs = LedgerTables(spark, tables_dir).analysis_runs
    own = F.nullif(F.regexp_extract(F.try_parse_url("result_url", F.lit("PATH")), r"/organization/([^/]+)", 1), F.lit(""))
    named = runs.withColumn("own", own)
    by_engagement = named.groupBy("engagement_id").agg(F.min("own").alias("shared"))
    owner = F.coalesce(F.lit(organization), "own", "shared")
    link = F.when(owner.isNotNull(), result_link(F.lit(host), owner, F.col("engagement_id"), F.col("analysis_result_id")))
    return named.filter("status = 'COMPLETED'").join(joins.broadcast_if_small(by_engagement), "engagement_id", "left").select(
        "analysis_result_id", link.alias("link"))


def unmapped_routing_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per routing rule set, company codes of the latest results it cannot route.

    Codes are counted first (one row per code); each code's rule sets are
    gathered from the small routing table, and the missing ones are the
    difference with the list of all rule sets.
    """
    t = LedgerTables(spark, tables_dir)
    codes = ordered.latest_result_lines(t.result_lines, t.analysis_runs).groupBy("company_code").agg(
        F.count(F.lit(1)).alias("n_lines"))
    routing = t.routing.select("rule_set", "company_code").distinct()
    all_sets = sorted(r["rule_set"] for r in routing.select("rule_set").distinct().collect())
    covered = routing.groupBy("company_code").agg(F.collect_set("rule_set").alias("_sets"))
    joined = codes.join(joins.broadcast_if_small(covered), codes["company_code"].eqNullSafe(covered["company_code"]), "left").drop(covered["company_code"])
    missing = F.array_except(F.array(*[F.lit(s) for s in all_sets]) if all_sets else F.array().cast("array<string>"),
                             F.coalesce(F.col("_sets"), F.array().cast("array<string>")))
    return joined.select(F.explode(missing).alias("rule_set"), "company_code", "n_lines")


# Reference SQL (DuckDB) for the jobs above; see ``ledgerlens.plans.common``.

LATEST_LINES_SQL = f"""
SELECT r.*, l.analysis_id FROM result_lines r JOIN ({LATEST_RUNS_SQL}) l
ON l.analysis_result_id = r.analysis_result_id
"""

LINES_AT_OR_ABOVE_RISK_SQL = "SELECT * FROM result_lines WHERE risk >= 3000"

LINES_IN_DATE_WINDOW_SQL = f"""
SELECT * FROM result_lines
WHERE {ymd_sql('effective_date')} >= DATE '2025-04-01' AND {ymd_sql('effective_date')} < DATE '2025-06-01'
"""

FILTER_RESULTS_BY_SPEC_SQL = f"""
SELECT * FROM result_lines
WHERE analysis_result_id = {DEFAULT_RUN_SQL} AND company_code = '00123' AND risk >= 1500
  AND {ymd_sql('effective_date')} >= DATE '2025-01-01' AND {ymd_sql('effective_date')} < DATE '2025-07-01'
"""

RISK_PERCENT_SQL = """
SELECT analysis_result_id, rowid, risk, CAST(CAST(risk AS DECIMAL(10,0)) / 100 AS DECIMAL(5,2)) AS risk_pct
FROM result_lines
"""

LATEST_RESULT_LINES_SQL = LATEST_LINES_SQL

ROLLUP_TRANSACTIONS_SQL = f"""
SELECT analysis_result_id, txid, max(risk) AS risk, count(*) AS n_lines,
       CAST(sum(amount) AS DECIMAL(28,2)) AS net_amount, min({ymd_sql('effective_date')}) AS effective_date
FROM result_lines GROUP BY 1, 2
"""

RISK_OVERVIEW_SQL = f"""
SELECT analysis_result_id, company_code, CAST(least(risk // 1000, 9) AS INTEGER) AS risk_band, count(*) AS n_lines,
       CAST(sum(amount) AS DECIMAL(28,2)) AS net_amount, CAST(sum(abs(amount)) AS DECIMAL(28,2)) AS gross_amount
FROM ({LATEST_LINES_SQL}) GROUP BY 1, 2, 3
"""

RISK_BY_MONTH_SQL = f"""
SELECT analysis_result_id, strftime({ymd_sql('effective_date')}, '%Y-%m') AS month, count(*) AS n_lines,
       count(*) FILTER (WHERE risk >= 3000) AS n_high, avg(CAST(risk AS DOUBLE)) AS mean_risk
FROM ({LATEST_LINES_SQL}) GROUP BY 1, 2
"""

TOP_RISK_TRANSACTIONS_SQL = f"""
WITH l AS ({LATEST_LINES_SQL}),
tx AS (SELECT analysis_result_id, txid, max(risk) AS risk FROM l GROUP BY 1, 2),
tc AS (SELECT DISTINCT l.analysis_result_id, l.txid, l.company_code, tx.risk FROM l
       JOIN tx ON tx.analysis_result_id = l.analysis_result_id AND tx.txid = l.txid),
rk AS (SELECT *, row_number() OVER (PARTITION BY company_code ORDER BY risk DESC, txid, analysis_result_id) AS rank
       FROM tc)
SELECT company_code, CAST(rank AS INTEGER) AS rank, analysis_result_id, txid, risk FROM rk WHERE rank <= 10
"""

RESULT_RUN_COMPARISON_SQL = """
WITH ranked AS (
  SELECT analysis_id, analysis_result_id,
         row_number() OVER (PARTITION BY analysis_id ORDER BY completed_ts DESC, analysis_result_id DESC) AS rk
  FROM analysis_runs WHERE status = 'COMPLETED' AND completed_ts IS NOT NULL),
pairs AS (SELECT a.analysis_id, a.analysis_result_id AS latest_id, b.analysis_result_id AS previous_id
          FROM ranked a JOIN ranked b ON a.analysis_id = b.analysis_id AND a.rk = 1 AND b.rk = 2),
bef AS (SELECT p.analysis_id, r.rowid, r.risk FROM result_lines r JOIN pairs p ON r.analysis_result_id = p.previous_id),
aft AS (SELECT p.analysis_id, r.rowid, r.risk FROM result_lines r JOIN pairs p ON r.analysis_result_id = p.latest_id)
SELECT coalesce(bef.analysis_id, aft.analysis_id) AS analysis_id, coalesce(bef.rowid, aft.rowid) AS rowid,
       bef.risk AS risk_before, aft.risk AS risk_after,
       CASE WHEN bef.risk IS NULL THEN 'added' WHEN aft.risk IS NULL THEN 'removed'
            WHEN aft.risk > bef.risk THEN 'up' WHEN aft.risk < bef.risk THEN 'down' ELSE 'same' END AS change
FROM bef FULL OUTER JOIN aft ON bef.analysis_id = aft.analysis_id AND bef.rowid = aft.rowid
"""

PARSE_RESULT_LINKS_SQL = """
WITH u AS (
  SELECT analysis_result_id, result_url,
         regexp_matches(result_url, '^(?i)https?://[^/?#]+') AS web,
         regexp_extract(result_url, '^(?i)https?://[^/?#]*([^?#]*)', 1) AS path
  FROM analysis_runs),
s AS (SELECT *, string_split(path, '/') AS seg FROM u)
SELECT analysis_result_id,
       CASE WHEN web THEN lower(regexp_extract(result_url, '^(?i)https?://(?:[^/?#@]*@)?([^/?#:]+)', 1)) END AS host,
       CASE WHEN web AND list_position(seg, 'analysis') > 0
            THEN nullif(seg[list_position(seg, 'analysis') + 1], '') END AS linked_result_id
FROM s
"""

BUILD_RESULT_LINKS_SQL = """
WITH o AS (SELECT *, nullif(regexp_extract(result_url, '^[^?#]*/organization/([^/?#]+)', 1), '') AS own FROM analysis_runs)
SELECT analysis_result_id,
       'https://review.ledgerco.example/app/organization/'
       || coalesce(own, (SELECT min(p.own) FROM o p WHERE p.engagement_id = o.engagement_id))
       || '/engagement/' || engagement_id || '/analysis/' || analysis_result_id || '/analyze/risk-overview' AS link
FROM o WHERE status = 'COMPLETED'
"""

UNMAPPED_ROUTING_VALUES_SQL = f"""
WITH codes AS (SELECT company_code, count(*) AS n_lines FROM ({LATEST_LINES_SQL}) GROUP BY 1),
sets AS (SELECT DISTINCT rule_set FROM routing)
SELECT s.rule_set, c.company_code, c.n_lines FROM codes c, sets s
WHERE NOT EXISTS (SELECT 1 FROM routing r WHERE r.rule_set = s.rule_set AND r.company_code = c.company_code)
"""
