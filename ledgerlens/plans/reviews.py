"""Reviews across runs: from scoring to assigned tasks, carrying conclusions over, and learning from them.

Tasks are appended to a task table, each call in its own folder.  What a
table already holds is looked up first, so that repeating a call adds nothing.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.keys import task_id
from ledgerlens.operators import joins, ordered
from ledgerlens.operators.scoring import Rule, account_amount_stats, ledger_rules, score, score_ledger
from ledgerlens.plans.common import LATEST_RUNS_SQL, LedgerTables
from ledgerlens.plans.ledger_reports import SCORE_LEDGER_RULES_SQL, with_row_keys
from ledgerlens.plans.tasks import DEFAULT_RULE_SET, routing_rules
from ledgerlens.session import stored, work_path
from ledgerlens.sources.tables import overwrite_table, path_exists, scan_table, sql_extract

WINDOW = ("2025-04-01", "2025-06-01")
MIN_RISK = 1500
LINE_TASK_KEY = ("analysis_id", "analysis_result_id", "transaction_id", "row_key")


def append_tasks(tasks: DataFrame, task_table: str) -> DataFrame:
    """Append ``tasks`` to the table at ``task_table`` in a folder of their own and read them back."""
    part = f"{task_table.rstrip('/')}/append_id={uuid.uuid4().hex}"
    tasks.write.mode("overwrite").parquet(part)
    return tasks.sparkSession.read.schema(tasks.schema).parquet(part)


def without_known(tasks: DataFrame, key: Sequence[str], task_table: str, *others: DataFrame) -> DataFrame:
    """The ``tasks`` whose ``key`` is neither in the table at ``task_table`` nor in ``others``."""
    spark = tasks.sparkSession
    known = [*others, *([spark.read.parquet(task_table)] if path_exists(spark, task_table) else [])]
    for table in known:
        tasks = joins.new_tasks(tasks, table, key)
    return tasks


def ledger_by_analysis(lines: DataFrame, sources: DataFrame, chart: DataFrame, routing: DataFrame) -> DataFrame:
    """Lines that can be scored and reviewed, with ``analysis_id`` and ``row_key``.

    These are the lines whose source belongs to an analysis, whose account is
    verified and whose company code is in ``routing``.  Only lines without a
    ``rowid`` need to be compared with each other to get a key.
    """
    verified = joins.broadcast_if_small(chart.filter("verified").select("account").distinct())
    routed = joins.broadcast_if_small(routing.select("company_code").distinct())
    usable = lines.join(verified, "account", "left_semi").join(routed, "company_code", "left_semi").select(*lines.columns)
    keyed = usable.filter("rowid is not null").withColumn("row_key", F.col("rowid").cast("string")).unionByName(
        with_row_keys(usable.filter("rowid is null")).drop("occurrence"))
    return joins.attach_analysis(keyed, joins.broadcast_if_small(sources.select("source_id", "analysis_id")))


def score_analyses(ledger: DataFrame, runs: DataFrame, results_root: str, rules: Sequence[Rule] | None = None) -> DataFrame:
    """Score every analysis in ``ledger`` by itself, in one pass, and record a run for each.

    Account statistics are taken per analysis.  Line results go to
    ``<results_root>/lines``, partitioned by the new ``analysis_result_id``.
    The runs are appended to ``<results_root>/runs`` last, so that a recorded
    run always has its lines; each is newer than all of its analysis in
    ``runs``.  Returns the recorded runs.
    """
    spark = ledger.sparkSession
    # One row per analysis.
    known = runs.groupBy("analysis_id").agg(F.max("completed_ts").alias("last_ts"), F.max("engagement_id").alias("engagement_id"))
    analyses = [r[0] for r in ledger.select("analysis_id").distinct().collect()]
    fresh = spark.createDataFrame([(a, uuid.uuid4().hex) for a in analyses], "analysis_id string, analysis_result_id string")
    scored = score_ledger(ledger, rules, names_col=None, by=["analysis_id", "account"]).join(F.broadcast(fresh), "analysis_id")
    scored.select("analysis_result_id", "analysis_id", "row_key", "rowid", "txid", "company_code", "account", "effective_date",
                  "amount", "risk").write.mode("append").partitionBy("analysis_result_id").parquet(f"{results_root}/lines")
    recorded = stored(fresh.join(known, "analysis_id", "left").select(
        "analysis_result_id", "analysis_id", "engagement_id", F.lit("COMPLETED").alias("status"),
        F.greatest(F.current_timestamp(), F.expr("last_ts + interval 1 microsecond")).alias("completed_ts")), "recorded-runs")
    recorded.write.mode("append").parquet(f"{results_root}/runs")
    return recorded


def assign_latest(lines: DataFrame, runs: DataFrame, routing: DataFrame, reviewers: DataFrame, task_table: str,
                  window: tuple[str, str] = WINDOW, min_risk: int = MIN_RISK) -> DataFrame:
    """One open task for each high-risk line of each analysis's latest run that has none in ``task_table``.

    Lines that share a key get one task, from the one with the greatest risk,
    then the smallest company code.  Every address in ``routing`` must belong
    to one reviewer and every company code must have an address, or nothing
    is written.
    """
    assignees = joins.resolve_assignees(routing, reviewers)
    latest = joins.broadcast_if_small(ordered.latest_runs(runs).select("analysis_result_id"))
    start, end = (F.lit(d).cast("date") for d in window)
    due = lines.join(latest, "analysis_result_id", "left_semi").filter(
        (F.col("risk") >= min_risk) & (F.col("effective_date") >= start) & (F.col("effective_date") < end))
    first = F.min(F.struct(-F.col("risk"), "company_code", "rowid")).alias("line")
    single = due.withColumnRenamed("txid", "transaction_id").groupBy(*LINE_TASK_KEY).agg(first).select(
        *LINE_TASK_KEY, "line.rowid", "line.company_code", (-F.col("line.col1")).alias("risk"))
    routed = joins.route_rows(single, "company_code", assignees)
    tasks = without_known(routed, LINE_TASK_KEY, task_table).withColumns({"type": F.lit("ENTRY"), "status": F.lit("OPEN")})
    return append_tasks(tasks, task_table)


def score_and_assign_reviews(spark: SparkSession, tables_dir: str, results_root: str | None = None,
                             task_table: str | None = None, rule_set: str = DEFAULT_RULE_SET) -> DataFrame:
    """Score each analysis's ledger, record the runs, and assign their high-risk lines to reviewers."""
    t = LedgerTables(spark, tables_dir)
    results_root = results_root or work_path(spark, "scored-analyses")
    routing = routing_rules(t.routing, rule_set)
    scored = score_analyses(ledger_by_analysis(t.journal_lines, t.source_files, t.accounts, routing), t.analysis_runs, results_root)
    if scored.isEmpty():
        lines = spark.createDataFrame([], "analysis_result_id string, analysis_id string, row_key string, rowid bigint, "
                                          "txid bigint, company_code string, effective_date date, risk int")
    else:
        lines = spark.read.parquet(f"{results_root}/lines")
    own = t.analysis_runs.join(F.broadcast(scored.select("analysis_id")), "analysis_id", "left_semi")
    runs = own.select(*scored.columns).unionByName(spark.read.schema(scored.schema).parquet(f"{results_root}/runs"))
    tasks = assign_latest(lines, runs, routing, t.reviewers, task_table or f"{results_root}/tasks")
    return tasks.select("analysis_id", "analysis_result_id", "transaction_id", "rowid", "company_code", "risk", "assigned_id",
                        "type", "status")


def carried_reviews(results: DataFrame, runs: DataFrame, tasks: DataFrame, min_risk: int = MIN_RISK) -> DataFrame:
    """Settled reviews of earlier runs that still hold for lines of the latest runs, as tasks of these.

    A line's earlier review is the last resolved task for the same analysis,
    transaction and row under another run.  It holds if the line's risk has
    not grown since.  Reviews are few beside lines: they are looked up from
    the lines, which are not shuffled while the reviews are small.
    """
    latest = joins.broadcast_if_small(ordered.latest_runs(runs).select("analysis_id", F.col("analysis_result_id").alias("latest_id")))
    settled = tasks.filter("status = 'RESOLVED' and resolution is not null").join(latest, "analysis_id").filter(
        "analysis_result_id <> latest_id")
    last = F.max(F.struct("created_ts", "task_id", "analysis_result_id", "resolution", "assigned_id")).alias("prior")
    prior = joins.broadcast_if_small(stored(
        settled.groupBy("analysis_id", "latest_id", "transaction_id", "row_id").agg(last), "settled-reviews"))

    def risks(run: F.Column, name: str, reviews: DataFrame) -> DataFrame:
        """``reviews`` with the risk that their line has in ``run``; repeated result rows are copies."""
        lines = results.select(F.col("analysis_result_id").alias("_run"), F.col("txid").alias("_txid"),
                               F.col("rowid").alias("_rowid"), F.col("risk").alias(name))
        joined = lines.join(reviews, (F.col("_run") == run) & (F.col("_txid") == F.col("transaction_id")) & (F.col("_rowid") == F.col("row_id")))
        return joined.drop("_run", "_txid", "_rowid").distinct()

    now = joins.broadcast_if_small(stored(
        risks(F.col("latest_id"), "risk", prior).filter(F.col("risk") >= min_risk), "reviewed-lines"))
    held = risks(F.col("prior.analysis_result_id"), "prior_risk", now).filter("prior_risk >= risk")
    return held.select(
        "analysis_id", F.col("latest_id").alias("analysis_result_id"), "transaction_id", "row_id", "risk", "prior_risk",
        F.col("prior.task_id").alias("prior_task_id"), F.lit("RESOLVED").alias("status"), "prior.resolution", "prior.assigned_id")


def carry_forward_reviews(spark: SparkSession, tables_dir: str, task_table: str | None = None) -> DataFrame:
    """Append resolved tasks for the latest runs' lines whose earlier review still holds."""
    t = LedgerTables(spark, tables_dir)
    task_table = task_table or work_path(spark, "carried-reviews")
    carried = carried_reviews(t.result_lines, t.analysis_runs, t.review_tasks)
    new = without_known(carried, joins.TASK_KEY, task_table, t.review_tasks)
    return append_tasks(new.withColumn("task_id", task_id()), task_table).drop("task_id")


def rule_outcomes(lines: DataFrame, tasks: DataFrame, rules: Sequence[Rule] | None = None) -> DataFrame:
    """How often lines that each rule matches needed an adjustment, by finished reviews.

    Account statistics come from all lines; only reviewed lines are then
    tested.  Reviews are counted per line first, so several reviews of one
    line and repeated ledger rows neither multiply each other nor are lost.
    """
    rules = list(rules) if rules is not None else ledger_rules()
    reviews = joins.broadcast_if_small(stored(
        tasks.filter("status = 'RESOLVED' and resolution is not null").groupBy(
            F.col("transaction_id").alias("txid"), F.col("row_id").alias("rowid")).agg(
            F.count(F.lit(1)).alias("_n"), F.count_if(F.col("resolution") == "adjustment_required").alias("_adjusted")), "line-reviews"))
    stats = joins.broadcast_if_small(stored(account_amount_stats(lines), "account-stats"))
    tested = score(lines.join(reviews, ["txid", "rowid"]).join(stats, "account", "left"), rules, names_col="_rules")
    per_line = tested.groupBy("txid", "rowid").agg(
        F.first("_n").alias("_n"), F.first("_adjusted").alias("_adjusted"),
        *[F.max(F.array_contains("_rules", r.name)).alias(f"_m{i}") for i, r in enumerate(rules)])
    total = lambda c, when=F.lit(True): F.coalesce(F.sum(F.when(when, F.col(c))), F.lit(0))
    sums = per_line.agg(total("_n").alias("n_reviews"), total("_adjusted").alias("_all_adjusted"), F.array(*[
        F.struct(F.lit(r.name).alias("rule"), total("_n", F.col(f"_m{i}")).alias("n_matched"),
                 total("_adjusted", F.col(f"_m{i}")).alias("n_adjusted")) for i, r in enumerate(rules)]).alias("_each"))
    each = sums.select("n_reviews", "_all_adjusted", F.inline("_each"))
    return each.select("rule", "n_reviews", "n_matched", "n_adjusted", F.expr("try_divide(n_adjusted, n_matched)").alias("precision"),
                       F.expr("try_divide(try_divide(n_adjusted, n_matched), try_divide(_all_adjusted, n_reviews))").alias("lift"))


def rule_effectiveness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Precision and lift of each scoring rule, measured by finished reviews."""
    t = LedgerTables(spark, tables_dir)
    return rule_outcomes(t.journal_lines, t.review_tasks)


def _quoted(name: str) -> str:
    """A catalog name of one or more parts, each in back quotes."""
    return ".".join(f"`{part}`" for part in name.split("."))


def publish_review_status(spark: SparkSession, results: str, runs: str, tasks: str, target: str, min_risk: int = 3000) -> DataFrame:
    """Replace catalog table ``target`` with the review state of each high-risk transaction of the latest runs.

    ``results``, ``runs`` and ``tasks`` are catalog names too.  A
    transaction's state is ``none`` without tasks, ``open`` while one is open
    or in progress, else ``resolved``; cancelled tasks don't count.
    """
    overwrite_table(sql_extract(spark, f"""
        WITH latest AS (
          SELECT analysis_id, max_by(analysis_result_id, struct(completed_ts, analysis_result_id)) AS analysis_result_id
          FROM {_quoted(runs)} WHERE status = 'COMPLETED' AND completed_ts IS NOT NULL GROUP BY analysis_id),
        risky AS (
          SELECT analysis_id, analysis_result_id, txid, max(risk) AS risk, count(*) AS n_lines
          FROM {_quoted(results)} JOIN latest USING (analysis_result_id) GROUP BY ALL HAVING max(risk) >= {int(min_risk)}),
        reviews AS (
          SELECT analysis_id, analysis_result_id, transaction_id AS txid, count(*) AS n_tasks,
                 count_if(resolution = 'adjustment_required') AS n_adjustments,
                 count_if(status IN ('OPEN', 'IN_PROGRESS')) AS n_open
          FROM {_quoted(tasks)} WHERE status <> 'CANCELLED' GROUP BY ALL)
        SELECT analysis_id, analysis_result_id, txid, risk, n_lines, coalesce(n_tasks, 0) AS n_tasks,
               coalesce(n_adjustments, 0) AS n_adjustments,
               CASE WHEN n_tasks IS NULL THEN 'none' WHEN n_open > 0 THEN 'open' ELSE 'resolved' END AS review_state
        FROM risky LEFT JOIN reviews USING (analysis_id, analysis_result_id, txid)"""), target)
    return scan_table(spark, target)


# Reference SQL (DuckDB) for the jobs above; see ``ledgerlens.plans.common``.

# Without the generated ``analysis_result_id``.
ASSIGNED_REVIEWS_SQL = """
WITH led AS (
  SELECT l.*, s.analysis_id FROM journal_lines l JOIN source_files s ON s.source_id = l.source_id
  WHERE l.account IN (SELECT account FROM accounts WHERE verified)
    AND l.company_code IN (SELECT company_code FROM routing WHERE rule_set = 'default')),
st AS (SELECT analysis_id, account, count(*) AS n, sum(abs(amount)) AS t FROM led WHERE amount IS NOT NULL GROUP BY 1, 2),
sc AS (
  SELECT led.*, 100 * (CASE WHEN dayofweek(effective_date) IN (0, 6) THEN 20 ELSE 0 END
    + CASE WHEN effective_date = last_day(effective_date) THEN 20 ELSE 0 END + CASE WHEN amount < 0 THEN 25 ELSE 0 END
    + CASE WHEN 5 * abs(amount) * n > 9 * t THEN 35 ELSE 0 END) AS risk,
    CASE WHEN rowid IS NULL THEN row_number() OVER () END AS unnamed
  FROM led LEFT JOIN st ON st.analysis_id = led.analysis_id AND st.account = led.account),
due AS (
  SELECT *, row_number() OVER (PARTITION BY analysis_id, txid, rowid, unnamed ORDER BY risk DESC, company_code) AS rk FROM sc
  WHERE risk >= 1500 AND effective_date >= DATE '2025-04-01' AND effective_date < DATE '2025-06-01'),
who AS (SELECT DISTINCT r.company_code, u.id FROM routing r JOIN reviewers u ON u.email = r.email WHERE r.rule_set = 'default')
SELECT analysis_id, txid AS transaction_id, rowid, due.company_code, CAST(risk AS INTEGER) AS risk, who.id AS assigned_id,
       'ENTRY' AS type, 'OPEN' AS status
FROM due JOIN who ON who.company_code = due.company_code WHERE rk = 1
"""

CARRY_FORWARD_REVIEWS_SQL = f"""
WITH latest AS ({LATEST_RUNS_SQL}),
cand AS (
  SELECT DISTINCT l.analysis_id, r.analysis_result_id, r.txid, r.rowid, r.risk
  FROM result_lines r JOIN latest l ON l.analysis_result_id = r.analysis_result_id
  WHERE r.risk >= 1500 AND NOT EXISTS (
    SELECT 1 FROM review_tasks t WHERE t.analysis_id = l.analysis_id AND t.analysis_result_id = r.analysis_result_id
    AND t.transaction_id = r.txid AND t.row_id = r.rowid)),
prior AS (
  SELECT c.*, t.analysis_result_id AS prior_run, t.task_id, t.resolution, t.assigned_id,
         row_number() OVER (PARTITION BY c.analysis_result_id, c.txid, c.rowid ORDER BY t.created_ts DESC, t.task_id DESC) AS rk
  FROM cand c JOIN review_tasks t ON t.analysis_id = c.analysis_id AND t.transaction_id = c.txid AND t.row_id = c.rowid
  WHERE t.status = 'RESOLVED' AND t.resolution IS NOT NULL AND t.analysis_result_id <> c.analysis_result_id)
SELECT DISTINCT p.analysis_id, p.analysis_result_id, p.txid AS transaction_id, p.rowid AS row_id, p.risk, r.risk AS prior_risk,
       p.task_id AS prior_task_id, 'RESOLVED' AS status, p.resolution, p.assigned_id
FROM prior p JOIN result_lines r ON r.analysis_result_id = p.prior_run AND r.txid = p.txid AND r.rowid = p.rowid
WHERE p.rk = 1 AND r.risk >= p.risk
"""

RULE_EFFECTIVENESS_SQL = f"""
WITH scored AS ({SCORE_LEDGER_RULES_SQL}),
hit AS (SELECT DISTINCT txid, rowid, unnest(rules) AS rule FROM scored WHERE len(rules) > 0),
rev AS (
  SELECT task_id, transaction_id, row_id, CAST(resolution = 'adjustment_required' AS INTEGER) AS adjusted FROM review_tasks t
  WHERE status = 'RESOLVED' AND resolution IS NOT NULL
    AND EXISTS (SELECT 1 FROM journal_lines l WHERE l.rowid = t.row_id AND l.txid = t.transaction_id)),
base AS (SELECT count(*) AS n, avg(adjusted) AS share FROM rev),
per AS (
  SELECT h.rule, count(*) AS m, sum(adjusted) AS a FROM rev JOIN hit h ON h.txid = rev.transaction_id AND h.rowid = rev.row_id GROUP BY 1)
SELECT r.rule, base.n AS n_reviews, coalesce(m, 0) AS n_matched, CAST(coalesce(a, 0) AS BIGINT) AS n_adjusted,
       CAST(a / m AS DOUBLE) AS precision, CASE WHEN share > 0 THEN CAST(a / m AS DOUBLE) / share END AS lift
FROM (VALUES ('weekend'), ('month_end'), ('negative'), ('large')) r(rule) CROSS JOIN base LEFT JOIN per ON per.rule = r.rule
"""

REVIEW_STATUS_SQL = f"""
WITH latest AS ({LATEST_RUNS_SQL}),
tx AS (
  SELECT l.analysis_id, r.analysis_result_id, r.txid, max(r.risk) AS risk, count(*) AS n_lines
  FROM result_lines r JOIN latest l ON l.analysis_result_id = r.analysis_result_id GROUP BY 1, 2, 3 HAVING max(r.risk) >= 3000)
SELECT tx.*, count(t.task_id) AS n_tasks, count(*) FILTER (WHERE t.resolution = 'adjustment_required') AS n_adjustments,
       CASE WHEN count(t.task_id) = 0 THEN 'none' WHEN bool_or(t.status IN ('OPEN', 'IN_PROGRESS')) THEN 'open'
            ELSE 'resolved' END AS review_state
FROM tx LEFT JOIN review_tasks t ON t.analysis_id = tx.analysis_id AND t.analysis_result_id = tx.analysis_result_id
  AND t.transaction_id = tx.txid AND t.status <> 'CANCELLED'
GROUP BY ALL
"""
