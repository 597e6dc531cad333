"""Journal-entry tests and summaries over the general ledger (``journal_lines``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.functions.dates import utc_date, utc_hour
from ledgerlens.functions.keys import content_hash
from ledgerlens.operators import aggregations as agg
from ledgerlens.operators import graph, joins, ordered
from ledgerlens.operators.filters import filter_id_below, keyword_filter
from ledgerlens.operators.joins import broadcast_if_small
from ledgerlens.operators.scoring import score_ledger, with_account_stats, large_vs_account_mean
from ledgerlens.plans.common import LedgerTables, utc_date_sql
from ledgerlens.session import stored

LINE_ID = ["rowid", "source_id", "txid", "line_no"]
DEFAULT_TXID_BOUND = 100000050000


def ledger_lines_below_txid(spark: SparkSession, tables_dir: str, bound: int = DEFAULT_TXID_BOUND) -> DataFrame:
    """All columns of ledger lines whose journal number is strictly below ``bound``."""
    return filter_id_below(LedgerTables(spark, tables_dir).journal_lines, "txid", bound)


def keyword_search_lines(spark: SparkSession, tables_dir: str, term: str = "zürich") -> DataFrame:
    """Lines whose memo, account, preparer or source system contains ``term``, ignoring case."""
    lines = LedgerTables(spark, tables_dir).journal_lines
    found = keyword_filter(lines, term, ["memo", "account", "entered_by", "source_system"])
    return found.select(*LINE_ID, "memo")


def weekend_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines posted (``entry_ts`` as a UTC date) on a Saturday or Sunday."""
    lines = LedgerTables(spark, tables_dir).journal_lines
    dow = F.dayofweek(utc_date("entry_ts"))
    out = lines.withColumn("weekday", F.when(dow == 7, "Saturday").when(dow == 1, "Sunday"))
    return out.filter(F.col("weekday").isNotNull()).select(*LINE_ID, "entry_ts", "entered_by", "weekday")


def off_hours_entries(spark: SparkSession, tables_dir: str, start_hour: int = 8, end_hour: int = 18) -> DataFrame:
    """Lines posted before ``start_hour`` or from ``end_hour`` on (UTC hour of ``entry_ts``)."""
    lines = LedgerTables(spark, tables_dir).journal_lines
    out = lines.withColumn("hour", utc_hour("entry_ts"))
    return out.filter((F.col("hour") < start_hour) | (F.col("hour") >= end_hour)).select(
        *LINE_ID, "entry_ts", "entered_by", "hour")


def backdated_entries(spark: SparkSession, tables_dir: str, days: int = 30) -> DataFrame:
    """Lines posted more than ``days`` days after their effective date."""
    lines = LedgerTables(spark, tables_dir).journal_lines
    out = lines.filter(F.col("effective_date").isNotNull()).withColumn(
        "days_late", F.datediff(utc_date("entry_ts"), F.col("effective_date")).cast("int"))
    return out.filter(F.col("days_late") > days).select(*LINE_ID, "effective_date", "entry_ts", "days_late")


def month_end_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines per company and month, on the month's last day and in its last three days."""
    return agg.month_end_counts(LedgerTables(spark, tables_dir).journal_lines)


def round_amount_entries(spark: SparkSession, tables_dir: str, unit: str = "1000.00") -> DataFrame:
    """Lines whose amount is a non-zero exact multiple of ``unit`` (at least ``unit`` in size)."""
    lines = LedgerTables(spark, tables_dir).journal_lines
    u = F.lit(unit).cast("decimal(18,2)")
    cond = F.col("amount").isNotNull() & (F.abs("amount") >= u) & ((F.col("amount") % u) == 0)
    return lines.filter(cond).select(*LINE_ID, "account", "amount")


def large_amount_vs_account_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines whose absolute amount exceeds 1.8 times their account's mean absolute amount."""
    lines = LedgerTables(spark, tables_dir).journal_lines
    staged = with_account_stats(lines)
    return staged.filter(large_vs_account_mean()).select(
        *LINE_ID, "account", "amount", "account_n", "account_abs_total")


def duplicate_line_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Same company, account, amount and day posted in different transactions."""
    return agg.duplicate_line_candidates(LedgerTables(spark, tables_dir).journal_lines)


def transaction_balance_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions not netting to zero per currency, or with lines lacking an amount."""
    return agg.transaction_balance_check(LedgerTables(spark, tables_dir).journal_lines)


def currency_mix_by_company(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each company's main currency and its lines in other or non-standard currencies."""
    return agg.currency_mix(LedgerTables(spark, tables_dir).journal_lines)


def preparer_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posting activity per preparer."""
    return agg.preparer_activity(LedgerTables(spark, tables_dir).journal_lines)


def trial_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Debits, credits and net per company, account and calendar year."""
    return agg.trial_balance(LedgerTables(spark, tables_dir).journal_lines)


def benford_first_digit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First-digit distribution of amounts per company against Benford's law."""
    return agg.benford_first_digit(LedgerTables(spark, tables_dir).journal_lines)


def approx_distinct_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row, null and approximate distinct counts of every ledger column."""
    return agg.approx_distinct_profile(LedgerTables(spark, tables_dir).journal_lines)


def approx_amount_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of absolute amounts per account."""
    lines = LedgerTables(spark, tables_dir).journal_lines.filter(F.col("amount").isNotNull())
    return agg.approx_quantiles(lines, F.abs(F.col("amount")), "account")


def txid_sequence_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ranges of journal numbers that never occur in the ledger."""
    return ordered.sequence_gaps(LedgerTables(spark, tables_dir).journal_lines, "txid")


MUS_ORDER = ["source_id", "txid", "line_no", "rowid", "company_code", "account", "effective_date",
             "entry_ts", "amount", "currency", "entered_by", "source_system", "memo"]


def monetary_unit_sample(spark: SparkSession, tables_dir: str, n: int = 500, start: str = "0.5") -> DataFrame:
    """Systematic monetary-unit sample of ``n`` points, starting at fraction ``start``.

    Lines are ordered by source, transaction, line number and row id (nulls
    first), then the remaining columns.
    """
    lines = LedgerTables(spark, tables_dir).journal_lines
    order = [F.col(c).asc_nulls_first() for c in MUS_ORDER]
    sample = ordered.monetary_unit_sample(lines, "amount", order, n=n, start=start)
    return sample.select(*LINE_ID, "amount", "hits")


def user_account_novelty(spark: SparkSession, tables_dir: str, settle_days: int = 90) -> DataFrame:
    """First posting of a preparer to an account, at least ``settle_days`` after the preparer's start."""
    lines = LedgerTables(spark, tables_dir).journal_lines
    start = lines.groupBy("entered_by").agg(F.min("entry_ts").alias("_start"))
    firsts = lines.groupBy("entered_by", "account").agg(
        F.min(F.struct("entry_ts", "txid")).alias("_first"))
    joined = firsts.join(start, "entered_by")
    gap = F.unix_micros(F.col("_first.entry_ts")) - F.unix_micros(F.col("_start"))
    return joined.filter(gap >= F.lit(settle_days * 86_400_000_000)).select(
        "entered_by", "account", F.col("_first.entry_ts").alias("first_entry"), F.col("_first.txid").alias("txid"))


def account_pair_flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions and gross debit per debited-credited account pair."""
    return graph.account_pair_flows(LedgerTables(spark, tables_dir).journal_lines)


def rare_account_pairs(spark: SparkSession, tables_dir: str, max_txids: int = 2) -> DataFrame:
    """Debit-credit account pairs seen in at most ``max_txids`` transactions."""
    return graph.rare_account_pairs(LedgerTables(spark, tables_dir).journal_lines, max_txids)


def transaction_account_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Connected groups of accounts linked through shared transactions."""
    return graph.transaction_account_components(LedgerTables(spark, tables_dir).journal_lines)


def score_ledger_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line scored with the weekend, month-end, negative and large-amount rules."""
    scored = score_ledger(LedgerTables(spark, tables_dir).journal_lines)
    return scored.select(*LINE_ID, "risk", "rules")


def map_accounts(spark: SparkSession, tables_dir: str, accept_suggested: bool = True) -> DataFrame:
    """Chart-of-accounts category for every line, accepting suggestions when asked."""
    t = LedgerTables(spark, tables_dir)
    mapped = joins.map_accounts(t.journal_lines, t.accounts, accept_suggested)
    return mapped.select(*LINE_ID, "account", "category", "mapped")


def unverified_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ledger accounts with no verified chart row (these block an analysis run)."""
    t = LedgerTables(spark, tables_dir)
    return joins.unverified_accounts(t.journal_lines, t.accounts)


def tag_fiscal_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each line with the fiscal period of its analysis that contains its date."""
    t = LedgerTables(spark, tables_dir)
    lines = joins.attach_analysis(t.journal_lines, t.source_files)
    tagged = joins.assign_period(lines, t.fiscal_periods)
    return tagged.select(*LINE_ID, "effective_date", "period_id")


def entries_outside_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines whose date is null or outside every fiscal period of their analysis."""
    t = LedgerTables(spark, tables_dir)
    lines = joins.attach_analysis(t.journal_lines, t.source_files)
    return joins.outside_periods(lines, t.fiscal_periods).select(*LINE_ID, "analysis_id", "effective_date")


def period_cutoff_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines posted after the close of the fiscal period their date falls in."""
    t = LedgerTables(spark, tables_dir)
    lines = joins.attach_analysis(t.journal_lines, t.source_files)
    tagged = joins.assign_period(lines, t.fiscal_periods.select(
        "analysis_id", "period_id", "start_date", "end_date")).filter(F.col("period_id").isNotNull())
    ends = joins.broadcast_if_small(t.fiscal_periods.select("period_id", F.col("end_date").alias("_end")))
    out = tagged.join(ends, "period_id").withColumn(
        "days_after_close", F.datediff(utc_date("entry_ts"), F.col("_end")).cast("int"))
    return out.filter(F.col("days_after_close") > 0).select(
        *LINE_ID, "period_id", "effective_date", "entry_ts", "days_after_close")


def source_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loaded source files with line counts and effective-date span."""
    t = LedgerTables(spark, tables_dir)
    return agg.source_inventory(t.source_files, t.journal_lines)


def assign_row_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A stable ``row_key`` for every line: its ``rowid``, or a hash of source, content and occurrence."""
    lines = LedgerTables(spark, tables_dir).journal_lines
    return with_row_keys(lines).select("source_id", "txid", "line_no", "rowid", "occurrence", "row_key")


def with_row_keys(lines: DataFrame) -> DataFrame:
    """Add ``occurrence`` (numbering identical lines) and ``row_key``.

    ``row_key`` is the ``rowid`` as text when present; otherwise ``rk-``
    followed by a SHA-256 of the source id, every other column (timestamps
    as epoch microseconds) and the occurrence number - the same under any
    partitioning, order or rerun.
    """
    numbered = ordered.number_copies(lines)
    others = [c for c in lines.columns if c != "source_id"]
    encoded = [F.unix_micros(c) if dict(lines.dtypes)[c] == "timestamp" else F.col(c) for c in others]
    derived = content_hash(F.col("source_id"), *encoded, F.col("occurrence"), prefix="rk-")
    return numbered.withColumn("row_key", F.coalesce(F.col("rowid").cast("string"), derived))


def dormant_account_postings(spark: SparkSession, tables_dir: str, dormant_days: int = 365) -> DataFrame:
    """Lines posted to an account after more than ``dormant_days`` days without any posting to it.

    Activity is reduced to distinct (account, effective date) pairs first -
    at most one row per account and calendar day, however many lines a busy
    account has - and the previous active day comes from ``lag`` over each
    account's days.  The qualifying days are joined back to the lines.
    """
    lines = LedgerTables(spark, tables_dir).journal_lines
    days = lines.filter(F.col("effective_date").isNotNull()).select("account", "effective_date").distinct()
    w = Window.partitionBy("account").orderBy("effective_date")
    gaps = days.withColumn("previous_date", F.lag("effective_date").over(w)).withColumn(
        "days_dormant", F.datediff("effective_date", "previous_date")).filter(F.col("days_dormant") > dormant_days)
    out = lines.join(broadcast_if_small(stored(gaps, "dormant-days")), ["account", "effective_date"])
    return out.select(*LINE_ID, "account", "effective_date", "previous_date", "days_dormant", "amount")


def redelivered_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files delivered under more than one source id, and the row ids their deliveries share.

    Sources are grouped by file name (one row per source, a small table).
    Shared row ids are counted from distinct (file, rowid, source) triples
    grouped by (file, rowid): a row id's group holds one row per delivery,
    so no group grows with the ledger.
    """
    t = LedgerTables(spark, tables_dir)
    files = t.source_files.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_sources"), F.sort_array(F.collect_list("source_id")).alias("source_ids"),
        F.min("uploaded_ts").alias("first_uploaded"), F.max("uploaded_ts").alias("last_uploaded"),
    ).filter(F.col("n_sources") >= 2)
    # Only sources of files delivered more than once can share row ids; that
    # source list is small, so the ledger is filtered before any shuffle.
    repeated = t.source_files.join(files.select("file_name"), "file_name", "left_semi").select("source_id", "file_name")
    per_source = t.journal_lines.filter(F.col("rowid").isNotNull()).join(
        repeated, "source_id", "left_semi").select("source_id", "rowid").distinct()
    named = per_source.join(repeated, "source_id")
    shared = named.groupBy("file_name", "rowid").agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") >= 2)
    counts = shared.groupBy("file_name").agg(F.count(F.lit(1)).alias("n_shared_rowids"))
    out = files.join(counts, "file_name", "left")
    return out.select("file_name", "n_sources", "source_ids", "first_uploaded", "last_uploaded",
                      F.coalesce("n_shared_rowids", F.lit(0)).cast("bigint").alias("n_shared_rowids"))


def validate_ledger_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pre-flight integrity report per source file and check (zeros included)."""
    from ledgerlens.plans.analysis import validation_report

    t = LedgerTables(spark, tables_dir)
    return validation_report(t.journal_lines, t.source_files, t.accounts, t.fiscal_periods)


# Reference SQL (DuckDB) for the jobs above; see ``ledgerlens.plans.common``.

LEDGER_LINES_BELOW_TXID_SQL = f"SELECT * FROM journal_lines WHERE txid < {DEFAULT_TXID_BOUND}"

KEYWORD_SEARCH_LINES_SQL = """
SELECT rowid, source_id, txid, line_no, memo FROM journal_lines
WHERE coalesce(contains(lower(memo), lower('zürich')), false)
   OR coalesce(contains(lower(account), lower('zürich')), false)
   OR coalesce(contains(lower(entered_by), lower('zürich')), false)
   OR coalesce(contains(lower(source_system), lower('zürich')), false)
"""

WEEKEND_ENTRIES_SQL = f"""
SELECT rowid, source_id, txid, line_no, entry_ts, entered_by,
       CASE dayofweek({utc_date_sql('entry_ts')}) WHEN 6 THEN 'Saturday' ELSE 'Sunday' END AS weekday
FROM journal_lines WHERE dayofweek({utc_date_sql('entry_ts')}) IN (0, 6)
"""

OFF_HOURS_ENTRIES_SQL = """
SELECT rowid, source_id, txid, line_no, entry_ts, entered_by, CAST(hour(timezone('UTC', entry_ts)) AS INTEGER) AS hour
FROM journal_lines WHERE hour(timezone('UTC', entry_ts)) < 8 OR hour(timezone('UTC', entry_ts)) >= 18
"""

BACKDATED_ENTRIES_SQL = f"""
SELECT rowid, source_id, txid, line_no, effective_date, entry_ts,
       CAST({utc_date_sql('entry_ts')} - effective_date AS INTEGER) AS days_late
FROM journal_lines WHERE effective_date IS NOT NULL AND {utc_date_sql('entry_ts')} - effective_date > 30
"""

MONTH_END_ENTRIES_SQL = """
SELECT company_code, strftime(effective_date, '%Y-%m') AS month, count(*) AS n_lines,
       count(*) FILTER (WHERE effective_date = last_day(effective_date)) AS n_last_day,
       count(*) FILTER (WHERE last_day(effective_date) - effective_date < 3) AS n_last3
FROM journal_lines WHERE effective_date IS NOT NULL GROUP BY 1, 2
"""

ROUND_AMOUNT_ENTRIES_SQL = """
SELECT rowid, source_id, txid, line_no, account, amount FROM journal_lines
WHERE amount IS NOT NULL AND abs(amount) >= 1000 AND amount % 1000 = 0
"""

ACCOUNT_STATS_SQL = """
SELECT account, count(*) AS n, sum(abs(amount)) AS t FROM journal_lines WHERE amount IS NOT NULL GROUP BY account
"""

LARGE_AMOUNT_VS_ACCOUNT_MEAN_SQL = f"""
WITH s AS ({ACCOUNT_STATS_SQL})
SELECT l.rowid, l.source_id, l.txid, l.line_no, l.account, l.amount, s.n AS account_n,
       CAST(s.t AS DECIMAL(28,2)) AS account_abs_total
FROM journal_lines l JOIN s ON s.account = l.account WHERE 5 * abs(l.amount) * s.n > 9 * s.t
"""

DUPLICATE_LINE_CANDIDATES_SQL = """
SELECT company_code, account, amount, effective_date, count(*) AS n_lines, count(DISTINCT txid) AS n_txids,
       list_sort(list(DISTINCT txid)) AS txids
FROM journal_lines
WHERE company_code IS NOT NULL AND account IS NOT NULL AND amount IS NOT NULL AND effective_date IS NOT NULL
GROUP BY 1, 2, 3, 4 HAVING count(DISTINCT txid) >= 2
"""

TRANSACTION_BALANCE_CHECK_SQL = """
SELECT txid, upper(trim(currency)) AS currency, count(*) AS n_lines,
       count(*) FILTER (WHERE amount IS NULL) AS n_null_amounts, CAST(sum(amount) AS DECIMAL(28,2)) AS net_amount
FROM journal_lines GROUP BY 1, 2
HAVING coalesce(sum(amount), 0) <> 0 OR count(*) FILTER (WHERE amount IS NULL) > 0
"""

CURRENCY_MIX_BY_COMPANY_SQL = """
WITH c AS (
  SELECT company_code, upper(trim(currency)) AS cur, count(*) AS n,
         count(*) FILTER (WHERE currency <> upper(trim(currency))) AS nn
  FROM journal_lines GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY company_code ORDER BY n DESC, cur) AS rk FROM c)
SELECT company_code, CAST(sum(n) AS BIGINT) AS n_lines, count(*) AS n_currencies,
       max(cur) FILTER (WHERE rk = 1) AS main_currency,
       CAST(sum(n) - max(n) FILTER (WHERE rk = 1) AS BIGINT) AS n_other, CAST(sum(nn) AS BIGINT) AS n_nonstandard
FROM r GROUP BY company_code
"""

PREPARER_ACTIVITY_SQL = """
SELECT entered_by, count(*) AS n_lines, count(DISTINCT txid) AS n_txids,
       count(*) FILTER (WHERE source_system = 'manual') AS n_manual, count(DISTINCT company_code) AS n_companies,
       min(entry_ts) AS first_entry, max(entry_ts) AS last_entry
FROM journal_lines GROUP BY entered_by
"""

TRIAL_BALANCE_SQL = """
SELECT company_code, account, CAST(year(effective_date) AS INTEGER) AS year,
       CAST(coalesce(sum(amount) FILTER (WHERE amount > 0), 0) AS DECIMAL(28,2)) AS debit,
       CAST(coalesce(sum(amount) FILTER (WHERE amount < 0), 0) AS DECIMAL(28,2)) AS credit,
       CAST(sum(amount) AS DECIMAL(28,2)) AS net, count(*) AS n_lines
FROM journal_lines WHERE effective_date IS NOT NULL AND amount IS NOT NULL GROUP BY 1, 2, 3
"""

BENFORD_FIRST_DIGIT_SQL = """
WITH r AS (SELECT company_code, CAST(regexp_extract(CAST(abs(amount) AS VARCHAR), '[1-9]') AS INTEGER) AS d
           FROM journal_lines WHERE amount IS NOT NULL AND amount <> 0),
c AS (SELECT company_code, d, count(*) AS n FROM r GROUP BY 1, 2),
t AS (SELECT company_code, sum(n) AS total FROM c GROUP BY 1),
g AS (SELECT t.company_code, t.total, CAST(x.digit AS INTEGER) AS digit FROM t CROSS JOIN range(1, 10) AS x(digit))
SELECT g.company_code, g.digit, coalesce(c.n, 0) AS n_lines, coalesce(c.n, 0) / g.total AS share,
       log10(1 + 1 / g.digit) AS expected
FROM g LEFT JOIN c ON c.company_code IS NOT DISTINCT FROM g.company_code AND c.d = g.digit
"""

TXID_SEQUENCE_GAPS_SQL = """
SELECT a + 1 AS gap_start, b - 1 AS gap_end, b - a - 1 AS n_missing FROM (
  SELECT txid AS a, lead(txid) OVER (ORDER BY txid) AS b
  FROM (SELECT DISTINCT txid FROM journal_lines WHERE txid IS NOT NULL)) WHERE b - a > 1
"""

USER_ACCOUNT_NOVELTY_SQL = """
WITH s AS (SELECT entered_by, min(entry_ts) AS st FROM journal_lines GROUP BY 1),
f AS (SELECT entered_by, account, entry_ts, txid,
             row_number() OVER (PARTITION BY entered_by, account ORDER BY entry_ts, txid) AS rk FROM journal_lines)
SELECT f.entered_by, f.account, f.entry_ts AS first_entry, f.txid
FROM f JOIN s ON s.entered_by = f.entered_by
WHERE f.rk = 1 AND epoch_us(f.entry_ts) - epoch_us(s.st) >= CAST(90 AS BIGINT) * 86400 * 1000000
"""

ACCOUNT_PAIRS_SQL = """
SELECT DISTINCT d.txid, d.account AS debit_account, c.account AS credit_account
FROM journal_lines d JOIN journal_lines c ON c.txid = d.txid
WHERE d.amount > 0 AND c.amount < 0
"""

ACCOUNT_PAIR_FLOWS_SQL = """
WITH d AS (SELECT txid, account AS debit_account, sum(amount) AS pos FROM journal_lines WHERE amount > 0 GROUP BY 1, 2),
c AS (SELECT DISTINCT txid, account AS credit_account FROM journal_lines WHERE amount < 0)
SELECT debit_account, credit_account, count(*) AS n_txids, CAST(sum(pos) AS DECIMAL(28,2)) AS gross_debit
FROM d JOIN c ON c.txid = d.txid GROUP BY 1, 2
"""

RARE_ACCOUNT_PAIRS_SQL = f"""
WITH p AS ({ACCOUNT_PAIRS_SQL})
SELECT debit_account, credit_account, count(*) AS n_txids, list_sort(list(txid)) AS txids
FROM p GROUP BY 1, 2 HAVING count(*) <= 2
"""

TRANSACTION_ACCOUNT_COMPONENTS_SQL = """
WITH RECURSIVE ta AS (SELECT DISTINCT txid, account FROM journal_lines WHERE account IS NOT NULL),
e AS (SELECT DISTINCT a.account AS src, b.account AS dst FROM ta a JOIN ta b ON a.txid = b.txid),
reach(account, lbl) AS (
  SELECT DISTINCT account, account FROM ta
  UNION
  SELECT e.src, reach.lbl FROM reach JOIN e ON e.dst = reach.account),
comp AS (SELECT account, min(lbl) AS component FROM reach GROUP BY account)
SELECT account, component, count(*) OVER (PARTITION BY component) AS n_accounts FROM comp
"""

SCORE_LEDGER_RULES_SQL = f"""
WITH s AS ({ACCOUNT_STATS_SQL}),
f AS (
  SELECT l.rowid, l.source_id, l.txid, l.line_no,
         coalesce(dayofweek(l.effective_date) IN (0, 6), false) AS wk,
         coalesce(l.effective_date = last_day(l.effective_date), false) AS me,
         coalesce(l.amount < 0, false) AS neg,
         coalesce(5 * abs(l.amount) * s.n > 9 * s.t, false) AS lg
  FROM journal_lines l LEFT JOIN s ON s.account = l.account)
SELECT rowid, source_id, txid, line_no,
       CAST(100 * (20 * CAST(wk AS INTEGER) + 20 * CAST(me AS INTEGER) + 25 * CAST(neg AS INTEGER)
                   + 35 * CAST(lg AS INTEGER)) AS INTEGER) AS risk,
       list_filter([CASE WHEN wk THEN 'weekend' END, CASE WHEN me THEN 'month_end' END,
                    CASE WHEN neg THEN 'negative' END, CASE WHEN lg THEN 'large' END], lambda x: x IS NOT NULL) AS rules
FROM f
"""

MAP_ACCOUNTS_SQL = """
SELECT l.rowid, l.source_id, l.txid, l.line_no, l.account,
       CASE WHEN a.verified THEN a.category WHEN a.suggested_category IS NOT NULL THEN a.suggested_category END AS category,
       coalesce(a.verified OR a.suggested_category IS NOT NULL, false) AS mapped
FROM journal_lines l LEFT JOIN accounts a ON a.account = l.account
"""

UNVERIFIED_ACCOUNTS_SQL = """
SELECT l.account, count(*) AS n_lines, bool_or(a.account IS NOT NULL) AS in_chart
FROM journal_lines l LEFT JOIN accounts a ON a.account = l.account
WHERE NOT coalesce(a.verified, false) GROUP BY l.account
"""

TAG_FISCAL_PERIOD_SQL = """
SELECT l.rowid, l.source_id, l.txid, l.line_no, l.effective_date, p.period_id
FROM journal_lines l JOIN source_files s ON s.source_id = l.source_id
LEFT JOIN fiscal_periods p ON p.analysis_id = s.analysis_id
     AND l.effective_date BETWEEN p.start_date AND p.end_date
"""

ENTRIES_OUTSIDE_PERIODS_SQL = """
SELECT l.rowid, l.source_id, l.txid, l.line_no, s.analysis_id, l.effective_date
FROM journal_lines l JOIN source_files s ON s.source_id = l.source_id
WHERE NOT EXISTS (SELECT 1 FROM fiscal_periods p WHERE p.analysis_id = s.analysis_id
                  AND l.effective_date BETWEEN p.start_date AND p.end_date)
"""

PERIOD_CUTOFF_ENTRIES_SQL = f"""
SELECT l.rowid, l.source_id, l.txid, l.line_no, p.period_id, l.effective_date, l.entry_ts,
       CAST({utc_date_sql('l.entry_ts')} - p.end_date AS INTEGER) AS days_after_close
FROM journal_lines l JOIN source_files s ON s.source_id = l.source_id
JOIN fiscal_periods p ON p.analysis_id = s.analysis_id AND l.effective_date BETWEEN p.start_date AND p.end_date
WHERE {utc_date_sql('l.entry_ts')} - p.end_date > 0
"""

SOURCE_INVENTORY_SQL = """
SELECT s.source_id, s.file_name, s.uploaded_ts, coalesce(c.n, 0) AS n_lines, c.first_date, c.last_date
FROM source_files s LEFT JOIN (
  SELECT source_id, count(*) AS n, min(effective_date) AS first_date, max(effective_date) AS last_date
  FROM journal_lines GROUP BY 1) c ON c.source_id = s.source_id
"""

VALIDATE_LEDGER_SOURCE_SQL = """
WITH l AS (SELECT j.*, s.analysis_id, s.period_id FROM journal_lines j JOIN source_files s ON s.source_id = j.source_id),
dup AS (SELECT analysis_id, rowid FROM l WHERE rowid IS NOT NULL GROUP BY 1, 2 HAVING count(*) > 1),
v AS (SELECT DISTINCT account FROM accounts WHERE verified),
c AS (
  SELECT l.source_id,
         count(*) FILTER (WHERE l.effective_date IS NULL) AS missing_effective_date,
         count(*) FILTER (WHERE l.amount IS NULL) AS missing_amount,
         count(*) FILTER (WHERE l.company_code IS NULL) AS missing_company_code,
         count(*) FILTER (WHERE v.account IS NULL) AS unverified_account,
         count(*) FILTER (WHERE dup.rowid IS NOT NULL) AS duplicate_rowid,
         count(*) FILTER (WHERE l.effective_date IS NOT NULL AND NOT EXISTS (
             SELECT 1 FROM fiscal_periods p WHERE p.period_id = l.period_id
             AND l.effective_date BETWEEN p.start_date AND p.end_date)) AS out_of_period
  FROM l LEFT JOIN v ON v.account = l.account
  LEFT JOIN dup ON dup.analysis_id = l.analysis_id AND dup.rowid = l.rowid
  GROUP BY l.source_id),
x AS (SELECT s.source_id, c.* EXCLUDE (source_id) FROM source_files s LEFT JOIN c ON c.source_id = s.source_id)
SELECT source_id, 'missing_effective_date' AS "check", coalesce(missing_effective_date, 0) AS n_rows, false AS blocking FROM x
UNION ALL SELECT source_id, 'missing_amount', coalesce(missing_amount, 0), false FROM x
UNION ALL SELECT source_id, 'missing_company_code', coalesce(missing_company_code, 0), false FROM x
UNION ALL SELECT source_id, 'unverified_account', coalesce(unverified_account, 0), coalesce(unverified_account, 0) > 0 FROM x
UNION ALL SELECT source_id, 'duplicate_rowid', coalesce(duplicate_rowid, 0), false FROM x
UNION ALL SELECT source_id, 'out_of_period', coalesce(out_of_period, 0), false FROM x
"""

MONETARY_UNIT_SAMPLE_SQL = """
WITH r AS (
  SELECT *, CAST(abs(amount) * 100 AS HUGEINT) AS cents FROM journal_lines WHERE amount IS NOT NULL AND amount <> 0),
c AS (
  SELECT *, sum(cents) OVER (ORDER BY source_id NULLS FIRST, txid NULLS FIRST, line_no NULLS FIRST, rowid NULLS FIRST,
                                      company_code NULLS FIRST, account NULLS FIRST, effective_date NULLS FIRST,
                                      entry_ts NULLS FIRST, amount NULLS FIRST, currency NULLS FIRST,
                                      entered_by NULLS FIRST, source_system NULLS FIRST, memo NULLS FIRST
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS hi,
            sum(cents) OVER () AS total
  FROM r),
h AS (SELECT *, CAST(hi AS HUGEINT) AS chi, CAST(hi - cents AS HUGEINT) AS clo, CAST(total AS HUGEINT) AS tt FROM c),
k AS (
  SELECT *,
    CASE WHEN 1000 * chi - tt < 0 THEN 0 ELSE least((1000 * chi - tt) // (2 * tt) + 1, 500) END
  - CASE WHEN 1000 * clo - tt < 0 THEN 0 ELSE least((1000 * clo - tt) // (2 * tt) + 1, 500) END AS hits
  FROM h)
SELECT rowid, source_id, txid, line_no, amount, CAST(hits AS INTEGER) AS hits FROM k WHERE hits > 0
"""

DORMANT_ACCOUNT_POSTINGS_SQL = """
WITH d AS (SELECT DISTINCT account, effective_date FROM journal_lines WHERE effective_date IS NOT NULL),
g AS (SELECT account, effective_date, lag(effective_date) OVER (PARTITION BY account ORDER BY effective_date) AS previous_date
      FROM d)
SELECT l.rowid, l.source_id, l.txid, l.line_no, l.account, l.effective_date, g.previous_date,
       CAST(l.effective_date - g.previous_date AS INTEGER) AS days_dormant, l.amount
FROM journal_lines l JOIN g ON g.account = l.account AND g.effective_date = l.effective_date
WHERE l.effective_date - g.previous_date > 365
"""

REDELIVERED_FILES_SQL = """
WITH f AS (SELECT file_name, count(*) AS n_sources, list_sort(list(source_id)) AS source_ids,
                  min(uploaded_ts) AS first_uploaded, max(uploaded_ts) AS last_uploaded
           FROM source_files GROUP BY file_name HAVING count(*) >= 2),
r AS (SELECT DISTINCT s.file_name, l.rowid, l.source_id FROM journal_lines l
      JOIN source_files s ON s.source_id = l.source_id WHERE l.rowid IS NOT NULL),
c AS (SELECT file_name, count(*) AS n FROM (SELECT file_name, rowid FROM r GROUP BY 1, 2 HAVING count(*) >= 2)
      GROUP BY file_name)
SELECT f.file_name, f.n_sources, f.source_ids, f.first_uploaded, f.last_uploaded, coalesce(c.n, 0) AS n_shared_rowids
FROM f LEFT JOIN c ON c.file_name = f.file_name
"""

INGEST_LEDGER_SOURCE_SQL = """
SELECT l.rowid, l.source_id, s.period_id, s.file_name, l.txid, l.line_no, l.company_code, l.account,
       l.effective_date, l.entry_ts, l.amount, l.currency, l.entered_by, l.source_system, l.memo
FROM journal_lines l JOIN source_files s ON s.source_id = l.source_id
"""

LOAD_MAPPED_LEDGER_FILES_SQL = "SELECT l.*, s.file_name FROM journal_lines l JOIN source_files s ON s.source_id = l.source_id"

APPEND_SOURCE_BATCH_SQL = "SELECT source_id, rowid, txid, line_no, amount FROM journal_lines"

READ_LEDGER_CSV_AS_TEXT_SQL = """
SELECT CAST(rowid AS VARCHAR) AS rowid, source_id, CAST(txid AS VARCHAR) AS txid, CAST(line_no AS VARCHAR) AS line_no,
       company_code, account, CAST(effective_date AS VARCHAR) AS effective_date,
       strftime(timezone('UTC', entry_ts), '%Y-%m-%d %H:%M:%S.%f') AS entry_ts, CAST(amount AS VARCHAR) AS amount,
       currency, entered_by, source_system, memo
FROM journal_lines
"""
