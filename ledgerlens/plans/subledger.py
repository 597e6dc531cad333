"""Vendor and revenue subledger reports and analysis."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.dates import month_text, strict_ymd
from ledgerlens.plans.analysis import analyze_subledger as run_subledger_analysis
from ledgerlens.plans.common import LedgerTables, ymd_sql
from ledgerlens.session import work_path

TOTAL = "decimal(28,2)"


def subledger_aging(spark: SparkSession, tables_dir: str, as_of: dt.date = dt.date(2025, 12, 31)) -> DataFrame:
    """Entries and amounts per kind, company and days-past-due bucket as of ``as_of``."""
    rows = LedgerTables(spark, tables_dir).subledger_entries.distinct()
    due = strict_ymd("due_date")
    late = F.datediff(F.lit(as_of), due)
    bucket = (F.when(due.isNull(), "no_due_date").when(late <= 0, "not_due").when(late <= 30, "1-30")
              .when(late <= 60, "31-60").when(late <= 90, "61-90").otherwise(">90"))
    return rows.groupBy("ledger_kind", "company_code", bucket.alias("bucket")).agg(
        F.count(F.lit(1)).alias("n_entries"), F.sum("amount").cast(TOTAL).alias("amount"))


def subledger_party_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entries, amount, date span and most used name per vendor or customer.

    Names are counted per (party, name) first, so a party with many entries
    contributes one row per name variant to the final step.
    """
    rows = LedgerTables(spark, tables_dir).subledger_entries.distinct().withColumn("_d", strict_ymd("date"))
    names = rows.groupBy("ledger_kind", "party_id", "party_name").agg(F.count(F.lit(1)).alias("_n"))
    best = names.groupBy("ledger_kind", "party_id").agg(
        F.min_by("party_name", F.struct((-F.col("_n")).alias("neg"), F.col("party_name"))).alias("party_name"))
    totals = rows.groupBy("ledger_kind", "party_id").agg(
        F.count(F.lit(1)).alias("n_entries"), F.sum("amount").cast(TOTAL).alias("amount"),
        F.min("_d").alias("first_date"), F.max("_d").alias("last_date"))
    return totals.join(best, ["ledger_kind", "party_id"]).select(
        "ledger_kind", "party_id", "n_entries", "amount", "first_date", "last_date", "party_name")


def subledger_duplicate_invoices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents recorded under at least two different entry ids."""
    rows = LedgerTables(spark, tables_dir).subledger_entries
    keys = ["ledger_kind", "party_id", "document_no", "amount"]
    ids = rows.select(*keys, "entry_id").distinct()
    out = ids.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_entries"),
                                 F.sort_array(F.collect_list("entry_id")).alias("entry_ids"))
    return out.filter(F.col("n_entries") >= 2)


def subledger_ledger_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Subledger against general-ledger totals per company, control account and month.

    Both sides are aggregated before the full outer join, so the join sees
    one row per (company, account, month) from each side.
    """
    t = LedgerTables(spark, tables_dir)
    sub = t.subledger_entries.distinct().withColumn("month", month_text(strict_ymd("date"))).filter(
        F.col("month").isNotNull())
    sub_tot = sub.groupBy("company_code", "account", "month").agg(F.sum("amount").cast(TOTAL).alias("sub_total"))
    control = t.subledger_entries.select("account").distinct()
    gl = t.journal_lines.filter(F.col("amount").isNotNull() & F.col("effective_date").isNotNull()
                                & F.col("company_code").isNotNull()).join(control, "account", "left_semi")
    gl_tot = gl.groupBy("company_code", "account", month_text("effective_date").alias("month")).agg(
        F.sum("amount").cast(TOTAL).alias("gl_total"))
    both = sub_tot.join(gl_tot, ["company_code", "account", "month"], "full_outer")
    zero = F.lit(0).cast(TOTAL)
    s, g = F.coalesce("sub_total", zero), F.coalesce("gl_total", zero)
    return both.select("company_code", "account", "month", s.cast(TOTAL).alias("sub_total"),
                       g.cast(TOTAL).alias("gl_total"), (g - s).cast(TOTAL).alias("difference"))


def analyze_subledger(spark: SparkSession, tables_dir: str, kind: str = "vendor",
                      target: str | None = None) -> DataFrame:
    """Score the ``kind`` subledger (vendor or revenue) and publish it; returns the published rows."""
    entries = LedgerTables(spark, tables_dir).subledger_entries
    return run_subledger_analysis(entries, kind, target or work_path(spark, f"subledger_{kind}")).entries


# Reference SQL (DuckDB) for the jobs above; see ``ledgerlens.plans.common``.

SUBLEDGER_AGING_SQL = f"""
WITH r AS (SELECT DISTINCT * FROM subledger_entries),
d AS (SELECT *, {ymd_sql('due_date')} AS due FROM r)
SELECT ledger_kind, company_code,
       CASE WHEN due IS NULL THEN 'no_due_date' WHEN DATE '2025-12-31' - due <= 0 THEN 'not_due'
            WHEN DATE '2025-12-31' - due <= 30 THEN '1-30' WHEN DATE '2025-12-31' - due <= 60 THEN '31-60'
            WHEN DATE '2025-12-31' - due <= 90 THEN '61-90' ELSE '>90' END AS bucket,
       count(*) AS n_entries, CAST(sum(amount) AS DECIMAL(28,2)) AS amount
FROM d GROUP BY 1, 2, 3
"""

SUBLEDGER_PARTY_SUMMARY_SQL = f"""
WITH r AS (SELECT DISTINCT * FROM subledger_entries),
n AS (SELECT ledger_kind, party_id, party_name, count(*) AS c FROM r GROUP BY 1, 2, 3),
b AS (SELECT ledger_kind, party_id, party_name FROM (
        SELECT *, row_number() OVER (PARTITION BY ledger_kind, party_id ORDER BY c DESC, party_name) AS rk FROM n)
      WHERE rk = 1)
SELECT r.ledger_kind, r.party_id, count(*) AS n_entries, CAST(sum(r.amount) AS DECIMAL(28,2)) AS amount,
       min({ymd_sql('r.date')}) AS first_date, max({ymd_sql('r.date')}) AS last_date, any_value(b.party_name) AS party_name
FROM r JOIN b ON b.ledger_kind = r.ledger_kind AND b.party_id = r.party_id GROUP BY 1, 2
"""

SUBLEDGER_DUPLICATE_INVOICES_SQL = """
SELECT ledger_kind, party_id, document_no, amount, count(DISTINCT entry_id) AS n_entries,
       list_sort(list(DISTINCT entry_id)) AS entry_ids
FROM subledger_entries GROUP BY 1, 2, 3, 4 HAVING count(DISTINCT entry_id) >= 2
"""

SUBLEDGER_LEDGER_RECONCILIATION_SQL = f"""
WITH r AS (SELECT DISTINCT * FROM subledger_entries),
s AS (SELECT company_code, account, strftime({ymd_sql('date')}, '%Y-%m') AS month, sum(amount) AS sub_total
      FROM r WHERE {ymd_sql('date')} IS NOT NULL GROUP BY 1, 2, 3),
g AS (SELECT company_code, account, strftime(effective_date, '%Y-%m') AS month, sum(amount) AS gl_total
      FROM journal_lines
      WHERE amount IS NOT NULL AND effective_date IS NOT NULL AND company_code IS NOT NULL
        AND account IN (SELECT account FROM subledger_entries)
      GROUP BY 1, 2, 3)
SELECT coalesce(s.company_code, g.company_code) AS company_code, coalesce(s.account, g.account) AS account,
       coalesce(s.month, g.month) AS month, CAST(coalesce(s.sub_total, 0) AS DECIMAL(28,2)) AS sub_total,
       CAST(coalesce(g.gl_total, 0) AS DECIMAL(28,2)) AS gl_total,
       CAST(coalesce(g.gl_total, 0) - coalesce(s.sub_total, 0) AS DECIMAL(28,2)) AS difference
FROM s FULL OUTER JOIN g ON s.company_code = g.company_code AND s.account = g.account AND s.month = g.month
"""

ANALYZE_SUBLEDGER_SQL = f"""
WITH r AS (SELECT *, {ymd_sql('date')} AS date_value FROM subledger_entries WHERE ledger_kind = 'vendor'),
d AS (SELECT party_id, document_no, amount, count(*) AS c FROM r GROUP BY 1, 2, 3)
SELECT r.entry_id, r.party_id, r.document_no, r.date_value, r.amount,
       CAST(100 * (CASE WHEN r.date_value IS NULL THEN 40 ELSE 0 END + CASE WHEN d.c > 1 THEN 30 ELSE 0 END
                   + CASE WHEN abs(r.amount) >= 100000 THEN 30 ELSE 0 END) AS INTEGER) AS risk
FROM r JOIN d ON d.party_id = r.party_id AND d.document_no = r.document_no AND d.amount = r.amount
"""
