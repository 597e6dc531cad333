"""Tests of internal controls and analytical review: approvals, limits, reversed entries, unusual months."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.functions.dates import utc_date
from ledgerlens.operators.joins import broadcast_if_small
from ledgerlens.sources.tables import read_table


def _own_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ledger lines without copies: rows alike in all but their source count once."""
    return read_table(spark, tables_dir, "journal_lines").drop("source_id").distinct()


def threshold_splitting(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days on which a preparer made several postings from 90% up to just below one approval limit.

    A posting is what one preparer entered in one transaction, day and
    currency; its size is the sum of its positive amounts.
    """
    currency = F.upper(F.trim("currency")).alias("currency")
    postings = _own_lines(spark, tables_dir).groupBy(
        "txid", "entered_by", utc_date("entry_ts").alias("posted_on"), currency).agg(
        F.sum(F.when(F.col("amount") > 0, F.col("amount"))).alias("size"))
    limits = read_table(spark, tables_dir, "approval_limits").select("entered_by", currency, "limit_amount").distinct()
    below = postings.join(broadcast_if_small(limits), ["entered_by", "currency"]).filter(
        (F.col("size") * 10 >= F.col("limit_amount") * 9) & (F.col("size") < F.col("limit_amount")))
    return below.groupBy("entered_by", "posted_on", "currency", "limit_amount").agg(
        F.count(F.lit(1)).alias("n_postings"), F.sum("size").cast("decimal(28,2)").alias("total"),
        F.sort_array(F.collect_list("txid")).alias("txids")).filter("n_postings > 1")


def segregation_of_duties(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions that only their own preparers approved, or nobody; logins compare without case or padding."""
    def people(table: str, column: str, name: str) -> DataFrame:
        return read_table(spark, tables_dir, table).groupBy("txid").agg(
            F.sort_array(F.collect_set(F.lower(F.trim(column)))).alias(name))

    both = people("journal_lines", "entered_by", "preparers").join(people("journal_approvals", "approved_by", "approvers"), "txid", "left")
    both = both.withColumn("approvers", F.coalesce("approvers", F.array().cast("array<string>")))
    breach = F.when(F.size("approvers") == 0, "not_approved").otherwise("self_approved")
    return both.filter(F.size(F.array_except("approvers", "preparers")) == 0).select(
        "txid", breach.alias("breach"), "preparers", "approvers")


def _line_sums(amount: Column) -> Column:
    """A digest of a transaction's lines in any order: sums of two hashes of each line."""
    values = [x for c in ("company_code", "account", "currency") for x in (F.col(c).isNull(), F.col(c))] + [amount]
    return F.concat_ws("|", *[F.sum(F.xxhash64(F.lit(seed), *values).cast("decimal(38,0)")).cast("string") for seed in (1, 2)],
                       F.count(F.lit(1)).cast("string"))


def reversed_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions that a later one undoes: the same lines with every amount's sign turned.

    Transactions with a null amount are left out.  Each transaction meets its
    reversals in one ordered pass over those with the same lines up to the
    sign, not pair by pair.
    """
    whole = _own_lines(spark, tables_dir).groupBy("txid").agg(
        _line_sums(F.col("amount")).alias("lines"), _line_sums(-F.col("amount")).alias("turned"),
        F.min("entry_ts").alias("posted_ts"), F.count_if(F.col("amount").isNull()).alias("n_null")).filter("n_null = 0")
    sides = whole.select("txid", "posted_ts", F.least("lines", "turned").alias("pair"), (F.col("lines") <= F.col("turned")).alias("side"),
                         ((F.col("lines") >= F.col("turned"))).alias("wanted"))
    later = Window.partitionBy("pair").orderBy(-F.unix_micros("posted_ts")).rangeBetween(Window.unboundedPreceding, -1)
    first = lambda side: F.min(F.when(F.col("side") == side, F.struct("posted_ts", "txid"))).over(later)
    found = sides.select("txid", "posted_ts", F.when(F.col("wanted"), first(True)).otherwise(first(False)).alias("by"))
    return found.filter(F.col("by").isNotNull()).select(
        "txid", F.col("by.txid").alias("reversed_by"), "posted_ts", F.col("by.posted_ts").alias("reversed_ts"),
        (F.trunc(utc_date("by.posted_ts"), "month") > F.trunc(utc_date("posted_ts"), "month")).alias("next_month"))


def account_month_outliers(spark: SparkSession, tables_dir: str, deviations: int = 3) -> DataFrame:
    """Months whose net movement is far from that of the account's twelve months before.

    Lines are summed per account, currency and month first, so what follows
    works on a calendar of at most one row per account and month; months
    without lines count as zero.  A month is reported if its total is more
    than ``deviations`` sample standard deviations from the mean, or differs
    at all from twelve equal ones.
    """
    lines = read_table(spark, tables_dir, "journal_lines").filter("effective_date is not null and amount is not null")
    group = ["account", "currency"]
    totals = lines.groupBy("account", F.upper(F.trim("currency")).alias("currency"), F.trunc("effective_date", "month").alias("month")).agg(
        F.sum("amount").cast("decimal(28,2)").alias("total"))
    calendar = totals.groupBy(*group).agg(F.min("month").alias("first"), F.max("month").alias("last")).select(
        *group, F.posexplode(F.sequence("first", "last", F.expr("interval 1 month"))).alias("at", "month"))
    filled = calendar.join(totals, [*group, "month"], "left").withColumn("total", F.coalesce("total", F.lit(0).cast("decimal(28,2)")))
    before = Window.partitionBy(*group).orderBy("month").rowsBetween(-12, -1)
    value = F.col("total").cast("double")
    judged = filled.withColumns({"sum": F.sum("total").over(before), "equal": F.min("total").over(before) == F.max("total").over(before),
                                 "deviation": F.stddev_samp(value).over(before)}).filter("at >= 12")
    # Exact in decimals, so that a month equal to twelve equal ones is never reported.
    gap = F.abs(12 * F.col("total") - F.col("sum"))
    deviation = F.when(F.col("equal"), 0.0).otherwise(F.col("deviation"))
    return judged.filter(gap.cast("double") > 12 * deviations * deviation).select(
        *group, F.date_format("month", "yyyy-MM").alias("month"), "total", (F.col("sum").cast("double") / 12).alias("expected"),
        deviation.alias("deviation"))


ACCOUNT_MONTH_OUTLIERS_SQL = """
WITH m AS (
  SELECT account, upper(trim(currency)) AS currency, date_trunc('month', effective_date) AS month, sum(amount) AS total
  FROM journal_lines WHERE effective_date IS NOT NULL AND amount IS NOT NULL GROUP BY 1, 2, 3),
c AS (
  SELECT account, currency, unnest(generate_series(min(month)::TIMESTAMP, max(month)::TIMESTAMP, INTERVAL 1 MONTH)) AS month
  FROM m GROUP BY 1, 2),
f AS (
  SELECT c.*, CAST(coalesce(m.total, 0) AS DECIMAL(28,2)) AS total FROM c
  LEFT JOIN m ON m.account = c.account AND m.currency = c.currency AND m.month = c.month),
j AS (
  SELECT *, count(*) OVER w AS n, sum(total) OVER w AS s, min(total) OVER w = max(total) OVER w AS equal,
         stddev_samp(CAST(total AS DOUBLE)) OVER w AS sd
  FROM f WINDOW w AS (PARTITION BY account, currency ORDER BY month ROWS BETWEEN 12 PRECEDING AND 1 PRECEDING))
SELECT account, currency, strftime(month, '%Y-%m') AS month, total, CAST(s AS DOUBLE) / 12 AS expected,
       CASE WHEN equal THEN 0 ELSE sd END AS deviation
FROM j WHERE n = 12 AND CASE WHEN equal THEN 12 * total <> s ELSE abs(total - CAST(s AS DOUBLE) / 12) > 3 * sd END
"""
