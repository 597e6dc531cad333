"""Batch jobs over the ledger feed: quarantine report and merge into the ledger."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.plans.common import LedgerTables
from ledgerlens.session import work_path
from ledgerlens.sources.tables import overwrite_path
from ledgerlens.streaming.feed import feed_quarantine as quarantine_records
from ledgerlens.streaming.feed import loadable, parse_feed


def feed_quarantine(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Feed records that cannot be loaded, with the reason; written to ``target`` and read back."""
    out = quarantine_records(LedgerTables(spark, tables_dir).ledger_feed)
    target = target or work_path(spark, "feed_quarantine")
    overwrite_path(out, target)
    return spark.read.parquet(target)


MERGED_COLUMNS = ["rowid", "txid", "account", "effective_date", "amount"]


def merge_feed_into_ledger(ledger: DataFrame, feed: DataFrame) -> DataFrame:
    """Insert-if-absent merge of feed records into the ledger by ``rowid``.

    The ledger keeps one line per ``rowid`` (first by source, then line
    number, then content) and wins over the feed; feed rowids not in the ledger are
    inserted (first record by ``seq``).  ``origin`` says where each row
    came from.  Both sides are grouped together, once, with the ledger
    taking precedence.
    """
    def ranked(rows: DataFrame, origin: str, source: Column, position: str) -> DataFrame:
        order = F.struct(F.lit(origin == "feed").alias("feed"), source.cast("string").alias("source_id"),
                         F.col(position).cast("bigint").alias("position"), *MERGED_COLUMNS[1:])
        return rows.select("rowid", order.alias("order"), F.struct(*MERGED_COLUMNS[1:], F.lit(origin).alias("origin")).alias("line"))

    both = ranked(ledger.filter(F.col("rowid").isNotNull()), "ledger", F.col("source_id"), "line_no").union(
        ranked(loadable(parse_feed(feed)), "feed", F.lit(None), "seq"))
    return both.groupBy("rowid").agg(F.min_by("line", "order").alias("line")).select("rowid", "line.*")


def upsert_ledger_lines(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Merge the feed into the batch ledger by line id and write the merged table."""
    t = LedgerTables(spark, tables_dir)
    merged = merge_feed_into_ledger(t.journal_lines, t.ledger_feed)
    target = target or work_path(spark, "merged_ledger")
    overwrite_path(merged, target)
    return spark.read.parquet(target)


# Reference SQL (DuckDB) for the feed jobs; see ``ledgerlens.plans.common``.

PARSED_FEED_SQL = """
WITH p AS (
  SELECT seq, file_name, line_no, payload,
         CASE WHEN json_valid(payload) THEN payload END AS valid_json
  FROM ledger_feed),
v AS (SELECT *, coalesce(json_type(valid_json) = 'OBJECT', false) AS obj FROM p),
q AS (SELECT *, CAST(CASE WHEN obj THEN valid_json END AS JSON) AS js FROM v),
f AS (
  SELECT *, js->>'rowid' AS t_rowid, js->>'txid' AS t_txid, js->>'effective_date' AS t_date,
         js->>'amount' AS t_amount
  FROM q),
g AS (
  SELECT *, TRY_CAST(t_rowid AS BIGINT) AS rowid, TRY_CAST(t_txid AS BIGINT) AS txid,
         CASE WHEN regexp_full_match(t_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN CAST(try_strptime(t_date, '%Y-%m-%d') AS DATE) END AS effective_date,
         TRY_CAST(t_amount AS DECIMAL(18,2)) AS amount,
         js->>'company_code' AS company_code,
         js->>'account' AS account,
         js->>'currency' AS currency,
         js->>'entered_by' AS entered_by,
         js->>'memo' AS memo
  FROM f)
SELECT *,
  CASE WHEN NOT obj THEN 'malformed' WHEN t_rowid IS NULL THEN 'missing_rowid'
       WHEN (t_rowid IS NOT NULL AND rowid IS NULL) OR (t_txid IS NOT NULL AND txid IS NULL)
         OR (t_date IS NOT NULL AND effective_date IS NULL) OR (t_amount IS NOT NULL AND amount IS NULL)
       THEN 'bad_value' END AS reason
FROM g
"""

FEED_QUARANTINE_SQL = f"""
SELECT seq, file_name, line_no, reason FROM ({PARSED_FEED_SQL}) WHERE reason IS NOT NULL
"""

FIRST_FEED_RECORDS_SQL = f"""
SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY rowid ORDER BY seq) AS rk FROM ({PARSED_FEED_SQL})
  WHERE rowid IS NOT NULL AND (reason IS NULL OR reason = 'bad_value')) WHERE rk = 1
"""

STREAM_LEDGER_FEED_SQL = f"""
SELECT rowid, txid, company_code, account, effective_date, amount, currency, entered_by, memo, seq
FROM ({FIRST_FEED_RECORDS_SQL})
"""

STREAM_DAILY_COMPANY_TOTALS_SQL = f"""
SELECT company_code, effective_date, count(*) AS n_records, CAST(sum(amount) AS DECIMAL(28,2)) AS net_amount
FROM ({FIRST_FEED_RECORDS_SQL}) GROUP BY 1, 2
"""

STREAM_NEW_TASK_CANDIDATES_SQL = f"""
WITH s AS (
  SELECT *, CAST(100 * (CASE WHEN dayofweek(effective_date) IN (0, 6) THEN 20 ELSE 0 END
                        + CASE WHEN effective_date = last_day(effective_date) THEN 20 ELSE 0 END
                        + CASE WHEN amount < 0 THEN 25 ELSE 0 END) AS INTEGER) AS risk
  FROM ({FIRST_FEED_RECORDS_SQL}))
SELECT rowid, seq, txid, company_code, effective_date, amount, risk FROM s WHERE risk >= 4000
"""

UPSERT_LEDGER_LINES_SQL = f"""
WITH t AS (
  SELECT rowid, txid, account, effective_date, amount FROM (
    SELECT *, row_number() OVER (PARTITION BY rowid ORDER BY source_id NULLS FIRST, line_no NULLS FIRST,
                                 txid NULLS FIRST, account NULLS FIRST, effective_date NULLS FIRST,
                                 amount NULLS FIRST) AS rk
    FROM journal_lines WHERE rowid IS NOT NULL) WHERE rk = 1),
s AS (SELECT rowid, txid, account, effective_date, amount FROM ({FIRST_FEED_RECORDS_SQL}))
SELECT *, 'ledger' AS origin FROM t
UNION ALL
SELECT *, 'feed' AS origin FROM s WHERE rowid NOT IN (SELECT rowid FROM t)
"""
