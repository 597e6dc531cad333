"""Grouped summaries of ledger lines, result lines, tasks and subledgers.

Every summary is a ``groupBy``/``agg`` with partial (map-side) aggregation,
so a key that holds a large share of the rows - the suspense account, a big
transaction, one party - is combined on each executor before the shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.functions.dates import is_month_end, month_text, strict_ymd
from ledgerlens.functions.risk import risk_band

TOTAL = "decimal(28,2)"


def _count() -> F.Column:
    return F.count(F.lit(1))


def _count_if(cond) -> F.Column:
    return F.sum(F.when(cond, 1).otherwise(0)).cast("bigint")


def rollup_transactions(lines: DataFrame, by: Sequence[str] = ("analysis_result_id", "txid"),
                        date_col: str = "effective_date") -> DataFrame:
    """One row per transaction: highest line risk, line count, net amount, earliest date.

    ``date_col`` may hold year-month-day text; it is parsed before taking
    the minimum.
    """
    date = F.col(date_col)
    if isinstance(lines.schema[date_col].dataType, T.StringType):
        date = strict_ymd(date)
    return lines.groupBy(*by).agg(
        F.max("risk").cast("int").alias("risk"),
        _count().alias("n_lines"),
        F.sum("amount").cast(TOTAL).alias("net_amount"),
        F.min(date).alias("effective_date"),
    )


def risk_overview(lines: DataFrame, by: Sequence[str] = ("analysis_result_id", "company_code")) -> DataFrame:
    """Rows, net and gross amount per group and ten-point risk band."""
    return lines.groupBy(*by, risk_band("risk").alias("risk_band")).agg(
        _count().alias("n_lines"),
        F.sum("amount").cast(TOTAL).alias("net_amount"),
        F.sum(F.abs("amount")).cast(TOTAL).alias("gross_amount"),
    )


def risk_by_month(lines: DataFrame, high: int = 3000) -> DataFrame:
    """Lines, high-risk lines and mean risk per run and ``yyyy-MM`` month."""
    month = month_text(strict_ymd("effective_date"))
    return lines.groupBy("analysis_result_id", month.alias("month")).agg(
        _count().alias("n_lines"),
        _count_if(F.col("risk") >= high).alias("n_high"),
        F.avg(F.col("risk").cast("double")).alias("mean_risk"),
    )


def source_inventory(sources: DataFrame, lines: DataFrame) -> DataFrame:
    """Each source file with its line count and effective-date span (0 and null if empty)."""
    per_source = lines.groupBy("source_id").agg(
        _count().alias("n_lines"), F.min("effective_date").alias("first_date"),
        F.max("effective_date").alias("last_date"),
    )
    out = sources.select("source_id", "file_name", "uploaded_ts").join(per_source, "source_id", "left")
    return out.select(
        "source_id", "file_name", "uploaded_ts",
        F.coalesce("n_lines", F.lit(0)).cast("bigint").alias("n_lines"), "first_date", "last_date",
    )


def trial_balance(lines: DataFrame) -> DataFrame:
    """Debits, credits (negative) and net per company, account and calendar year."""
    rows = lines.filter(F.col("effective_date").isNotNull() & F.col("amount").isNotNull())
    return rows.groupBy("company_code", "account", F.year("effective_date").alias("year")).agg(
        F.coalesce(F.sum(F.when(F.col("amount") > 0, F.col("amount"))), F.lit(0)).cast(TOTAL).alias("debit"),
        F.coalesce(F.sum(F.when(F.col("amount") < 0, F.col("amount"))), F.lit(0)).cast(TOTAL).alias("credit"),
        F.sum("amount").cast(TOTAL).alias("net"),
        _count().alias("n_lines"),
    ).select("company_code", "account", "year", "debit", "credit", "net", "n_lines")


def month_end_counts(lines: DataFrame) -> DataFrame:
    """Lines per company and month, and those on the last day and last three days."""
    d = F.col("effective_date")
    rows = lines.filter(d.isNotNull())
    return rows.groupBy("company_code", month_text(d).alias("month")).agg(
        _count().alias("n_lines"),
        _count_if(is_month_end(d)).alias("n_last_day"),
        _count_if(F.datediff(F.last_day(d), d) < 3).alias("n_last3"),
    )


def normalized_currency(c="currency") -> F.Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.upper(F.trim(c))


def transaction_balance_check(lines: DataFrame) -> DataFrame:
    """Transactions that do not net to zero per currency, or have lines without an amount."""
    out = lines.groupBy("txid", normalized_currency().alias("currency")).agg(
        _count().alias("n_lines"),
        _count_if(F.col("amount").isNull()).alias("n_null_amounts"),
        F.sum("amount").cast(TOTAL).alias("net_amount"),
    )
    return out.filter((F.coalesce(F.col("net_amount"), F.lit(0)) != 0) | (F.col("n_null_amounts") > 0))


def currency_mix(lines: DataFrame) -> DataFrame:
    """Per company: main currency (most rows, ties alphabetical), other and non-standard rows.

    Counted per (company, currency) first; the per-company step then sees
    one row per currency, not one per line.  The main currency holds the
    most rows, so ``n_other`` is the line count minus that maximum.
    """
    per = lines.groupBy("company_code", normalized_currency().alias("cur")).agg(
        _count().alias("n"),
        _count_if(F.col("currency") != normalized_currency()).alias("n_nonstd"),
    )
    out = per.groupBy("company_code").agg(
        F.sum("n").cast("bigint").alias("n_lines"),
        F.count("cur").cast("bigint").alias("n_currencies"),
        F.min_by("cur", F.struct((-F.col("n")).alias("neg_n"), F.col("cur"))).alias("main_currency"),
        F.max("n").alias("_main_n"),
        F.sum("n_nonstd").cast("bigint").alias("n_nonstandard"),
    )
    return out.select(
        "company_code", "n_lines", "n_currencies", "main_currency",
        (F.col("n_lines") - F.col("_main_n")).cast("bigint").alias("n_other"), "n_nonstandard",
    )


def preparer_activity(lines: DataFrame) -> DataFrame:
    """Lines, transactions, manual lines, companies and active span per preparer."""
    return lines.groupBy("entered_by").agg(
        _count().alias("n_lines"),
        F.countDistinct("txid").alias("n_txids"),
        _count_if(F.col("source_system") == "manual").alias("n_manual"),
        F.countDistinct("company_code").alias("n_companies"),
        F.min("entry_ts").alias("first_entry"),
        F.max("entry_ts").alias("last_entry"),
    )


def first_digit(c) -> F.Column:
    """First non-zero digit of ``abs(c)`` for a decimal column (0.05 gives 5)."""
    c = F.col(c) if isinstance(c, str) else c
    return F.regexp_extract(F.abs(c).cast("string"), "[1-9]", 0).cast("int")


def benford_first_digit(lines: DataFrame, by: str = "company_code") -> DataFrame:
    """First-digit counts per group for digits 1..9, with the Benford expectation.

    Zero counts are included: each group's nine digits come from exploding a
    fixed ``sequence(1, 9)``, and the counts are joined null-safely so a null
    group is its own group.
    """
    rows = lines.filter(F.col("amount").isNotNull() & (F.col("amount") != 0))
    counts = rows.groupBy(by, first_digit("amount").alias("digit")).agg(_count().alias("n"))
    totals = counts.groupBy(by).agg(F.sum("n").alias("total"))
    grid = totals.select(F.col(by).alias("_g"), "total", F.explode(F.sequence(F.lit(1), F.lit(9))).alias("_d"))
    joined = grid.join(counts, F.col("_g").eqNullSafe(F.col(by)) & (F.col("_d") == F.col("digit")), "left")
    n = F.coalesce(F.col("n"), F.lit(0)).cast("bigint")
    return joined.select(
        F.col("_g").alias(by), F.col("_d").cast("int").alias("digit"), n.alias("n_lines"),
        (n / F.col("total")).cast("double").alias("share"),
        F.log10(F.lit(1.0) + F.lit(1.0) / F.col("_d")).alias("expected"),
    )


def approx_distinct_profile(df: DataFrame, rsd: float = 0.0125) -> DataFrame:
    """Exact row and null counts and HyperLogLog++ distinct estimates for every column.

    One scan: each row is unpivoted into one (column, 64-bit hash, is-null)
    entry per column and the entries are grouped by column, so every group
    carries a single sketch and map-side partial aggregation sends one small
    buffer per column and task through the shuffle.  Hashing first gives
    every column the same sketch input type; 64-bit hashes make collisions
    negligible next to the sketch's own error.  With ``rsd`` 0.0125 a sketch
    has 2^13 registers (standard error about 1.2%).
    """
    entries = F.array(*[
        F.struct(F.lit(i).alias("i"), F.lit(c).alias("column_name"), F.xxhash64(F.col(c)).alias("h"),
                 F.col(c).isNull().alias("is_null"))
        for i, c in enumerate(df.columns)
    ])
    unpivoted = df.select(F.explode(entries).alias("e")).select("e.*")
    out = unpivoted.groupBy("i", "column_name").agg(
        _count().alias("n_rows"),
        _count_if(F.col("is_null")).alias("n_nulls"),
        F.approx_count_distinct(F.when(~F.col("is_null"), F.col("h")), rsd).cast("double").alias("n_distinct_est"),
    )
    # A table without rows still has its columns.
    names = df.sparkSession.createDataFrame(list(enumerate(df.columns)), "i int, column_name string")
    return F.broadcast(names).join(out.drop("column_name"), "i", "left").fillna(0).orderBy("i").select(
        "column_name", "n_rows", "n_nulls", "n_distinct_est")


def approx_quantiles(df: DataFrame, value, by: str, probs: Sequence[float] = (0.5, 0.9, 0.99),
                     accuracy: int = 10_000, names: Sequence[str] = ("p50", "p90", "p99")) -> DataFrame:
    """Exact counts and approximate quantiles (rank error about n/accuracy) per group."""
    value = F.col(value) if isinstance(value, str) else value
    out = df.groupBy(by).agg(
        _count().alias("n"),
        F.percentile_approx(value, list(probs), accuracy).alias("_q"),
    )
    return out.select(by, "n", *[F.col("_q")[i].alias(name) for i, name in enumerate(names)])


def duplicate_line_candidates(lines: DataFrame) -> DataFrame:
    """Same company, account, amount and day in at least two transactions."""
    keys = ["company_code", "account", "amount", "effective_date"]
    rows = lines.filter(F.col("company_code").isNotNull() & F.col("account").isNotNull()
                        & F.col("amount").isNotNull() & F.col("effective_date").isNotNull())
    per_tx = rows.groupBy(*keys, "txid").agg(_count().alias("n"))
    out = per_tx.groupBy(*keys).agg(
        F.sum("n").cast("bigint").alias("n_lines"),
        _count().alias("n_txids"),
        F.sort_array(F.collect_list("txid")).alias("txids"),
    )
    return out.filter(F.col("n_txids") >= 2)


def duplicate_tasks(tasks: DataFrame, key: Sequence[str] = ("analysis_id", "analysis_result_id", "transaction_id", "row_id")) -> DataFrame:
    """Task keys carrying more than one task, with their ids and statuses."""
    out = tasks.groupBy(*key).agg(
        _count().alias("n_tasks"),
        F.sort_array(F.collect_list("task_id")).alias("task_ids"),
        F.sort_array(F.collect_set("status")).alias("statuses"),
    )
    return out.filter(F.col("n_tasks") >= 2)


def reviewer_workload(tasks: DataFrame, reviewers: DataFrame) -> DataFrame:
    """Open, in-progress, resolved and total tasks per reviewer (zeros included)."""
    per = tasks.filter(F.col("assigned_id").isNotNull()).groupBy("assigned_id").agg(
        _count_if(F.col("status") == "OPEN").alias("n_open"),
        _count_if(F.col("status") == "IN_PROGRESS").alias("n_in_progress"),
        _count_if(F.col("status") == "RESOLVED").alias("n_resolved"),
        _count().alias("n_total"),
    )
    out = reviewers.select("id", "email").join(per, F.col("id") == F.col("assigned_id"), "left")
    return out.select("id", "email", *[
        F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("n_open", "n_in_progress", "n_resolved", "n_total")
    ])


def backlog_aging(tasks: DataFrame, as_of, statuses: Iterable[str] = ("OPEN", "IN_PROGRESS")) -> DataFrame:
    """Open tasks per analysis in age buckets 0-30, 31-90, 91-365 and >365 days.

    ``as_of`` must be timezone-aware, so that it names one instant whatever
    the session time zone.
    """
    if getattr(as_of, "tzinfo", None) is None:
        raise ValueError("as_of must be a timezone-aware datetime")
    as_of = F.lit(as_of)
    rows = tasks.filter(F.col("status").isin(*statuses) & (F.col("created_ts") <= as_of))
    age = F.floor((F.unix_micros(as_of) - F.unix_micros("created_ts")) / F.lit(86_400_000_000))
    bucket = (F.when(age <= 30, "0-30").when(age <= 90, "31-90").when(age <= 365, "91-365").otherwise(">365"))
    return rows.groupBy("analysis_id", bucket.alias("bucket")).agg(_count().alias("n_tasks"))


def profile_tables(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per (logical table, column): type, flags, row, null and distinct counts.

    Row and null counts come from one aggregate per table.  Exact distinct
    counts are one ``distinct`` per column: each branch scans a single
    column (Parquet reads only that column) and shuffles only its values,
    instead of expanding every row once per column.  ``filter_only`` and
    ``keyword_search`` come from column metadata when present, otherwise
    ``keyword_search`` is true for text columns.  Arrays count as whole values.
    """
    parts = []
    for logical_name, df in tables.items():
        aggs = [_count().alias("_n_rows")]
        for i, c in enumerate(df.columns):
            aggs.append(_count_if(F.col(c).isNull()).alias(f"_nulls_{i}"))
        wide = df.agg(*aggs)
        rows = []
        for i, f in enumerate(df.schema.fields):
            keyword = f.metadata.get("keyword_search", isinstance(f.dataType, T.StringType))
            filter_only = f.metadata.get("filter_only", False)
            rows.append(F.struct(
                F.lit(f.name).alias("field"), F.lit(f.dataType.simpleString()).alias("data_type"),
                F.lit(bool(filter_only)).alias("filter_only"), F.lit(bool(keyword)).alias("keyword_search"),
                F.col(f"_nulls_{i}").cast("bigint").alias("n_nulls"),
            ))
        counts = wide.select(F.col("_n_rows").alias("n_rows"), F.explode(F.array(*rows)).alias("c")).select(
            F.lit(logical_name).alias("logical_name"), "c.field", "c.data_type", "c.filter_only",
            "c.keyword_search", "n_rows", "c.n_nulls",
        )
        distincts = None
        for c in df.columns:
            d = df.select(F.col(c).alias("_v")).distinct().agg(F.count("_v").alias("n_distinct")).select(
                F.lit(c).alias("_field"), "n_distinct")
            distincts = d if distincts is None else distincts.unionByName(d)
        parts.append(counts.join(distincts, F.col("field") == F.col("_field")).drop("_field"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def expected_benford(digit: int) -> float:
    """Benford's expected share of first digit ``digit``."""
    return math.log10(1 + 1 / digit)
