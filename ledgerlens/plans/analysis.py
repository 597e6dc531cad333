"""Analysis runs: validate a ledger, score it, write line and transaction results.

A run is blocked, writing nothing, when the ledger uses accounts without a
verified chart-of-accounts row.  Otherwise every line is scored and the
results are written under a new ``analysis_result_id``: result tables are
partitioned by that id, so earlier runs stay readable and a query for one
run reads only its folder.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.functions.dates import strict_ymd
from ledgerlens.operators import aggregations as agg
from ledgerlens.operators import joins
from ledgerlens.operators.mapping import map_columns
from ledgerlens.operators.scoring import Rule, score, score_ledger
from ledgerlens.schemas import SUBLEDGER_ENTRIES
from ledgerlens.sources.ingest import loaded_sources
from ledgerlens.sources.tables import path_exists

CHECKS = ("missing_effective_date", "missing_amount", "missing_company_code", "unverified_account",
          "duplicate_rowid", "out_of_period")
LINE_RESULT_COLUMNS = ["rowid", "txid", "source_id", "account", "effective_date", "amount", "risk",
                       "analysis_result_id"]


class RunBlocked(RuntimeError):
    """An analysis run stopped by pre-flight validation; ``outcome`` holds the details."""

    def __init__(self, message: str, outcome: "AnalysisOutcome"):
        super().__init__(message)
        self.outcome = outcome


@dataclass
class AnalysisOutcome:
    """What a run produced: validation, blocking accounts and (unless blocked) results."""

    validation: DataFrame
    unverified: DataFrame
    blocked: bool
    analysis_result_id: str | None = None
    lines: DataFrame | None = None
    transactions: DataFrame | None = None
    extra: dict = field(default_factory=dict)


def validation_report(lines: DataFrame, sources: DataFrame, chart: DataFrame, periods: DataFrame) -> DataFrame:
    """Per source file and check, the number of its lines failing the check.

    Checks: missing effective date, amount or company code; account without
    a verified chart row; ``rowid`` repeated among all lines of the same
    analysis; effective date outside the period the file is bound to.  Only
    unverified accounts block a run.  Counts come from one aggregate per
    source; repeated row ids are counted per (analysis, source, rowid) first,
    so a heavily repeated id costs one row per source, not one per line.
    """
    src = sources.select("source_id", "analysis_id", "period_id")
    verified = joins.broadcast_if_small(
        chart.filter(F.col("verified")).select(F.col("account").alias("_vacct")).distinct())
    bounds = joins.broadcast_if_small(periods.select(
        F.col("period_id").alias("_pid"), F.col("start_date").alias("_ps"), F.col("end_date").alias("_pe")))
    staged = joins.attach_analysis(lines, src, ("analysis_id", "period_id"))
    staged = staged.join(verified, F.col("account") == F.col("_vacct"), "left").join(
        bounds, F.col("period_id") == F.col("_pid"), "left")
    d = F.col("effective_date")
    outside = d.isNotNull() & (F.col("_ps").isNull() | (d < F.col("_ps")) | (d > F.col("_pe")))

    def count_if(c):
        return F.sum(F.when(c, 1).otherwise(0)).cast("bigint")

    per_source = staged.groupBy("source_id").agg(
        count_if(d.isNull()).alias("missing_effective_date"),
        count_if(F.col("amount").isNull()).alias("missing_amount"),
        count_if(F.col("company_code").isNull()).alias("missing_company_code"),
        count_if(F.col("_vacct").isNull()).alias("unverified_account"),
        count_if(outside).alias("out_of_period"),
    )
    per_id = staged.filter(F.col("rowid").isNotNull()).groupBy("analysis_id", "source_id", "rowid").agg(
        F.count(F.lit(1)).alias("_n"))
    per_id = per_id.withColumn("_total", F.sum("_n").over(Window.partitionBy("analysis_id", "rowid")))
    dups = per_id.filter(F.col("_total") > 1).groupBy("source_id").agg(
        F.sum("_n").cast("bigint").alias("duplicate_rowid"))
    report = src.select("source_id").join(per_source, "source_id", "left").join(dups, "source_id", "left")
    stacked = ", ".join(f"'{c}', CAST(coalesce({c}, 0) AS BIGINT)" for c in CHECKS)
    long = report.selectExpr("source_id", f"stack({len(CHECKS)}, {stacked}) AS (check, n_rows)")
    return long.withColumn("blocking", (F.col("check") == "unverified_account") & (F.col("n_rows") > 0))


def analysis_ledger(lines: DataFrame, sources: DataFrame, analysis_id: str) -> DataFrame:
    """Lines whose source file belongs to ``analysis_id``."""
    ids = sources.filter(F.col("analysis_id") == analysis_id).select("source_id")
    return lines.join(joins.broadcast_if_small(ids), "source_id", "left_semi")


def run_analysis(ledger: DataFrame, sources: DataFrame, chart: DataFrame, periods: DataFrame,
                 results_root: str, rules: list[Rule] | None = None,
                 analysis_result_id: str | None = None, engagement_id: str | None = None) -> AnalysisOutcome:
    """Validate ``ledger`` and, unless blocked, score it and write result tables.

    Line results go to ``<results_root>/lines`` and transaction results to
    ``<results_root>/transactions``, each partitioned by
    ``analysis_result_id``.  The last step records the run, so that
    :func:`analysis_runs_table` lists finished runs only.  When accounts are
    unverified the outcome is blocked and nothing is written;
    ``outcome.unverified`` lists them.
    """
    spark = ledger.sparkSession
    # The report (one row per source file and check) is computed and kept on
    # the executors before any scoring; only the blocking test reaches the driver.
    own_sources = sources.join(ledger.select("source_id").distinct(), "source_id", "left_semi")
    report = validation_report(ledger, own_sources, chart, periods).persist()
    unverified = joins.unverified_accounts(ledger, chart)
    if report.filter(F.col("blocking")).limit(1).count() > 0:
        return AnalysisOutcome(report, unverified, blocked=True)
    result_id = analysis_result_id or uuid.uuid4().hex
    validation_path = f"{results_root}/validation/analysis_result_id={result_id}"
    report.write.mode("overwrite").parquet(validation_path)
    report.unpersist()
    validation = spark.read.parquet(validation_path)
    scored = score_ledger(ledger, rules, names_col=None).withColumn("analysis_result_id", F.lit(result_id))
    lines_path = f"{results_root}/lines/analysis_result_id={result_id}"
    scored.select(*LINE_RESULT_COLUMNS[:-1], "company_code").write.mode("overwrite").parquet(lines_path)
    written = spark.read.parquet(lines_path).withColumn("analysis_result_id", F.lit(result_id))
    tx = agg.rollup_transactions(written)
    tx_path = f"{results_root}/transactions/analysis_result_id={result_id}"
    tx.drop("analysis_result_id").write.mode("overwrite").parquet(tx_path)
    record_run(sources.join(validation.select("source_id"), "source_id", "left_semi"), results_root, result_id, engagement_id)
    return AnalysisOutcome(
        validation, unverified, blocked=False, analysis_result_id=result_id,
        lines=written.select(*LINE_RESULT_COLUMNS),
        transactions=spark.read.parquet(tx_path).withColumn("analysis_result_id", F.lit(result_id)),
    )


def record_run(sources: DataFrame, results_root: str, result_id: str, engagement_id: str | None = None) -> None:
    """Add a completed run to ``<results_root>/runs``: the analysis of its ``sources`` (the first of several) and the time."""
    sources.agg(F.min("analysis_id").alias("analysis_id")).select(
        F.lit(result_id).alias("analysis_result_id"), "analysis_id", F.lit(engagement_id).cast("string").alias("engagement_id"),
        F.lit("COMPLETED").alias("status"), F.current_timestamp().alias("completed_ts"),
    ).write.mode("append").parquet(f"{results_root}/runs")


def analysis_runs_table(spark: SparkSession, results_root: str) -> DataFrame:
    """All completed runs under ``results_root``, as the latest-run and task jobs read them."""
    return spark.read.parquet(f"{results_root}/runs")


def result_lines_table(spark: SparkSession, results_root: str) -> DataFrame:
    """All runs' line results (partition column ``analysis_result_id`` included)."""
    return spark.read.parquet(f"{results_root}/lines")


def append_sources(spark: SparkSession, ledger_path: str, batch: DataFrame) -> DataFrame:
    """Append ``batch`` lines whose source is not yet in the ledger table at ``ledger_path``.

    Identical lines from different sources are both kept and repeated lines
    within a source stay repeated.  Appending the same batch again adds
    nothing.  Each append writes its own load folder.  Returns the ledger.
    """
    if path_exists(spark, ledger_path):
        batch = batch.join(joins.broadcast_if_small(loaded_sources(spark, ledger_path)), "source_id", "left_anti")
    batch.write.mode("overwrite").parquet(f"{ledger_path.rstrip('/')}/load_id={uuid.uuid4().hex}")
    return spark.read.parquet(ledger_path).drop("load_id")


def rerun_analysis(spark: SparkSession, ledger_path: str, batch: DataFrame, sources: DataFrame,
                   chart: DataFrame, periods: DataFrame, results_root: str,
                   rules: list[Rule] | None = None) -> AnalysisOutcome:
    """Add a batch of source files to an analysis and rescore the whole ledger as a new run.

    Account statistics are taken over the combined ledger, so earlier lines
    may change score.  Earlier runs' results are left untouched.
    """
    ledger = append_sources(spark, ledger_path, batch)
    return run_analysis(ledger, sources, chart, periods, results_root, rules)


@dataclass
class SubledgerRun:
    validation: DataFrame
    entries: DataFrame


def subledger_rules() -> list[Rule]:
    """Subledger rules: unparseable date (40), repeated document for the party (30), large (30).

    ``_same_document`` counts the party's entries of the same kind with equal
    document number and amount.
    """
    return [
        Rule("no_date", F.col("date_value").isNull(), 40),
        Rule("repeated_document", F.col("_same_document") > 1, 30),
        Rule("large", F.abs(F.col("amount")) >= F.lit("100000.00").cast("decimal(18,2)"), 30),
    ]


def analyze_subledger(entries: DataFrame, kind: str, target_path: str, model: T.StructType | None = None,
                      aliases: dict[str, str] | None = None) -> SubledgerRun:
    """Map, validate and score the subledger entries of ``kind`` and overwrite ``target_path``.

    Input columns are mapped onto ``model`` (default: the subledger entry
    schema) by header name, with optional ``aliases``; missing or ambiguous
    fields stop the run before anything is read.

    Validation counts rows with an unparseable or missing date and with a
    missing due date (computed before scoring); it does not block.  Repeated documents are counted
    with one aggregate per (party, document, amount) joined back.
    """
    mapped = map_columns(entries, model or SUBLEDGER_ENTRIES, aliases)
    rows = mapped.filter(F.col("ledger_kind") == kind).withColumn("date_value", strict_ymd("date"))
    validation = rows.agg(
        F.sum(F.when(F.col("date").isNotNull() & F.col("date_value").isNull(), 1).otherwise(0)).cast("bigint").alias("unparseable_date"),
        F.sum(F.when(F.col("date").isNull(), 1).otherwise(0)).cast("bigint").alias("missing_date"),
        F.sum(F.when(F.col("due_date").isNull(), 1).otherwise(0)).cast("bigint").alias("missing_due_date"),
    ).selectExpr("stack(3, 'unparseable_date', unparseable_date, 'missing_date', missing_date, "
                 "'missing_due_date', missing_due_date) AS (check, n_rows)")
    spark = entries.sparkSession
    validation = spark.createDataFrame(validation.collect(), "check string, n_rows bigint")
    docs = rows.groupBy("party_id", "document_no", "amount").agg(F.count(F.lit(1)).alias("_same_document"))
    staged = rows.join(docs, ["party_id", "document_no", "amount"], "left")
    scored = score(staged, subledger_rules(), total_weight=100, names_col=None)
    out = scored.select("entry_id", "party_id", "document_no", "date_value", "amount", "risk")
    out.write.mode("overwrite").parquet(target_path)
    return SubledgerRun(validation, spark.read.parquet(target_path))
