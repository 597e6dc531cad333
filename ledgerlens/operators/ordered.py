"""Operators that depend on an order: latest runs, top-k, gaps, running sums, copies.

None of them sorts a whole table in one task.  Orders that span the table
(sequence gaps, cumulative amounts) are range-partitioned so each task sorts
one slice, and the per-slice summaries - one row per partition - are
combined afterwards.  Per-group top-k lets Spark keep only the best rows of
each group on the map side before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.dates import strict_ymd
from ledgerlens.operators.joins import broadcast_if_small, estimated_bytes
from ledgerlens.session import ensure_checkpoint_dir


def completed_runs(runs: DataFrame) -> DataFrame:
    """Runs that finished: status ``COMPLETED`` and a completion time."""
    return runs.filter((F.col("status") == "COMPLETED") & F.col("completed_ts").isNotNull())


def ranked_runs(runs: DataFrame) -> DataFrame:
    """Completed runs numbered per analysis, newest first (``run_rank`` 1 is the latest).

    Newest means greatest ``completed_ts``; ties go to the greater result id.
    """
    w = Window.partitionBy("analysis_id").orderBy(F.col("completed_ts").desc(), F.col("analysis_result_id").desc())
    return completed_runs(runs).withColumn("run_rank", F.row_number().over(w))


def latest_runs(runs: DataFrame) -> DataFrame:
    """Each analysis's most recent completed run."""
    return ranked_runs(runs).filter(F.col("run_rank") == 1).drop("run_rank")


def latest_result_lines(results: DataFrame, runs: DataFrame) -> DataFrame:
    """Result lines of each analysis's latest run, with ``analysis_id`` added.

    The run table is tiny, so it is broadcast (after a size check) and the
    result lines are never shuffled for this step.
    """
    latest = broadcast_if_small(latest_runs(runs).select("analysis_result_id", "analysis_id"))
    return results.join(latest, "analysis_result_id", "inner")


def newest_run_with_results(results: DataFrame, runs: DataFrame) -> str | None:
    """Id of the newest completed run that has result lines (None if there is none).

    Completed runs are few; they are tried newest first, each with a probe
    ``filter(run).limit(1)`` that Parquet answers from row-group statistics
    and stops at the first row, instead of scanning every result line.
    """
    candidates = completed_runs(runs).orderBy(
        F.col("completed_ts").desc(), F.col("analysis_result_id").desc()).select("analysis_result_id").collect()
    for row in candidates:
        run = row[0]
        if results.filter(F.col("analysis_result_id") == run).limit(1).count() > 0:
            return run
    return None


def top_k_per_group(df: DataFrame, group: str | Sequence[str], order: Sequence, k: int,
                    rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group under ``order``, numbered 1..k.

    A ``row_number() <= k`` filter lets Spark insert a partial group limit
    before the shuffle, so a group holding a large share of the rows sends
    at most ``k`` rows per map task.
    """
    group = [group] if isinstance(group, str) else list(group)
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= k)


def _range_slices(df: DataFrame, order: Sequence[str], n_slices: int | None) -> DataFrame:
    """Range-partition ``df`` on ``order`` and record each row's slice number.

    The result is checkpointed (to the shared checkpoint folder) so every
    later use sees the same slices.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = n_slices or slice_count(df)
    return df.repartitionByRange(n, *order).withColumn("_slice", F.spark_partition_id()).checkpoint(eager=True)


def _one_task_per_slice(sliced: DataFrame) -> DataFrame:
    """``sliced`` with each slice in a task of its own, for windows partitioned by ``_slice``.

    Hashing the slice numbers would put several slices into one task, more of
    them the more slices there are.
    """
    return sliced.repartitionById(sliced.rdd.getNumPartitions(), "_slice")


def number_rows(df: DataFrame, key: str, order: Sequence[str], number_col: str, n_slices: int | None = None) -> DataFrame:
    """Rows numbered 1, 2, ... within each ``key`` by ``order`` (nulls first), without gathering a key in one task.

    The rows are range-partitioned by key and order and numbered within each
    slice.  At most one key continues from earlier slices into a slice, so
    the counts to add are no more than the slices and are broadcast.  Their
    number follows the optimizer's size estimate, which is only right for
    tables as read, not after joins; store such input first.
    """
    sliced = _range_slices(df, [key, *order], n_slices)
    counts = sliced.groupBy("_slice", key).agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(key).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.withColumn("_before", F.sum("_n").over(earlier)).filter(F.col("_before") > 0).select(
        F.col("_slice").alias("_in"), F.col(key).alias("_of"), "_before")
    number = F.row_number().over(Window.partitionBy("_slice", key).orderBy(*order))
    return sliced.withColumn("_number", number).join(
        F.broadcast(before), (F.col("_slice") == F.col("_in")) & F.col(key).eqNullSafe(F.col("_of")), "left").withColumn(
        number_col, F.col("_number") + F.coalesce("_before", F.lit(0))).drop("_slice", "_number", "_before", "_in", "_of")


# Compressed columns take ten to fifteen times as much memory once a task sorts them as rows.
SLICE_BYTES = 16 * 1024 * 1024


def slice_count(df: DataFrame) -> int:
    """About one slice per 16 MB of estimated input, and at least one per core."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    size = estimated_bytes(df)
    if size is None:
        return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(1, cores, -(-size // SLICE_BYTES))


def sequence_gaps(df: DataFrame, column: str, n_slices: int | None = None) -> DataFrame:
    """Ranges of integers missing between consecutive distinct values of ``column``.

    One row per pair of consecutive distinct values ``a < b`` with
    ``b - a > 1``: ``gap_start = a + 1``, ``gap_end = b - 1``, ``n_missing``.
    Values are range-partitioned; gaps inside a slice come from ``lag`` over
    that slice, gaps between slices from the per-slice minimum and maximum
    (one row per slice).
    """
    values = df.select(F.col(column).alias("v")).filter(F.col("v").isNotNull()).distinct()
    sliced = _range_slices(values, ["v"], n_slices)
    w = Window.partitionBy("_slice").orderBy("v")
    inner = _one_task_per_slice(sliced).withColumn("a", F.lag("v").over(w)).select("a", F.col("v").alias("b"))
    bounds = sliced.groupBy("_slice").agg(F.min("v").alias("lo"), F.max("v").alias("hi"))
    across = bounds.withColumn("a", F.lag("hi").over(Window.orderBy("_slice"))).select(
        "a", F.col("lo").alias("b"))
    pairs = inner.unionByName(across).filter(F.col("a").isNotNull() & (F.col("b") - F.col("a") > 1))
    return pairs.select(
        (F.col("a") + 1).alias("gap_start"), (F.col("b") - 1).alias("gap_end"),
        (F.col("b") - F.col("a") - 1).alias("n_missing"),
    )


def monetary_unit_sample(df: DataFrame, value: str, order: Sequence[str], n: int = 500,
                         start: Fraction | float | str = Fraction(1, 2),
                         n_slices: int | None = None) -> DataFrame:
    """Systematic monetary-unit selection: rows hit by points ``(start + k) * total / n``.

    Rows are taken in ``order``; row ``i`` covers ``(c[i-1], c[i]]`` of the
    cumulative ``abs(value)``.  ``hits`` counts the points a row covers; rows
    with no hit are dropped.  A row at least one interval wide is always
    selected.  The cumulative sum is computed per range slice and offset by
    the totals of earlier slices.  Hit counts use exact integer arithmetic
    on cents: point k lies at or below ``c`` when ``(p + k q) T <= q n c``
    for ``start = p / q``.
    """
    frac = Fraction(str(start)) if not isinstance(start, Fraction) else start
    if not 0 <= frac < 1:
        raise ValueError("start must be in [0, 1)")
    p, q = frac.numerator, frac.denominator
    rows = df.filter(F.col(value).isNotNull() & (F.col(value) != 0)).withColumn(
        "_cents", (F.abs(F.col(value)) * 100).cast("decimal(38,0)"))
    sliced = _range_slices(rows, list(order), n_slices)
    totals = sliced.groupBy("_slice").agg(F.sum("_cents").alias("_slice_total"))
    offsets = totals.select(
        "_slice",
        F.coalesce(F.sum("_slice_total").over(Window.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_offset"),
        F.sum("_slice_total").over(Window.partitionBy()).alias("_total"),
    )
    w = Window.partitionBy("_slice").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = _one_task_per_slice(sliced).withColumn("_run", F.sum("_cents").over(w))
    # ``offsets`` has one row per slice (the number of slices is fixed above),
    # so broadcasting it is bounded whatever the data size.
    joined = running.join(F.broadcast(offsets), "_slice")
    c_hi = (F.col("_offset") + F.col("_run")).cast("decimal(38,0)")
    c_lo = (c_hi - F.col("_cents")).cast("decimal(38,0)")

    def numerator(c):
        return (F.lit(q * n).cast("decimal(38,0)") * c
                - F.lit(p).cast("decimal(38,0)") * F.col("_total")).cast("decimal(38,0)")

    def points_upto(num_col):
        # ``div`` is exact integral division: truncation, which is floor for num >= 0.
        return F.when(F.col(num_col) < 0, F.lit(0)).otherwise(
            F.least(F.expr(f"{num_col} div _den") + 1, F.lit(n)))

    out = joined.withColumns({
        "_den": (F.lit(q).cast("decimal(38,0)") * F.col("_total")).cast("decimal(38,0)"),
        "_num_hi": numerator(c_hi),
        "_num_lo": numerator(c_lo),
    })
    out = out.withColumn("hits", (points_upto("_num_hi") - points_upto("_num_lo")).cast("int"))
    return out.filter(F.col("hits") > 0).drop(
        "_cents", "_slice", "_run", "_offset", "_total", "_den", "_num_hi", "_num_lo")


def number_copies(df: DataFrame, occurrence: str = "occurrence", chunk: int = 10_000) -> DataFrame:
    """Every row with ``occurrence`` numbering identical rows 1, 2, ... .

    Identical rows are counted with one aggregate (combined map-side), then
    regenerated in chunks of up to ``chunk`` numbers that are spread over
    tasks, so one huge group of copies neither builds a huge array nor lands
    in one task.
    """
    cols = df.columns
    counts = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    first = F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("_copies"), F.lit(chunk).cast("bigint")))
    chunks = counts.withColumn("_first", first).repartition(F.col("_first"), *[F.col(f"`{c}`") for c in cols])
    last = F.least(F.col("_first") + chunk - 1, F.col("_copies"))
    return chunks.withColumn(occurrence, F.explode(F.sequence("_first", last).cast("array<int>"))).drop("_first", "_copies")


def run_pairs(runs: DataFrame) -> DataFrame:
    """Per analysis with at least two completed runs: its latest and previous result ids."""
    ranked = ranked_runs(runs)
    latest = ranked.filter(F.col("run_rank") == 1).select("analysis_id", F.col("analysis_result_id").alias("latest_id"))
    previous = ranked.filter(F.col("run_rank") == 2).select("analysis_id", F.col("analysis_result_id").alias("previous_id"))
    return latest.join(previous, "analysis_id", "inner")


def compare_runs(results: DataFrame, runs: DataFrame) -> DataFrame:
    """Line-by-line change between each analysis's previous and latest run.

    A full outer join on (analysis, rowid) of the two runs' lines gives
    ``risk_before``, ``risk_after`` and ``change``: added, removed, up, down
    or same.
    """
    pairs = broadcast_if_small(run_pairs(runs))
    before = results.join(pairs, results["analysis_result_id"] == pairs["previous_id"]).select(
        "analysis_id", "rowid", F.col("risk").alias("risk_before"))
    after = results.join(pairs, results["analysis_result_id"] == pairs["latest_id"]).select(
        "analysis_id", "rowid", F.col("risk").alias("risk_after"))
    both = before.join(after, ["analysis_id", "rowid"], "full_outer")
    change = (F.when(F.col("risk_before").isNull(), "added").when(F.col("risk_after").isNull(), "removed")
              .when(F.col("risk_after") > F.col("risk_before"), "up")
              .when(F.col("risk_after") < F.col("risk_before"), "down").otherwise("same"))
    return both.select("analysis_id", "rowid", "risk_before", "risk_after", change.alias("change"))


def earliest_text_date(c) -> F.Column:
    """Minimum of a year-month-day text column, parsed."""
    return F.min(strict_ymd(c))
