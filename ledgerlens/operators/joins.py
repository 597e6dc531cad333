"""Joins: dimension lookups, routing, task de-duplication, periods.

Small reference tables (reviewers, routing, chart of accounts, fiscal
periods, runs) are broadcast only after their row count is checked against a
bound; above it the join is left to the planner, which with adaptive
execution picks a shuffle join and splits skewed partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.keys import task_id as task_id_expr

# Largest dimension broadcast to every executor: a row bound checked by
# counting (at most this many rows are read) and a byte bound on the
# optimizer's size estimate (an upper bound for file scans).
BROADCAST_MAX_ROWS = 1_000_000
BROADCAST_MAX_BYTES = 256 * 1024 * 1024

TASK_KEY = ("analysis_id", "analysis_result_id", "transaction_id", "row_id")


class AssignmentError(ValueError):
    """Routing cannot be resolved: an address or code has no single owner."""


def estimated_bytes(df: DataFrame) -> int | None:
    """The optimizer's size estimate of ``df`` in bytes (None if unavailable)."""
    try:
        size = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    except Exception:
        return None
    return int(size) if isinstance(size, int) else int(str(size.toString()))


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS,
                       max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """``broadcast(df)`` when it has at most ``max_rows`` rows and an estimated
    size of at most ``max_bytes``, else ``df`` (left to the planner).

    For scans, projections and filters the optimizer's estimate is the size
    of the files read, an upper bound of what they hold in compressed form.
    When it is below a tenth of ``max_bytes`` (leaving room for
    decompression) the table is broadcast without further work; in between,
    the rows are counted, reading at most ``max_rows + 1`` of them.
    """
    size = estimated_bytes(df)
    if size is not None and size > max_bytes:
        return df
    if size is not None and size * 10 <= max_bytes:
        return F.broadcast(df)
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def null_safe_on(left: DataFrame, right: DataFrame, pairs: Sequence[tuple[str, str]]):
    """Join condition ``left.a <=> right.b`` for each pair, so null keys match."""
    cond = None
    for a, b in pairs:
        c = left[a].eqNullSafe(right[b])
        cond = c if cond is None else cond & c
    return cond


def check_exactly_one(parents: DataFrame, children: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keys of ``parents`` matched by no child or by several, with ``n_matches``."""
    counts = children.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_matches"))
    out = parents.select(*keys).distinct().join(counts, list(keys), "left")
    out = out.withColumn("n_matches", F.coalesce("n_matches", F.lit(0)).cast("bigint"))
    return out.filter(F.col("n_matches") != 1)


def insert_if_absent(target: DataFrame, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows to add so that ``target`` gets one row per new key; existing keys win.

    Incoming rows are reduced to one per key (the smallest row, so the
    choice does not depend on order), then anti-joined null-safely against
    the target's keys.  Append the result to make a bulk get-or-create;
    doing so twice adds nothing.
    """
    keys = list(keys)
    others = [c for c in rows.columns if c not in keys]
    if others:
        firsts = rows.groupBy(*keys).agg(F.min(F.struct(*others)).alias("_first")).select(
            *keys, *[F.col(f"_first.{c}").alias(c) for c in others])
    else:
        firsts = rows.select(*keys).distinct()
    known = target.select(*[F.col(k).alias(f"_known_{i}") for i, k in enumerate(keys)]).distinct()
    cond = None
    for i, k in enumerate(keys):
        c = F.col(k).eqNullSafe(F.col(f"_known_{i}"))
        cond = c if cond is None else cond & c
    return firsts.join(known, cond, "left_anti").select(*rows.columns)


def email_matches(routing: DataFrame, reviewers: DataFrame) -> DataFrame:
    """Per distinct routing address: reviewers with exactly that text and the rule sets naming it."""
    per_email = routing.groupBy("email").agg(F.sort_array(F.collect_set("rule_set")).alias("rule_sets"))
    users = reviewers.groupBy("email").agg(F.count(F.lit(1)).alias("n_users"))
    out = per_email.join(users, "email", "left")
    return out.select(
        "email",
        F.coalesce("n_users", F.lit(0)).cast("bigint").alias("n_users"),
        "rule_sets",
    )


def email_match_problems(routing: DataFrame, reviewers: DataFrame) -> DataFrame:
    """Routing addresses matching no reviewer or more than one."""
    return email_matches(routing, reviewers).filter(F.col("n_users") != 1)


def resolve_assignees(routing: DataFrame, reviewers: DataFrame) -> DataFrame:
    """Company code to reviewer id through exact e-mail matches.

    Raises :class:`AssignmentError` naming every address that matches no
    reviewer or more than one; nothing is returned in that case.  Repeated
    routing rows are copies and count once.
    """
    routing = routing.select("company_code", "email").distinct()
    users = reviewers.select(F.col("id").alias("assigned_id"), "email")
    bad = check_exactly_one(routing.select("email"), users, ["email"]).collect()
    if bad:
        detail = ", ".join(f"{r['email']} ({r['n_matches']} reviewers)" for r in sorted(bad, key=lambda r: r["email"]))
        raise AssignmentError(f"routing addresses without exactly one reviewer: {detail}")
    return routing.join(broadcast_if_small(users), "email", "inner").select(
        "company_code", "email", "assigned_id"
    )


def unrouted_values(df: DataFrame, column: str, assignees: DataFrame, key: str = "company_code") -> DataFrame:
    """Distinct values of ``column`` (compared as text) with no assignee, null included."""
    values = df.select(F.col(column).cast("string").alias(key)).distinct()
    return values.join(broadcast_if_small(assignees.select(key)), values[key].eqNullSafe(assignees[key]), "left_anti")


def route_rows(df: DataFrame, column: str, assignees: DataFrame, key: str = "company_code") -> DataFrame:
    """Give each row the ``assigned_id`` for its value in ``column``, compared as text.

    A null or unmapped value is an error raised before anything is returned,
    listing the offending values.
    """
    bad = unrouted_values(df, column, assignees, key)
    listed = [r[key] for r in bad.orderBy(key).collect()]
    if listed:
        shown = ", ".join("null" if v is None else repr(v) for v in listed)
        raise AssignmentError(f"values of {column!r} without an assignee: {shown}")
    lookup = broadcast_if_small(assignees.select(F.col(key).alias("_route_key"), "assigned_id"))
    return df.join(lookup, F.col(column).cast("string") == F.col("_route_key"), "inner").drop("_route_key")


def _existing_keys(tasks: DataFrame, key) -> tuple[DataFrame, list[str]]:
    names = [f"_task_k{i}" for i in range(len(key))]
    return tasks.select(*[F.col(k).alias(n) for k, n in zip(key, names)] + (
        [F.col("task_id")] if "task_id" in tasks.columns else [])), names


def _null_safe(cands: Sequence[str], names: Sequence[str]):
    cond = None
    for a, b in zip(cands, names):
        c = F.col(a).eqNullSafe(F.col(b))
        cond = c if cond is None else cond & c
    return cond


def new_tasks(candidates: DataFrame, tasks: DataFrame, key=TASK_KEY,
              candidate_key: Sequence[str] | None = None) -> DataFrame:
    """Candidates with no task of equal key (status and assignee are not in it).

    Null keys compare equal, so a null key that already has a task is not
    created again.  Existing keys are de-duplicated before the anti-join.
    """
    candidate_key = list(candidate_key or key)
    existing, names = _existing_keys(tasks.select(*key).dropDuplicates(list(key)), key)
    return candidates.join(existing, _null_safe(candidate_key, names), "left_anti")


def task_outcomes(candidates: DataFrame, tasks: DataFrame, key=TASK_KEY,
                  candidate_key: Sequence[str] | None = None) -> DataFrame:
    """Each candidate as ``existing`` (with the smallest task id of its key) or ``created``.

    A created task's id is :func:`ledgerlens.functions.keys.task_id` of the
    key.  Existing tasks are first reduced to one row per key, so the join
    never multiplies candidates.  Take this report before appending.
    """
    candidate_key = list(candidate_key or key)
    per_key = tasks.groupBy(*key).agg(F.min("task_id").alias("task_id"))
    existing, names = _existing_keys(per_key, key)
    existing = existing.withColumnRenamed("task_id", "_existing_task_id")
    joined = candidates.join(existing, _null_safe(candidate_key, names), "left").drop(*names)
    new_id = task_id_expr(*[F.col(c) for c in candidate_key])
    return joined.withColumn(
        "outcome", F.when(F.col("_existing_task_id").isNotNull(), F.lit("existing")).otherwise(F.lit("created"))
    ).withColumn("task_id", F.coalesce("_existing_task_id", new_id)).drop("_existing_task_id")


def map_accounts(lines: DataFrame, chart: DataFrame, accept_suggested: bool = True) -> DataFrame:
    """Attach ``category`` and ``mapped`` from the chart of accounts (exact text match).

    A line is mapped when its account is verified, or, with
    ``accept_suggested``, unverified with a suggested category, which is then
    used as the category.
    """
    cols = ["account", "category", "verified"]
    if "suggested_category" in chart.columns:
        cols.append("suggested_category")
    c = chart.select(*cols)
    if "suggested_category" not in c.columns:
        c = c.withColumn("suggested_category", F.lit(None).cast("string"))
    c = broadcast_if_small(c.select(
        F.col("account").alias("_chart_account"),
        F.col("category").alias("_chart_category"),
        F.col("verified").alias("_chart_verified"),
        F.col("suggested_category").alias("_chart_suggested"),
    ))
    joined = lines.join(c, F.col("account") == F.col("_chart_account"), "left")
    verified = F.coalesce(F.col("_chart_verified"), F.lit(False))
    accepted = F.lit(accept_suggested) & ~verified & F.col("_chart_account").isNotNull() & F.col("_chart_suggested").isNotNull()
    category = F.when(verified, F.col("_chart_category")).when(accepted, F.col("_chart_suggested"))
    return joined.withColumn("category", category).withColumn("mapped", verified | accepted).drop(
        "_chart_account", "_chart_category", "_chart_verified", "_chart_suggested"
    )


def unverified_accounts(lines: DataFrame, chart: DataFrame) -> DataFrame:
    """Ledger accounts without a verified chart row, with line counts and ``in_chart``.

    Lines are counted per account first, so the join touches one row per
    account rather than every line.
    """
    per_account = lines.groupBy("account").agg(F.count(F.lit(1)).alias("n_lines"))
    status = chart.groupBy("account").agg(F.max(F.col("verified").cast("int")).alias("_verified"))
    joined = per_account.join(broadcast_if_small(status), "account", "left")
    return joined.filter(F.coalesce(F.col("_verified"), F.lit(0)) == 0).select(
        "account", "n_lines", F.col("_verified").isNotNull().alias("in_chart")
    )


def attach_analysis(lines: DataFrame, sources: DataFrame, columns=("analysis_id",)) -> DataFrame:
    """Add the source's ``analysis_id`` (and other ``columns``) to each line.

    The source table grows with the number of delivered files; adaptive
    execution broadcasts it when it is small and otherwise shuffles with
    skew splitting, since one source may hold a large share of the lines.
    """
    src = sources.select("source_id", *columns)
    return lines.join(src, "source_id", "inner")


def assign_period(lines: DataFrame, periods: DataFrame, date_col: str = "effective_date",
                  by: str = "analysis_id") -> DataFrame:
    """Tag each line with the period of its analysis containing its date.

    Both ends are inclusive; lines with no such period, or a null date, get a
    null ``period_id``.  Periods of one analysis must not overlap.  The
    equality on ``by`` lets the broadcast period table act as a hash lookup
    with a range check, not a cross product.
    """
    p = broadcast_if_small(periods.select(
        F.col(by).alias("_p_by"), F.col("period_id"), F.col("start_date").alias("_p_start"),
        F.col("end_date").alias("_p_end"),
    ))
    cond = (F.col(by) == F.col("_p_by")) & (F.col(date_col) >= F.col("_p_start")) & (F.col(date_col) <= F.col("_p_end"))
    return lines.join(p, cond, "left").drop("_p_by", "_p_start", "_p_end")


def outside_periods(lines: DataFrame, periods: DataFrame, date_col: str = "effective_date",
                    by: str = "analysis_id") -> DataFrame:
    """Lines whose date is null or in none of their analysis's periods."""
    p = broadcast_if_small(periods.select(
        F.col(by).alias("_p_by"), F.col("start_date").alias("_p_start"), F.col("end_date").alias("_p_end"),
    ))
    cond = (F.col(by) == F.col("_p_by")) & (F.col(date_col) >= F.col("_p_start")) & (F.col(date_col) <= F.col("_p_end"))
    return lines.join(p, cond, "left_anti")
