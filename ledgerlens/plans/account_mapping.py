"""Suggested categories for accounts that have none, learned from the verified chart of accounts.

Codes of related accounts begin alike.  An account gets the most frequent
category of the verified accounts that share the longest beginning with it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators import joins
from ledgerlens.plans.common import LedgerTables
from ledgerlens.session import stored


def _beginnings(accounts: DataFrame) -> DataFrame:
    """One row per account and beginning of its trimmed code, the empty one included."""
    code = F.trim("account")
    size = F.explode(F.sequence(F.lit(0), F.char_length(code))).alias("size")
    return accounts.select("*", code.alias("code"), size).withColumn("start", F.substring(F.col("code"), F.lit(1), F.col("size")))


def suggest_categories(accounts: DataFrame, learned: DataFrame, least: int = 2) -> DataFrame:
    """``account``, ``suggestion`` and ``confidence`` for each row of ``accounts``.

    ``learned`` has ``account`` and ``category``; a row of ``accounts`` with
    a ``category`` is one of these, which is left out for its own
    suggestion.  A beginning counts if ``least`` learned accounts share it,
    or if it is the whole code of one.  The confidence is the suggestion's
    share among them, with one more account that is right as often as the
    suggestions for learned accounts are.  Without learned accounts the
    suggestion is null and the confidence 0.
    """
    known = _beginnings(learned).groupBy("start", F.col("category").alias("found")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("start") == F.col("code")).alias("n_whole"))
    own = (F.col("category") == F.col("found")).eqNullSafe(True).cast("int")
    is_whole = (F.col("start") == F.col("code")).cast("int")
    others = _beginnings(accounts).join(joins.broadcast_if_small(stored(known, "account-beginnings")), "start").withColumns(
        {"n": F.col("n") - own, "n_whole": F.col("n_whole") - own * is_whole}).filter("n > 0")
    shares = others.groupBy("account", "category", "size").agg(
        F.sum("n").alias("n"), F.sum("n_whole").alias("n_whole"), F.min(F.struct(-F.col("n"), "found")).alias("most"))
    # The empty beginning is there for the case that no other counts.
    usable = shares.filter((F.col("n") >= least) | (F.col("n_whole") > 0) | (F.col("size") == 0))
    best = stored(usable.groupBy("account", "category").agg(F.max_by(F.struct("n", "most"), "size").alias("b")).select(
        "account", "category", F.col("b.most.found").alias("suggestion"), (-F.col("b.most.col1")).alias("agree"), F.col("b.n").alias("of")),
        "account-suggestions")
    right = F.count_if(F.col("suggestion") == F.col("category"))
    usual = best.filter("category is not null").agg(((right + 1) / (F.count(F.lit(1)) + 2)).alias("usual")).scalar()
    found = best.select("account", "suggestion", ((F.col("agree") + usual) / (F.col("of") + 1)).alias("confidence"))
    return accounts.select("account").join(found, "account", "left").fillna(0.0, ["confidence"])


def suggest_account_mappings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A suggested category for every ledger account that blocks a run, and for verified ones as a test of the suggestions."""
    t = LedgerTables(spark, tables_dir)
    learned = t.accounts.filter("verified and category is not null").select("account", "category")
    blocking = joins.unverified_accounts(t.journal_lines, t.accounts).select("account", "n_lines", F.lit(False).alias("verified"))
    counts = t.journal_lines.groupBy("account").agg(F.count(F.lit(1)).alias("n_lines"))
    tested = learned.select("account").join(counts, "account", "left").fillna(0, ["n_lines"]).withColumn("verified", F.lit(True))
    wanted = stored(blocking.unionByName(tested), "accounts-to-map")
    found = suggest_categories(wanted.select("account").join(learned, "account", "left"), learned)
    return wanted.join(found, "account").select("account", "verified", "n_lines", "suggestion", "confidence")
