"""Quality rules whose failures are judged by host.

Rule failures are counted per host.  A host's failure rate is shrunk towards
the rate of all hosts by a beta prior fitted to them, so that a host with few
documents is not condemned by chance.  Documents of a bad host must pass every
rule; elsewhere the base rules suffice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.text import read_documents, split_words
from ledgerlens.operators.joins import broadcast_if_small
from ledgerlens.session import stored

WHITE_SPACE = r"\x20\x09-\x0D"
SYMBOLS = "[#*$%&|<>]"


def _repeated_words(shingles: Column) -> Column:
    """Words inside three-word windows that occur twice or more, from (hash, position) pairs in order."""
    n = F.size(shingles)
    neighbours = F.arrays_zip(F.slice(shingles, F.lit(1), n - 1).alias("a"), F.slice(shingles, F.lit(2), n - 1).alias("b"))
    equal = F.filter(neighbours, lambda p: p["a"]["hash"] == p["b"]["hash"])
    starts = F.array_sort(F.array_distinct(F.flatten(F.transform(equal, lambda p: F.array(p["a"]["at"], p["b"]["at"])))))
    # Windows overlap: each adds the words up to the next repeated window, three at most.
    added = F.aggregate(starts, F.struct(F.lit(-3).alias("last"), F.lit(0).alias("sum")), lambda acc, at: F.struct(
        at.alias("last"), (acc["sum"] + F.least(F.lit(3), at - acc["last"])).alias("sum")))
    return added["sum"]


def text_measures(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` without the text, with the counts that the rules need; a null text counts as empty."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    kept = [F.col(f"`{c}`") for c in docs.columns if c != text_col]
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(f"[^{WHITE_SPACE}]"))
    words = docs.select(
        *kept, split_words(text, WHITE_SPACE).alias("words"), lines.alias("lines"),
        (F.char_length(text) - F.char_length(F.regexp_replace(text, SYMBOLS, ""))).cast("bigint").alias("n_symbols"))
    n = F.size("words")
    triples = F.arrays_zip(F.slice("words", F.lit(1), F.greatest(n - 2, F.lit(0))).alias("a"),
                           F.slice("words", F.lit(2), F.greatest(n - 2, F.lit(0))).alias("b"),
                           F.slice("words", F.lit(3), F.greatest(n - 2, F.lit(0))).alias("c"))
    hashed = words.select(
        *[F.col(f"`{c}`") for c in docs.columns if c != text_col], n.cast("bigint").alias("n_words"),
        F.char_length(F.array_join("words", "")).cast("bigint").alias("word_chars"), "n_symbols",
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("bigint").alias("n_dup_lines"),
        F.transform(triples, lambda t: F.xxhash64(t["a"], t["b"], t["c"])).alias("hashes"))
    pairs = F.array_sort(F.transform("hashes", lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
    some = F.size(F.array_distinct("hashes")) < F.size("hashes")
    return hashed.withColumn("pairs", F.when(some, pairs)).withColumn(
        "n_repeat_words", F.coalesce(_repeated_words(F.col("pairs")), F.lit(0)).cast("bigint")).drop("hashes", "pairs")


def base_failure(min_words: int = 50) -> Column:
    """Too few words, or more than half of them in repeated three-word windows."""
    return (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def rule_failure() -> Column:
    """Any rule: the base ones, a tenth of symbols, odd mean word lengths, or every third line repeated."""
    symbols = 10 * F.col("n_symbols") > F.col("word_chars")
    lengths = (F.col("word_chars") < 2 * F.col("n_words")) | (F.col("word_chars") > 15 * F.col("n_words"))
    return base_failure() | symbols | lengths | (F.col("n_dup_lines") * 30 > F.col("n_words"))


def host_verdicts(measured: DataFrame, host_col: str = "source", deviations: float = 3.0) -> DataFrame:
    """Per host: documents, failures, the shrunk failure ``rate`` and whether the host is ``rejected``.

    Each host is judged by the other hosts.  The mean and spread of their
    rates, weighted by documents and without what chance adds to the spread,
    give a beta prior, as heavy as a mean host at most.  A host is rejected if
    its rate, shrunk towards that prior, lies more than ``deviations`` of the
    prior's standard deviations above its mean.  A single host is never
    rejected.  Documents without a host count as one host.
    """
    hosts = stored(measured.groupBy(F.col(host_col).alias("host")).agg(
        F.count(F.lit(1)).alias("n_docs"), F.count_if("failed").alias("n_failed")), "hosts")
    square = F.col("n_failed") * F.col("n_failed") / F.col("n_docs")
    sums = hosts.agg(F.count(F.lit(1)), F.sum("n_docs"), F.sum("n_failed"), F.sum(square)).first()
    n_hosts, n_docs, n_failed, squares = (x or 0 for x in sums)
    # The same sums over all other hosts; with half a failure more, the rate is never 0.
    others = F.greatest(F.lit(n_docs) - F.col("n_docs"), F.lit(1))
    mean = (F.lit(n_failed) - F.col("n_failed") + 0.5) / (others + 1)
    chance = mean * (1 - mean)
    spread = (F.lit(float(squares)) - square) / others - mean * mean - max(0, n_hosts - 2) * chance / others
    spread = F.greatest(spread, chance * max(1, n_hosts - 1) / (others + max(1, n_hosts - 1)))
    weight = F.greatest(chance / spread - 1, F.lit(1.0))
    rate = (F.col("n_failed") + mean * weight) / (F.col("n_docs") + weight)
    return hosts.withColumn("rate", rate).withColumn("rejected", F.lit(n_hosts > 1) & (rate > mean + deviations * F.sqrt(spread)))


def judge_documents(docs: DataFrame, host_col: str = "source", text_col: str = "text") -> DataFrame:
    """Each row of ``docs`` as the struct ``row`` without its text, with the rule counts and verdicts.

    The verdicts are ``base_failed``, ``failed``, ``host_rejected`` and ``kept``.
    """
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != text_col] or [F.lit(None).alias("none")])
    inner = docs.select(row.alias("row"), F.col(host_col).alias("judged_host"), F.col(text_col).alias("text"))
    measured = stored(text_measures(inner).withColumn("base_failed", base_failure()).withColumn("failed", rule_failure()),
                      "quality-measures")
    hosts = host_verdicts(measured, "judged_host").select("host", F.col("rejected").alias("host_rejected"))
    return measured.join(broadcast_if_small(hosts), F.col("judged_host").eqNullSafe(F.col("host")), "left").drop(
        "host", "judged_host").withColumn("kept", ~F.col("base_failed") & ~(F.col("host_rejected") & F.col("failed")))


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's rule counts and whether it is kept."""
    return judge_documents(read_documents(spark, tables).select("doc_id", "source", "text")).select(
        "row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "host_rejected")
