"""Removal of lines that many sites share, such as notices and menus, and of long passages that a few share.

How many distinct sites hold a line is estimated by HyperLogLog sketches that
merge by aggregation.  Only lines whose estimate is close to the threshold get
an exact distinct count.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.text import read_documents, split_words
from ledgerlens.operators.joins import broadcast_if_small
from ledgerlens.session import stored

# So many words hardly ever agree by chance.
PASSAGE_WORDS = 50


def document_lines(docs: DataFrame, id_col: str, site_col: str, text_col: str, min_chars: int) -> DataFrame:
    """Positions and hashes of the lines, trimmed, that have a word, or ``min_chars`` characters or more.

    ``passage`` tells whether a line has ``PASSAGE_WORDS`` words or more.
    """
    line = F.trim(F.col("line"))
    passage = F.when(F.char_length(line) < 2 * PASSAGE_WORDS - 1, False).otherwise(F.size(split_words(line, r"\s")) >= PASSAGE_WORDS)
    return docs.select(F.col(id_col).alias("id"), F.col(site_col).alias("site"), F.xxhash64(text_col).alias("text_hash"),
                       F.posexplode(F.split(text_col, "\n")).alias("position", "line")).filter(
        F.col("line").rlike(r"[\p{L}\p{N}]") | (F.char_length(line) >= min_chars)).select("id", "site", "text_hash", "position", passage.alias("passage"), F.xxhash64(line).alias("line"))


def shared_lines(lines: DataFrame, min_sites: int = 10, passage_sites: int = 2, sketch_bits: int = 12) -> DataFrame:
    """Hashes of the ``line`` values on at least ``min_sites`` distinct sites, with their smallest document id.

    For a ``passage``, ``passage_sites`` are enough.  Estimates further from
    the threshold than four standard errors, and one site at least, decide by
    themselves; the others are counted exactly, unless the line occurs less
    often than the threshold.  Null sites are not counted.
    """
    least = F.when(F.col("passage"), min(passage_sites, min_sites)).otherwise(min_sites)
    band = F.greatest(F.lit(1.0), 4 * 1.04 / math.sqrt(2 ** sketch_bits) * least)
    spread = stored(lines.groupBy("line", "passage").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("site", sketch_bits)).alias("sites"), F.count("site").alias("n"),
        F.min("id").alias("first_id")).filter((F.col("n") >= least) & (F.col("sites") >= least - band)), "line-spread")
    close = spread.filter(F.col("sites") <= least + band).select("line")
    exact = lines.join(broadcast_if_small(close), "line", "left_semi").select("line", "site").distinct().groupBy("line").agg(
        F.count("site").alias("exact_sites"))
    return spread.join(exact, "line", "left").filter(F.coalesce("exact_sites", "sites") >= least).select("line", "first_id")


def remove_shared_lines(docs: DataFrame, min_sites: int = 10, min_chars: int = 20, id_col: str = "doc_id",
                        site_col: str = "source", text_col: str = "text", count_col: str | None = None,
                        passage_sites: int = 2) -> DataFrame:
    """``docs`` without the lines that at least ``min_sites`` sites share, or ``passage_sites`` if they are long.

    The document with the smallest id keeps its copy of such a line, so what
    a group of copied documents says is not lost; every other document loses
    it, and stays with an empty text if nothing is left.  Lines compare
    without surrounding blanks.  Those without a letter or digit, such as
    blank lines and closing brackets, are never removed if they are shorter
    than ``min_chars``.  Null texts stay null.  ``count_col`` adds the number of lines
    removed.
    """
    lines = document_lines(docs, id_col, site_col, text_col, min_chars)
    shared = broadcast_if_small(stored(shared_lines(lines, min_sites, passage_sites), "shared-lines"))
    removed = stored(lines.join(shared, "line").filter(~F.col("id").eqNullSafe(F.col("first_id"))).groupBy("id", "text_hash").agg(
        F.array_sort(F.collect_set("position")).alias("gaps")), "removed-lines")
    rest = [c for c in docs.columns if c != text_col]
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in rest]).alias("row"), F.xxhash64(text_col).alias("row_hash"),
                       F.split(text_col, "\n").alias("lines"))
    joined = rows.join(broadcast_if_small(removed), F.col(f"row.`{id_col}`").eqNullSafe(F.col("id"))
                       & (F.col("row_hash") == F.col("text_hash")), "left")
    # What stays are the stretches between removed lines.
    before = F.concat(F.array(F.lit(-1)), F.col("gaps"))
    after = F.concat(F.col("gaps"), F.array(F.size("lines")))
    stretches = F.filter(F.zip_with(before, after, lambda a, b: F.struct(a.alias("a"), (b - a - 1).alias("n"))), lambda s: s["n"] > 0)
    kept = F.flatten(F.transform(stretches, lambda s: F.slice(F.col("lines"), s["a"] + 2, s["n"])))
    text = F.array_join(F.when(F.col("gaps").isNull(), F.col("lines")).otherwise(kept), "\n")
    columns = [text.alias(c) if c == text_col else F.col(f"row.`{c}`") for c in docs.columns if c != count_col]
    if count_col:
        columns.append(F.coalesce(F.size("gaps"), F.lit(0)).cast("bigint").alias(count_col))
    return joined.select(*columns)


def deduplicated_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's text without shared lines, and how many were removed."""
    docs = read_documents(spark, tables).select("doc_id", "source", "text")
    return remove_shared_lines(docs, count_col="n_removed_lines").select("doc_id", "text", "n_removed_lines")
