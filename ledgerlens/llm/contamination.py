"""Benchmark decontamination through a positional inverted index of the training texts.

Each benchmark window is looked up by its two rarest terms.  Their postings,
moved back by the term's offset in the window, say where the window would
start; where both lists agree, the other words are compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.llm.text import ascii_lower, read_documents, split_words
from ledgerlens.operators.joins import broadcast_if_small
from ledgerlens.session import stored
from ledgerlens.sources.tables import read_table

# Everything in ASCII but digits and lower-case letters.
SEPARATORS = r"\x00-\x2F\x3A-\x60\x7B-\x7F"


def terms(text: Column) -> Column:
    """The words of a text: runs of digits, letters and characters beyond ASCII, with A-Z lower-cased."""
    return split_words(ascii_lower(text), SEPARATORS)


def test_windows(tests: DataFrame, window: int = 13, id_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """Distinct ``words`` of every ``window`` consecutive words, with the ``items`` they come from.

    An item with fewer words, but not none, is one window.
    """
    items = tests.select(F.col(id_col).cast("string").alias("item"), terms(F.col(text_col)).alias("all")).filter(F.size("all") > 0)
    at = F.explode(F.sequence(F.lit(1), F.greatest(F.size("all") - window + 1, F.lit(1))))
    return items.select("item", "all", at.alias("at")).select("item", F.slice("all", F.col("at"), F.lit(window)).alias("words")).groupBy(
        "words").agg(F.collect_set("item").alias("items"))


def term_counts(docs: DataFrame, vocabulary: DataFrame, text_col: str = "text") -> DataFrame:
    """How often each ``term`` of a vocabulary occurs in all texts; absent terms have no row."""
    return docs.select(F.explode(terms(F.col(text_col))).alias("term")).join(broadcast_if_small(vocabulary), "term").groupBy(
        "term").agg(F.count(F.lit(1)).alias("n"))


def postings(docs: DataFrame, vocabulary: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The inverted index: every ``position`` (from 0) of a vocabulary ``term`` in a document."""
    return docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash"),
                       F.posexplode(terms(F.col(text_col))).alias("position", "term")).join(broadcast_if_small(vocabulary), "term")


def rarest_terms(docs: DataFrame, windows: DataFrame, text_col: str = "text") -> DataFrame:
    """The two rarest terms of each ``window`` among those that the texts have: ``term``, ``offset`` and ``rank``.

    A window of several words has no row if the texts have fewer than two of
    them.
    """
    at = windows.select("window", F.size("words").alias("n_words"), F.posexplode("words").alias("offset", "term"))
    counts = stored(term_counts(docs, stored(at.select("term").distinct(), "test-vocabulary"), text_col), "test-term-counts")
    by_rarity = Window.partitionBy("window").orderBy("n", "offset")
    return at.join(broadcast_if_small(counts), "term").select(
        "window", "n_words", "term", "offset", F.row_number().over(by_rarity).alias("rank"),
        F.count(F.lit(1)).over(Window.partitionBy("window")).alias("known")).filter(
        (F.col("known") >= F.least("n_words", F.lit(2))) & (F.col("rank") <= 2)).drop("known")


def intersected(index: DataFrame, lookup: DataFrame, slop: int) -> DataFrame:
    """Where windows may stand: ``start`` of every place at which their two rarest terms are ``slop`` words off at most.

    ``aligned`` marks those at which both terms have their exact place.
    """
    starts = index.join(broadcast_if_small(lookup), "term").withColumn("start", F.col("position") - F.col("offset"))
    lists = starts.groupBy("id", "text_hash", "window").agg(
        F.first("n_words").alias("n_words"), F.collect_set(F.when(F.col("rank") == 1, F.col("start"))).alias("rarest"),
        F.collect_set(F.when(F.col("rank") == 2, F.col("start"))).alias("second"))
    second = F.when(F.col("n_words") == 1, F.col("rarest")).otherwise(F.col("second"))
    around = F.flatten(F.transform(second, lambda s: F.sequence(s - slop, s + slop)))
    return lists.filter((F.size("rarest") > 0) & (F.size(second) > 0)).select(
        "id", "text_hash", "window", "n_words", second.alias("second"), F.explode(F.array_intersect("rarest", around)).alias("start")).select(
        "id", "text_hash", "window", "n_words", "start", F.array_contains("second", F.col("start")).alias("aligned"))


def find_passages(docs: DataFrame, tests: DataFrame, window: int = 13, slop: int = 4,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Where benchmark windows occur in training texts.

    One row per place: ``id`` and ``text_hash`` of the document, ``start`` (in
    words, from 0), ``n_words`` of the window, its ``items``, and ``exact``.
    An exact match is the whole phrase.  Otherwise the two rarest terms of
    the window, among those that the training texts have, stand within
    ``slop`` words of their relative position.
    """
    windows = stored(test_windows(tests, window, text_col=text_col).withColumn("window", F.monotonically_increasing_id()), "test-windows")
    lookup = stored(rarest_terms(docs, windows, text_col), "test-lookup")
    index = postings(docs, lookup.select("term").distinct(), id_col, text_col)
    places = stored(intersected(index, lookup, slop), "window-places")
    # Only texts with an aligned place are read again, to compare the words there.
    asked = stored(places.filter("aligned").groupBy("id", "text_hash").agg(
        F.collect_list(F.struct("window", "start", "n_words")).alias("places")), "aligned-places")
    texts = docs.select(F.col(id_col).alias("_id"), F.xxhash64(text_col).alias("_hash"), F.col(text_col).alias("_text"))
    read = texts.join(broadcast_if_small(asked), F.col("_id").eqNullSafe(F.col("id")) & (F.col("_hash") == F.col("text_hash"))).select(
        "id", "text_hash", terms(F.col("_text")).alias("tokens"), "places")
    phrases = F.transform("places", lambda p: F.struct(
        p["window"].alias("window"), p["start"].alias("start"),
        F.when(p["start"] >= 0, F.slice("tokens", F.greatest(p["start"], F.lit(0)) + 1, p["n_words"])).alias("phrase")))
    exact = read.select("id", "text_hash", F.inline(phrases)).join(
        broadcast_if_small(windows.select("window", "words")), "window").filter(F.col("phrase") == F.col("words")).select(
        F.col("id").alias("_id"), F.col("text_hash").alias("_hash"), F.col("window").alias("_window"), F.col("start").alias("_start")).distinct()
    exact = stored(exact, "exact-places")
    same = (F.col("id").eqNullSafe(F.col("_id")) & (F.col("text_hash") == F.col("_hash")) & (F.col("window") == F.col("_window"))
            & (F.col("start") == F.col("_start")))
    return places.join(broadcast_if_small(exact), same, "left").join(
        broadcast_if_small(windows.select("window", "items")), "window").select(
        "id", "text_hash", "start", "n_words", "items", F.col("_start").isNotNull().alias("exact"))


def contamination(docs: DataFrame, tests: DataFrame, window: int = 13, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """Per document and text: ``hit_words`` inside any exact match, the ``items`` matched, and ``near_places``.

    Documents without any match have no row.  ``id`` and ``text_hash`` (the
    xxhash64 of the text) name a document, so that rows that share an id but
    not a text keep apart.
    """
    found = find_passages(docs, tests, window, id_col=id_col, text_col=text_col)
    places = F.collect_set(F.when(F.col("exact"), F.struct("start", "n_words")))
    covered = F.flatten(F.transform("places", lambda p: F.sequence(p["start"], p["start"] + p["n_words"] - 1)))
    return found.groupBy("id", "text_hash").agg(
        places.alias("places"), F.array_distinct(F.flatten(F.collect_set(F.when(F.col("exact"), F.col("items"))))).alias("items"),
        F.count_if(~F.col("exact")).alias("near_places")).select(
        "id", "text_hash", F.size(F.array_distinct(covered)).cast("bigint").alias("hit_words"), "items", "near_places")


def is_contaminated(n_hit: Column, n_words: Column) -> Column:
    """At least a twentieth of the words stand in benchmark passages."""
    return (n_hit > 0) & (n_hit * 20 >= n_words)


def with_hits(docs: DataFrame, tests: DataFrame, window: int = 13) -> DataFrame:
    """``docs`` as the struct ``row``, with ``n_words``, ``n_hit``, ``items`` and ``near_places``."""
    found = stored(contamination(docs, tests, window), "contamination")
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    joined = rows.join(broadcast_if_small(found), F.col("row.doc_id").eqNullSafe(F.col("id"))
                       & (F.xxhash64("row.text") == F.col("text_hash")), "left")
    zero = F.lit(0).cast("bigint")
    return joined.select("row", F.size(terms(F.col("row.text"))).cast("bigint").alias("n_words"),
                         F.coalesce("hit_words", zero).alias("n_hit"), F.coalesce("items", F.array().cast("array<string>")).alias("items"),
                         F.coalesce("near_places", zero).alias("near_places"))


def document_contamination(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's overlap with the benchmark items."""
    docs = read_documents(spark, tables).select("doc_id", "text")
    return with_hits(docs, read_table(spark, tables, "benchmark")).select(
        F.col("row.doc_id").alias("doc_id"), "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("items"), ","), 256).alias("items_sha256"),
        is_contaminated(F.col("n_hit"), F.col("n_words")).alias("contaminated"), "near_places")
