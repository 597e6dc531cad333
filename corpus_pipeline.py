"""From raw documents to training tokens, in five stages.

Each stage takes ``(spark, docs, sf_dir)``: the documents that the stage
before it kept, and the folder of tables with labels and benchmark items.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm import bpe, contamination, line_dedup, simhash, toxicity
from ledgerlens.llm.text import read_documents
from ledgerlens.operators.joins import broadcast_if_small
from ledgerlens.session import stored
from ledgerlens.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity score stays below 0.7, by a model learned from all labels."""
    model = toxicity.fit_toxicity(docs, read_table(spark, sf_dir, "labels"))
    kept = toxicity.score_toxicity(docs, model, score_col="toxicity_score").filter("toxicity_score < 0.7")
    return kept.select(*docs.columns)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that ten or more sites share; the first document keeps its copy.

    Long passages that fewer sites share stay until near duplicates are gone,
    which could not be recognized without them.
    """
    return line_dedup.remove_shared_lines(docs, passage_sites=10)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of every near-duplicate class: the one with the smallest id, null ids last.

    Rows are told apart by id and text together; of repeated rows, one stays.
    """
    key = F.xxhash64("doc_id", "text")
    rows = stored(docs.groupBy(key.alias("id")).agg(F.min("doc_id").alias("doc_id"), F.count(F.lit(1)).alias("n")), "document-keys")
    classes = simhash.near_duplicate_classes(docs.select(key.alias("key"), "text"), id_col="key")
    members = stored(rows.join(classes.select("id", "component_id").distinct(), "id"), "near-duplicates")
    first = members.groupBy("component_id").agg(
        F.min(F.struct(F.isnull("doc_id").alias("no_id"), "doc_id", "id")).alias("first")).select("first.id")
    copies = stored(members.join(first, "id", "left_anti").select(F.col("id").alias("key")), "copies")
    kept = docs.join(broadcast_if_small(copies), key == copies["key"], "left_anti")
    repeated = stored(rows.filter("n > 1").select(F.col("id").alias("key")), "repeated-rows")
    if repeated.isEmpty():
        return kept
    again = broadcast_if_small(repeated)
    return kept.join(again, key == repeated["key"], "left_anti").union(
        kept.join(again, key == repeated["key"], "left_semi").dropDuplicates(["doc_id", "text"]))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every near-duplicate class, without the long passages that an earlier one on another site has."""
    return line_dedup.remove_shared_lines(stored(keep_one_of_near_duplicates(spark, docs, sf_dir), "without-copies"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents of which less than a twentieth stands in benchmark items."""
    found = contamination.with_hits(docs, read_table(spark, sf_dir, "benchmark"))
    return found.filter(~contamination.is_contaminated(F.col("n_hit"), F.col("n_words"))).select("row.*")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document's token ids, and a digest of the text decoded from them."""
    encoder = bpe.build_encoder(docs, os.path.join(os.environ["TOKENIZER_DIR"], bpe.TOKENIZER_FILE))
    return docs.select("doc_id", encoder.encode_and_decode(F.col("text")).alias("tokens")).select(
        "doc_id", "tokens.ids", F.size("tokens.ids").cast("bigint").alias("n_tokens"), "tokens.decoded_sha256")


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_shared_lines),
    ("simhash_near_dedup", drop_copies),
    ("benchmark_decontamination", drop_contaminated),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table; each result is written and read again for the next."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
