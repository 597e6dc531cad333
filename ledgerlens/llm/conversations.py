"""A prefix tree of conversations, with totals over every subtree.

A node is a distinct sequence of first turns.  It is known by a fingerprint
that the turns of a conversation build up one after another, so no text
travels and conversations meet only where nodes are counted.

Totals over subtrees roll up in bands of ``BAND`` depths.  A node adds its
values only to its ancestors within its band.  The tops of the bands, now
holding what lies below them in their band, form a smaller tree, which is
rolled up in the same way; each top then passes its complete total to its
ancestors in the band above.  So no node reaches more than ``BAND``
ancestors, and the number of steps grows with the logarithm of the depth.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.text import split_words
from ledgerlens.operators.ordered import number_rows
from ledgerlens.session import stored

BAND = 16
IDS_PER_CHUNK = 100_000
TOTALS = ("n_leaves", "saved_tokens")


def _node(of: str | Column) -> Column:
    """A node's fingerprint: the exclusive or, in two lanes, of hashes of its turns and their positions."""
    lane = lambda *parts: F.bit_xor(F.xxhash64(*parts)).over(of)
    return F.struct(lane("depth", "turn_id").alias("a"), lane("turn_id", "depth").alias("b"))


def conversation_prefixes(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Every conversation's first 0, 1, 2, ... turns: ``conv_id``, ``depth``, ``node``, ``n_words`` and ``last``.

    ``n_words`` counts the words of the prefix's last turn and ``last`` marks
    the whole conversation.  A long conversation is split over tasks.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    known = stored(turns.filter(F.col("conv_id").isNotNull()).select(
        F.col("conv_id").cast("bigint").alias("conv_id"), "turn",
        F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text)).alias("turn_id"),
        F.size(split_words(text, r"\x20\x09-\x0D")).cast("bigint").alias("n_words")), "turn-digests")
    numbered = stored(number_rows(known, "conv_id", ["turn", "turn_id"], "depth"), "conversation-turns")
    # A conversation's turns are taken in pieces of neighbouring depths; a piece starts from all before it.
    piece = F.floor(F.col("depth") / 1000)
    within = Window.partitionBy("conv_id", "piece").orderBy("depth")
    pieces = numbered.withColumn("piece", piece).withColumn("node", _node(within))
    ends = pieces.groupBy("conv_id", "piece").agg(F.max_by("node", "depth").alias("end"), F.max("depth").alias("top"))
    before = Window.partitionBy("conv_id").orderBy("piece")
    earlier = before.rowsBetween(Window.unboundedPreceding, -1)
    starts = ends.select(
        "conv_id", "piece", *[F.coalesce(F.bit_xor(f"end.{x}").over(earlier), F.lit(0)).alias(f"from_{x}") for x in "ab"],
        F.max("top").over(Window.partitionBy("conv_id")).alias("size"))
    prefixes = pieces.join(starts, ["conv_id", "piece"]).select(
        "conv_id", F.col("depth").cast("bigint").alias("depth"),
        F.struct(*[F.col(f"node.{x}").bitwiseXOR(F.col(f"from_{x}")).alias(x) for x in "ab"]).alias("node"),
        "n_words", (F.col("depth") == F.col("size")).alias("last"))
    sizes = starts.select("conv_id", F.lit(False).alias("last")).distinct()
    if conversations is not None:
        sizes = sizes.union(conversations.select(F.col("conv_id").cast("bigint"), F.lit(True)).dropna()).groupBy(
            "conv_id").agg(F.min("last").alias("last"))
    zero = F.lit(0).cast("bigint")
    roots = sizes.select("conv_id", zero.alias("depth"), F.struct(zero.alias("a"), zero.alias("b")).alias("node"),
                         zero.alias("n_words"), "last")
    return prefixes.unionByName(roots)


def _ancestors(prefixes: DataFrame, step: int) -> DataFrame:
    """For the nodes at depths divisible by ``step``, but the root: ``node``, ``depth`` and ``up``.

    ``up`` lists, from the top, the nodes at such depths above it: those of
    its own band or, for the top of a band, those of the band above.
    """
    at = prefixes.filter(F.col("depth") % step == 0).select("conv_id", "node", (F.col("depth") / step).cast("bigint").alias("at"))
    # The top of a band stands in the band above too, as its last member.
    band = F.floor(F.col("at") / BAND)
    bands = F.when((F.col("at") % BAND == 0) & (F.col("at") > 0), F.array(band - 1, band)).otherwise(F.array(band))
    listed = at.withColumn("band", F.explode(bands)).groupBy("conv_id", "band").agg(
        F.array_sort(F.collect_list(F.struct("at", "node"))).alias("line"))
    each = F.transform("line", lambda x, i: F.struct(
        x["node"].alias("node"), (x["at"] * step).alias("depth"), F.slice(F.col("line.node"), 1, i).alias("up")))
    found = listed.select(F.explode(F.slice(each, F.lit(2), F.size("line"))).alias("x")).select("x.*")
    return found.groupBy("node").agg(F.first("depth").alias("depth"), F.first("up").alias("up"))


def _added_up(values: DataFrame, to: Column) -> DataFrame:
    """``values`` added up over the nodes that ``to`` lists for each."""
    return values.select(F.explode(to).alias("node"), *TOTALS).groupBy("node").agg(*[F.sum(c).alias(c) for c in TOTALS])


def subtree_totals(values: DataFrame, levels: list[DataFrame]) -> DataFrame:
    """``values`` of each node, added up over the node and all below it.

    ``levels`` holds the ancestors (see ``_ancestors``) for the steps 1, ``BAND``, ``BAND`` squared and so on.
    """
    local = []
    for i, up in enumerate(levels):
        # The root has no row in ``up``.
        top = F.coalesce(F.col("depth") % BAND ** (i + 1) == 0, F.lit(True))
        linked = values.join(up, "node", "left").withColumn("top", top)
        reached = F.when(F.col("top"), F.array("node")).otherwise(F.concat("up", F.array("node")))
        local.append(stored(_added_up(linked, reached), "band-totals"))
        values = local[-1].join(linked.filter("top").select("node"), "node", "left_semi")
    complete = local.pop()
    for up, within in zip(reversed(levels[:-1]), reversed(local)):
        passed = _added_up(complete.join(up, "node"), F.col("up"))
        complete = stored(within.unionByName(passed).groupBy("node").agg(*[F.sum(c).alias(c) for c in TOTALS]), "subtree-totals")
    return complete


def _member_digests(ends: DataFrame) -> DataFrame:
    """``node`` and the SHA-256 of its ascending ``conv_id`` joined by commas.

    Ids are first joined in chunks of neighbouring values, which are then
    digested one after another, so even all conversations ending in one node
    need little memory.
    """
    chunks = ends.groupBy("node", F.floor(F.col("conv_id") / IDS_PER_CHUNK).alias("chunk")).agg(
        F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, None
        for batch in batches:
            out = []
            for a, b, ids in zip(*[batch[c].to_pylist() for c in ("a", "b", "ids")]):
                if (a, b) == node:
                    state.update(b"," + ids.encode())
                    continue
                if node is not None:
                    out.append((*node, state.hexdigest()))
                node, state = (a, b), hashlib.sha256(ids.encode())
            yield pa.RecordBatch.from_arrays([pa.array([row[i] for row in out], t) for i, t in enumerate(types)], ["a", "b", "digest"])
        if node is not None:
            yield pa.RecordBatch.from_pydict({"a": [node[0]], "b": [node[1]], "digest": [state.hexdigest()]})

    types = pa.int64(), pa.int64(), pa.string()
    sorted_chunks = chunks.select("node.a", "node.b", "chunk", "ids").repartition("a", "b").sortWithinPartitions("a", "b", "chunk")
    return sorted_chunks.mapInArrow(digest, "a bigint, b bigint, digest string").select(F.struct("a", "b").alias("node"), "digest")


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The nodes of the prefix tree of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    A conversation's turns are ordered by ``turn``, null first, equal ones by
    a digest of their content; a null role or text counts as empty, and a
    repeated row is a turn of its own.  Rows without a ``conv_id`` are left
    out.  ``conversations`` may list further ids, so that those without turns
    count too.

    One row per node: ``conv_id``, its smallest member; ``depth``;
    ``parent_conv_id``, null for the root; ``n_convs``, its members;
    ``n_children``; ``n_leaves``, the nodes without children in its subtree;
    ``saved_tokens``, the words that its subtree saves when shared turns are
    kept once; ``ends_sha256``, a digest of the ids that end here.
    """
    prefixes = stored(conversation_prefixes(turns, conversations), "conversation-prefixes")
    levels, deepest = [], prefixes.agg(F.max("depth")).first()[0] or 0
    while not levels or BAND ** len(levels) <= deepest:
        levels.append(stored(_ancestors(prefixes, BAND ** len(levels)), "node-ancestors"))
    nodes = prefixes.groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"), F.count(F.lit(1)).alias("n_convs"),
        F.first("n_words").alias("n_words"))
    parents = levels[0].select("node", F.element_at("up", -1).alias("parent"))
    nodes = stored(nodes.join(parents, "node", "left"), "tree-nodes")
    children = nodes.filter(F.col("parent").isNotNull()).groupBy(F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("n_children"))
    nodes = stored(nodes.join(children, "node", "left").fillna(0, ["n_children"]), "counted-nodes")
    values = nodes.select("node", (F.col("n_children") == 0).cast("bigint").alias("n_leaves"),
                          ((F.col("n_convs") - 1) * F.col("n_words")).alias("saved_tokens"))
    totals = subtree_totals(values, levels)
    above = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return nodes.join(above, "parent", "left").join(totals, "node").join(
        _member_digests(prefixes.filter("last")), "node", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("digest", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
