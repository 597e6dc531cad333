"""Near-duplicate documents by SimHash fingerprints and an exact, tiled comparison.

Fingerprints are compared in tiles.  A tile holds the fingerprints that have
the same number of ones in each 16-bit quarter.  Flipping one bit changes one
of these population counts by one, so two fingerprints within the radius lie
in tiles whose counts differ by the radius at most, and all other tile pairs
are skipped.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.text import read_documents, text_udf
from ledgerlens.operators.graph import connected_components
from ledgerlens.session import stored

HASH_SEED = 42
QUARTER_BITS = 16


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """The 64-bit SimHash of a text's word shingles, as a bigint.

    Words are runs without ASCII white space, with A-Z lower-cased.  A bit is
    one if more than half of the shingles' XXH64 values have it; repeated
    shingles count each time.  Fewer words than a shingle make one shingle;
    a null text or one without words has fingerprint 0.
    """

    def start():
        digest = xxhash.xxh64_intdigest

        def one(value: bytes | None) -> int:
            words = value.lower().split() if value else []
            if not words:
                return 0
            joined = b" ".join(words)
            ends = list(itertools.accumulate(len(w) + 1 for w in words))
            starts = [0, *ends[:max(0, len(words) - shingle_words)]]
            stops = ends[min(shingle_words, len(words)) - 1:]
            hashes = np.fromiter((digest(joined[a:b - 1], HASH_SEED) for a, b in zip(starts, stops)), np.uint64, len(stops))
            ones = np.zeros(64, np.int64)
            for i in range(0, len(hashes), 1 << 15):
                block = hashes[i:i + (1 << 15)].view(np.uint8).reshape(-1, 8)
                ones += np.unpackbits(block, axis=1).sum(axis=0, dtype=np.int64)
            return int(np.packbits(ones * 2 > len(hashes)).view(np.int64)[0])

        return one

    return text_udf(start, "bigint")(text.cast("binary"))


def _spanning_links(left: np.ndarray, right: np.ndarray, radius: int, block: int = 2048) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect what lies within ``radius``, at most one per fingerprint.

    All pairs are compared, a block at a time; ``left`` and ``right`` hold
    unsigned fingerprints.  Returned are positions in their concatenation.
    """
    n, label = len(left), np.arange(len(left) + len(right))
    for i in range(0, n, block):
        for j in range(0, len(right), block):
            near = np.bitwise_count(left[i:i + block, None] ^ right[None, j:j + block]) <= radius
            a, b = np.nonzero(near)
            a, b = a + i, b + j + n
            while len(a):
                x, y = label[a], label[b]
                np.minimum.at(label, np.maximum(x, y), np.minimum(x, y))
                while ((up := label[label]) != label).any():
                    label = up
                apart = label[a] != label[b]
                a, b = a[apart], b[apart]
    members = np.nonzero(label != np.arange(len(label)))[0]
    return label[members], members


def near_links(prints: DataFrame, radius: int, tile_rows: int = 50_000) -> DataFrame:
    """Links ``src``, ``dst`` that connect fingerprints differing in at most ``radius`` bits.

    ``prints`` has distinct ``fingerprint`` values with a representative
    ``id``.  Every pair within the radius is found and its ends are connected
    by the returned links, directly or through others; a dense group gives
    about one link per member and tile pair, not one per pair.  Tiles above
    ``tile_rows`` are split into blocks, and every block meets every other.
    """
    spark, quarters = prints.sparkSession, 64 // QUARTER_BITS
    mask = (1 << QUARTER_BITS) - 1
    counts = F.array(*[
        F.bit_count(F.shiftrightunsigned("fingerprint", QUARTER_BITS * q).bitwiseAND(F.lit(mask))) for q in range(quarters)])
    tiles = prints.select("id", "fingerprint", counts.alias("tile"))
    n = prints.count()
    largest = tiles.groupBy("tile").count().agg(F.max("count")).first()[0] or 0
    blocks = max(1, math.ceil(largest / tile_rows))
    steps = [s for s in itertools.product(range(-radius, radius + 1), repeat=quarters)
             if sum(map(abs, s)) <= radius and s >= (0,) * quarters]
    groups = max(int(spark.conf.get("spark.sql.shuffle.partitions")), math.ceil(n * len(steps) * blocks / 1_000_000))
    own = F.pmod(F.xxhash64("fingerprint"), F.lit(blocks)).cast("int")
    others = F.sequence(F.lit(0), F.lit(blocks - 1))
    host = tiles.select("id", "fingerprint", F.lit(False).alias("visits"), "tile", own.alias("block"),
                        F.explode(others).alias("visitor"))
    reach = F.explode(F.array(*[F.array(*[F.lit(x) for x in s]) for s in steps]))
    guest = tiles.withColumn("step", reach).select(
        "id", "fingerprint", F.lit(True).alias("visits"),
        F.zip_with("tile", "step", lambda a, b: a + b).alias("tile"), own.alias("visitor"),
        F.explode(others).alias("block")).select(*host.columns)
    met = host.unionByName(guest).withColumn("pair", F.xxhash64("tile", "block", "visitor")).select(
        "id", "fingerprint", "visits", "pair", F.pmod("pair", F.lit(groups)).alias("bundle"))

    def compare(table: pa.Table) -> pa.Table:
        pair, visits = table["pair"].to_numpy(), table["visits"].to_numpy(zero_copy_only=False)
        order = np.lexsort((visits, pair))
        pair, visits = pair[order], visits[order]
        ids, bits = table["id"].to_numpy()[order], table["fingerprint"].to_numpy()[order].view(np.uint64)
        edges = np.flatnonzero(np.r_[True, pair[1:] != pair[:-1], True])
        src, dst = [ids[:0]], [ids[:0]]
        for a, c in zip(edges[:-1], edges[1:]):
            b = a + int(np.searchsorted(visits[a:c], True))
            if a < b < c:
                x, y = _spanning_links(bits[a:b], bits[b:c], radius)
                src.append(ids[a:c][x])
                dst.append(ids[a:c][y])
        src, dst = np.concatenate(src), np.concatenate(dst)
        real = src != dst
        return pa.table({"src": src[real], "dst": dst[real]})

    return met.groupBy("bundle").applyInArrow(compare, "src bigint, dst bigint").distinct()


def near_duplicate_classes(docs: DataFrame, radius: int = 2, shingle_words: int = 3,
                           id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id``, ``fingerprint`` and ``component_id`` of every document.

    Documents link when their fingerprints differ in at most ``radius`` bits;
    ``component_id`` is the smallest id reachable over links.  Documents with
    equal fingerprints enter the comparison once, so a large group of copies
    costs no more than one text.  Repeated rows stay repeated; a row with a
    null id gets its own fingerprint's component.
    """
    rows = stored(docs.select(F.col(id_col).alias("id"), fingerprint(F.col(text_col), shingle_words).alias("fingerprint")),
                  "fingerprints")
    prints = stored(rows.groupBy("fingerprint").agg(F.min("id").alias("id")).dropna(), "distinct-fingerprints")
    links = stored(near_links(prints, radius), "fingerprint-links")
    linked = links.select(F.col("src").alias("v")).union(links.select("dst")).distinct()
    labels = connected_components(linked, links)
    classes = prints.join(labels, prints["id"] == labels["v"], "left").select(
        F.col("fingerprint").alias("known"), F.coalesce("label", "id").alias("component_id"))
    return rows.join(classes, F.col("fingerprint") == F.col("known"), "left").select("id", "fingerprint", "component_id")


def document_near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Every document with its fingerprint in hexadecimal and its near-duplicate class."""
    found = near_duplicate_classes(read_documents(spark, tables))
    return found.select(F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                        "component_id")
