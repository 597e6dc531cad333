"""Removal of long byte strings that already occur earlier in a corpus.

Every window of the minimum length has an anchor: the place in it whose short
gram has the smallest hash.  Equal windows have equal anchors, so stretches of
windows with a common anchor are dealt to shards by the anchor's hash, and all
occurrences of a string meet in one shard.  There a suffix array, built by
induced sorting, and its common prefixes show which windows are equal.
Stretches that repeat whole within a task are settled before they are sent:
of a passage that many documents share, a shard gets about one copy a task.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.suffixes import common_prefixes, suffix_array
from ledgerlens.llm.text import read_documents, text_udf
from ledgerlens.operators.joins import BROADCAST_MAX_BYTES
from ledgerlens.session import stored

GRAM = 24
BLOCK = 1 << 16
SPANS = "id bigint, text_hash bigint, start bigint, stop bigint"
PARCELS = "shard bigint, strings binary, numbers binary"
CLEANED = "n_bytes bigint, n_removed bigint, n_spans bigint, kept binary"
FIELDS = 5  # numbers by stretch: anchor, id, text_hash, start, length


def _window_anchors(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Where stretches of windows with one anchor begin, and the hash of each anchor."""
    begins, anchors = [], []
    mask = np.uint64((1 << 17) - 1)
    for block in range(0, len(data) - length + 1, BLOCK):
        grams = data[block:block + BLOCK + length - 1].astype(np.uint64) + np.uint64(1)
        power, by_width = 0x9E3779B97F4A7C15, {}
        for width in (1, 2, 4, 8):
            grams = grams[:-width] * np.uint64(power) + grams[width:]
            power = power * power % 2 ** 64
            by_width[2 * width] = (grams, np.uint64(power))
        (eight, shift), (sixteen, _) = by_width[8], by_width[16]
        grams = sixteen[:len(eight) - 16] * shift + eight[16:]
        grams = (grams ^ (grams >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
        least = ((grams ^ (grams >> np.uint64(32))) & ~mask) | np.arange(len(grams), dtype=np.uint64)
        span, width = length - GRAM + 1, 1
        while 2 * width <= span:
            least = np.minimum(least[:-width], least[width:])
            width *= 2
        if width < span:
            least = np.minimum(least[:width - span], least[span - width:])
        begin = np.flatnonzero(np.r_[True, least[1:] != least[:-1]])
        begins.append(begin + block)
        anchors.append((least[begin] >> np.uint64(17)).astype(np.int64))
    return np.concatenate(begins), np.concatenate(anchors)


def _stretches(data: np.ndarray, first: np.ndarray, length: int) -> Iterator[tuple[int, int, int, int]]:
    """(anchor, text, begin, end) of every stretch of ``data``; text i lies from ``first[i]`` to ``first[i + 1]``."""
    begins, anchors = _window_anchors(data, length)
    cuts = np.unique(np.concatenate([begins, first[:-1], np.maximum(first[1:] - length + 1, 0)]))
    cuts = cuts[cuts < len(data)]
    text = np.searchsorted(first, cuts, "right") - 1
    real = cuts + length <= first[text + 1]
    ends = np.r_[cuts[1:], len(data)] + length - 1
    anchor = anchors[np.searchsorted(begins, cuts, "right") - 1]
    return zip(anchor[real].tolist(), text[real].tolist(), cuts[real].tolist(), ends[real].tolist())


def _pack_numbers(rows: list) -> bytes:
    """Rows of numbers, compressed column by column and byte by byte, as most high bytes are equal."""
    columns = np.ascontiguousarray(np.array(rows, "<i8").T)
    return zstandard.compress(columns.view(np.uint8).reshape(len(columns), -1, 8).transpose(0, 2, 1).tobytes(), 3)


def _unpack_numbers(packed: bytes, columns: int) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(columns, 8, -1)
    return np.ascontiguousarray(planes.transpose(0, 2, 1)).view("<i8")[:, :, 0]


class _Spans:
    """Collects byte ranges by document, joining those that touch."""

    def __init__(self) -> None:
        self.rows: list[list[int]] = []

    def add(self, key: int, text_hash: int, start: int, stop: int) -> None:
        last = self.rows[-1] if self.rows else None
        if last and last[0] == key and last[1] == text_hash and last[2] <= start <= last[3]:
            last[3] = max(last[3], stop)
        else:
            self.rows.append([key, text_hash, start, stop])


def _deal(length: int, shards: int, batch_bytes: int):
    """A task's texts as parcels for the shards; stretches met before become settled ranges.

    Those that repeat within a batch of texts are remembered for the next one,
    so what a task remembers never exceeds two batches.
    """
    known: dict[bytes, tuple[int, int, int]] = {}

    def parcels(texts: list[tuple[int, int, bytes]]) -> Iterator[dict]:
        texts.sort(key=lambda t: t[:2])
        sizes = np.fromiter((len(t[2]) for t in texts), np.int64, len(texts))
        first = np.r_[0, np.cumsum(sizes)]
        joined = b"".join(t[2] for t in texts)
        if len(joined) < length:
            return
        offsets, seen, settled, again = first.tolist(), dict(known), _Spans(), set()
        strings: dict[int, list] = {}
        numbers: dict[int, list] = {}
        for anchor, i, begin, end in _stretches(np.frombuffer(joined, np.uint8), first, length):
            content = joined[begin:end]
            key, text_hash, _ = texts[i]
            start = begin - offsets[i]
            earlier = seen.get(content)
            if earlier is not None:
                again.add(content)
                if earlier[:2] < (key, start):
                    settled.add(key, text_hash, start, start + len(content))
                    continue
                if earlier == (key, start, text_hash):
                    continue  # a repeated row, which shares the ranges of the first
            seen[content] = key, start, text_hash
            # Within its shard, 24 bits tell anchors apart well enough: a false match costs time only.
            shard, anchor = anchor % shards, anchor // shards % 2 ** 24
            strings.setdefault(shard, []).append(content)
            numbers.setdefault(shard, []).append((anchor, key, text_hash, start, len(content)))
        known.clear()
        known.update((content, seen[content]) for content in again)
        for shard, found in strings.items():
            yield {"shard": shard, "strings": zstandard.compress(b"".join(found), 3), "numbers": _pack_numbers(numbers[shard])}
        if settled.rows:
            yield {"shard": texts[0][1] % shards, "strings": None, "numbers": _pack_numbers(settled.rows)}

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("shard", pa.int64()), ("strings", pa.binary()), ("numbers", pa.binary())])
        texts, held = [], 0
        for batch in batches:
            for key, text_hash, text in zip(*(batch[c] for c in ("id", "text_hash", "text"))):
                texts.append((key.as_py(), text_hash.as_py(), text.as_py()))
                held += len(texts[-1][2])
                if held >= batch_bytes:
                    for parcel in parcels(texts):
                        yield pa.RecordBatch.from_pylist([parcel], schema)
                    texts, held = [], 0
        for parcel in parcels(texts) if texts else ():
            yield pa.RecordBatch.from_pylist([parcel], schema)

    return deal


def _equal_windows(contents: list[bytes], keys: np.ndarray, starts: np.ndarray, length: int) -> Iterator[tuple[int, int, int]]:
    """(content, from, to): runs of windows that also start earlier, in another of the contents.

    ``keys`` and ``starts`` say where each content first occurs.
    """
    sizes = np.fromiter(map(len, contents), np.int64, len(contents))
    first = np.r_[0, np.cumsum(sizes + 1)]
    text = np.frombuffer(b"\0".join(contents) + b"\0\0", np.uint8).astype(np.uint16) + np.uint16(2)
    text[first[1:] - 1] = 1
    text[-1] = 0
    order = suffix_array(text, length)
    group_of = np.cumsum(common_prefixes(text, order)[order] < length)
    content = np.searchsorted(first, order, "right") - 1
    content[content == len(contents)] = 0
    offset = order - first[content]
    window = np.flatnonzero((offset >= 0) & (offset + length <= sizes[content]))
    order, group, content, offset = order[window], group_of[window], content[window], offset[window]
    place = np.lexsort((starts[content] + offset, keys[content], group))
    group, content, order = group[place], content[place], order[place]
    at = starts[content] + offset[place]
    new = np.r_[True, group[1:] != group[:-1]]
    head = np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))
    later = (keys[content] != keys[content[head]]) | (at != at[head])
    repeated = np.zeros(len(text) + 1, np.int8)
    repeated[order[later]] = 1
    edges = np.flatnonzero(np.diff(np.r_[0, repeated]))
    for a, b in zip(edges[::2].tolist(), edges[1::2].tolist()):
        i = int(np.searchsorted(first, a, "right")) - 1
        yield i, a - int(first[i]), b - int(first[i]) - 1 + length


def _match(length: int):
    """A shard's parcels as the byte ranges that repeat something earlier."""

    def match(table: pa.Table) -> pa.Table:
        spans, numbers, strings = _Spans(), [], []
        for strings_, numbers_ in zip(table["strings"], table["numbers"]):
            if strings_.as_py() is None:
                for row in _unpack_numbers(numbers_.as_py(), 4).T.tolist():
                    spans.add(*row)
                continue
            values = _unpack_numbers(numbers_.as_py(), FIELDS)
            numbers.append(values)
            data, ends = zstandard.decompress(strings_.as_py()), np.cumsum(values[4])
            strings += [data[b - n:b] for b, n in zip(ends.tolist(), values[4].tolist())]
        if numbers:
            anchor, key, text_hash, start, _ = np.concatenate(numbers, axis=1)
            _, group, count = np.unique(anchor, return_inverse=True, return_counts=True)
            shared = np.flatnonzero(count[group] > 1)
            shared = shared[np.lexsort((start[shared], key[shared]))]
            number: dict[bytes, int] = {}
            firsts = []
            for i, k, h, s in zip(shared.tolist(), key[shared].tolist(), text_hash[shared].tolist(), start[shared].tolist()):
                known = number.setdefault(strings[i], len(firsts))
                if known == len(firsts):
                    firsts.append([(k, h, s)])
                elif (k, s) > firsts[known][0][::2]:
                    spans.add(k, h, s, s + len(strings[i]))
                else:
                    firsts[known].append((k, h, s))
            if firsts:
                places = np.array([f[0] for f in firsts], np.int64)
                for i, a, b in _equal_windows(list(number), places[:, 0], places[:, 2], length):
                    for k, h, s in firsts[i]:
                        spans.add(k, h, s + a, s + b)
        columns = zip(*spans.rows) if spans.rows else ((), (), (), ())
        return pa.table({name: pa.array(c, pa.int64()) for name, c in zip(("id", "text_hash", "start", "stop"), columns)})

    return match


def repeated_ranges(docs: DataFrame, length: int = 100, shard_bytes: int = 12_000_000, batch_bytes: int = 8_000_000,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Byte ranges whose every ``length``-byte string also starts earlier.

    Earlier means in a document with a smaller id, or further up in the same
    one.  Rows: ``id``, ``text_hash`` (Spark's 32-bit hash of the text), ``start``
    and ``stop`` in bytes; ranges of one text may overlap.  A null id counts
    as the smallest; rows with equal id and text are one document.
    """
    texts = docs.filter(F.octet_length(text_col) >= length).select(
        F.coalesce(F.col(id_col), F.lit(-2 ** 63)).cast("bigint").alias("id"), F.hash(text_col).cast("bigint").alias("text_hash"),
        F.col(text_col).cast("binary").alias("text"))
    total = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    # Stretches overlap, which makes them about three and a half times the text.
    shards = max(1, math.ceil(3.5 * total / shard_bytes))
    return texts.mapInArrow(_deal(length, shards, batch_bytes), PARCELS).groupBy("shard").applyInArrow(_match(length), SPANS)


def remove_ranges(text: Column, ranges: Column) -> Column:
    """A struct of ``n_bytes``, ``n_removed``, ``n_spans`` and the ``kept`` bytes of a text; null counts as empty."""

    def start():
        def one(value: dict) -> dict:
            data, kept, at, removed, spans, end = value["text"] or b"", [], 0, 0, 0, -1
            for a, b in sorted((r["start"], r["stop"]) for r in value["ranges"] or ()):
                if a > end:
                    kept.append(data[at:a])
                    spans += 1
                removed += max(0, b - max(a, end))
                at = end = max(end, b)
            kept.append(data[at:])
            return {"n_bytes": len(data), "n_removed": removed, "n_spans": spans, "kept": b"".join(kept)}

        return one

    return text_udf(start, CLEANED)(F.struct(text.cast("binary").alias("text"), ranges.alias("ranges")))


def _broadcast_within(ranges: DataFrame, max_bytes: int) -> DataFrame:
    """``broadcast(ranges)`` if its rows, with all their ranges, take at most ``max_bytes`` of memory, else ``ranges``."""
    # A row takes about 96 bytes, and each of its ranges 32.
    size = ranges.agg(F.sum(96 + 32 * F.size("ranges"))).first()[0] or 0
    return F.broadcast(ranges) if size <= max_bytes else ranges


def remove_repeats(docs: DataFrame, length: int = 100, max_broadcast: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """``doc_id`` and what is left of every text without bytes covered by strings that start earlier.

    Texts are shuffled to meet their ranges only if these take more than
    ``max_broadcast`` bytes of memory.
    """
    ranges = stored(repeated_ranges(docs, length).groupBy("id", "text_hash").agg(
        F.collect_list(F.struct("start", "stop")).alias("ranges")), "repeated-ranges")
    rows = docs.select("doc_id", "text", F.coalesce("doc_id", F.lit(-2 ** 63)).cast("bigint").alias("key"),
                       F.hash("text").cast("bigint").alias("hash"))
    joined = rows.join(_broadcast_within(ranges, max_broadcast), (F.col("key") == F.col("id")) & (F.col("hash") == F.col("text_hash")), "left")
    return joined.select("doc_id", remove_ranges(F.col("text"), F.col("ranges")).alias("clean")).select("doc_id", "clean.*")


def document_repeats(spark: SparkSession, tables: str) -> DataFrame:
    """How much of every document repeats earlier text, and a digest of what is left."""
    return remove_repeats(read_documents(spark, tables).select("doc_id", "text")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
