"""Byte-level BPE encoding and decoding with a compiled lexicon of frequent words.

The corpus's frequent words are encoded once and compiled into a minimal
acyclic transducer: an automaton whose states share common beginnings and
endings, and whose arcs carry numbers that add up to a word's position in a
table of token ids.  The executors memory-map the compiled file.  Other words
are merged pair by pair, exactly as the vocabulary's merge rules say.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import mmap
import os
import re
import uuid
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.text import read_documents, texts_udf
from ledgerlens.session import checkpoint_root

TOKENIZER_FILE = "byte_bpe_50k.json"
RANK, NO_MERGE = 1 << 32, (1 << 63) - 1
DIGESTS = "n_tokens bigint, ids_sha256 string, decoded_sha256 string"


def _byte_characters() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary, to the byte.

    Printable Latin-1 characters stand for themselves; the other bytes take
    the characters from U+0100 on, in order.
    """
    own = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in own]
    return {chr(b): b for b in own} | {chr(0x100 + i): b for i, b in enumerate(rest)}


# Contractions, letters, digits, other characters and white space; a single space goes with what follows it.
WORDS = regex.compile(r"'(?:[stmd]|re|ve|ll)| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# A single space between two characters that aren't white space always starts a word.
GAPS = re.compile(r" (?<!\s )(?!\s)")


def pieces(text: str) -> list[str]:
    """``text`` cut at its ``GAPS``, each space going with what follows it: a quick first cut that divides no word."""
    first, *others = GAPS.split(text)
    return [first, *[" " + piece for piece in others]]


@dataclass(frozen=True)
class Vocabulary:
    """Token bytes by id, the id of each single byte, merges by pair of ids, and special tokens by text.

    A merge is one number, its rank times ``RANK`` plus the merged id, so
    that the smallest number is the merge to make first.  ``pairs`` and
    ``pair_steps`` hold the merges again, as sorted arrays.
    """

    token_bytes: dict[int, bytes]
    byte_ids: np.ndarray
    merges: dict[tuple[int, int], int]
    pairs: np.ndarray
    pair_steps: np.ndarray
    special: dict[str, int]

    @staticmethod
    @lru_cache(1)
    def parse(content: str) -> "Vocabulary":
        """The vocabulary of a file's content; a worker process keeps the last one."""
        model = json.loads(content)
        to_byte = _byte_characters()
        ids = {bytes(map(to_byte.__getitem__, token)): i for token, i in model["model"]["vocab"].items()
               if all(c in to_byte for c in token)}
        merges = {}
        for rank, pair in enumerate(model["model"]["merges"]):
            left, right = (bytes(map(to_byte.__getitem__, x)) for x in (pair.split(" ") if isinstance(pair, str) else pair))
            merges[ids[left], ids[right]] = rank * RANK + ids[left + right]
        special = {t["content"]: t["id"] for t in model["added_tokens"]}
        by_id = {i: b for b, i in ids.items()} | {i: text.encode() for text, i in special.items()}
        pairs = np.array([left * RANK + right for left, right in merges] + [NO_MERGE], np.int64)
        steps, order = np.array([*merges.values(), NO_MERGE], np.int64), np.argsort(pairs)
        byte_ids = np.array([ids[bytes([b])] for b in range(256)], np.int64)
        return Vocabulary(by_id, byte_ids, merges, pairs[order], steps[order], special)

    def merge(self, words: list[bytes]) -> list[list[int]]:
        """The token ids of each word: the earliest learned pair is merged first, from the left.

        All words of up to 64 bytes take their next merge together, in arrays.
        """
        merged = [self._merge_long(word) if len(word) > 64 else [] for word in words]
        short = [i for i, word in enumerate(words) if 0 < len(word) <= 64]
        word = np.repeat(np.array(short, np.int64), [len(words[i]) for i in short])
        ids = self.byte_ids[np.frombuffer(b"".join([words[i] for i in short]), np.uint8)]
        steps = np.full(len(ids), NO_MERGE)
        inner = np.flatnonzero(word[1:] == word[:-1])
        steps[inner] = self._steps(ids[inner], ids[inner + 1])
        while len(word):
            starts = np.flatnonzero(np.diff(word, prepend=-1))
            sizes = np.diff(starts, append=len(word))
            least = np.minimum.reduceat(steps, starts)
            done = least == NO_MERGE
            for i, start, size in zip(word[starts[done]].tolist(), starts[done].tolist(), sizes[done].tolist()):
                merged[i] = ids[start:start + size].tolist()
            at = np.flatnonzero((steps == np.repeat(least, sizes)) & ~np.repeat(done, sizes))
            at = at[np.diff(word[at], prepend=-1) != 0]
            ids[at] = steps[at] % RANK
            keep = ~np.repeat(done, sizes)
            keep[at + 1] = False
            at = np.cumsum(keep)[at] - 1
            word, ids, steps = word[keep], ids[keep], steps[keep]
            steps[at] = NO_MERGE
            changed = np.concatenate([at - 1, at])
            changed = changed[(changed >= 0) & (changed < len(word) - 1)]
            changed = changed[word[changed] == word[changed + 1]]
            steps[changed] = self._steps(ids[changed], ids[changed + 1])
        return merged

    def _steps(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The merge of each pair of ids, or ``NO_MERGE``."""
        pair = left * RANK + right
        at = np.searchsorted(self.pairs, pair)
        return np.where(self.pairs[at] == pair, self.pair_steps[at], NO_MERGE)

    def _merge_long(self, word: bytes) -> list[int]:
        """As ``merge`` for one word, with a queue of pairs, so that a word of any length takes near-linear time."""
        ids, merges = self.byte_ids[list(word)].tolist(), self.merges
        n = len(ids)
        following, before = list(range(1, n + 1)), list(range(-1, n - 1))
        queue = [(merges[pair], i, *pair) for i, pair in enumerate(zip(ids, ids[1:])) if pair in merges]
        heapq.heapify(queue)
        while queue:
            step, i, a, b = heapq.heappop(queue)
            j = following[i]
            if ids[i] != a or j >= n or ids[j] != b:
                continue
            ids[i], ids[j] = step % RANK, -1
            following[i] = following[j]
            if following[i] < n:
                before[following[i]] = i
            for x, y in ((before[i], i), (i, following[i])):
                if x >= 0 and y < n and (pair := (ids[x], ids[y])) in merges:
                    heapq.heappush(queue, (merges[pair], x, *pair))
        return [i for i in ids if i >= 0]


def compile_lexicon(encoded: dict[bytes, list[int]]) -> bytes:
    """A minimal acyclic transducer from words to token ids, as one flat file.

    Words are added in byte order; a state is frozen when no later word can
    pass through it, and states with equal finality and arcs become one.  An
    arc's number counts the words that sort before it at its state, so the
    numbers along a word's path add up to the word's position.
    """
    register: dict[tuple, int] = {}
    sizes: list[int] = []
    path: list[list] = [[False, []]]

    def freeze(down_to: int) -> None:
        while len(path) > down_to + 1:
            final, arcs = path.pop()
            state = register.setdefault((final, tuple(arcs)), len(register))
            if state == len(sizes):
                sizes.append(final + sum(sizes[target] for _, target in arcs))
            path[-1][1][-1] = (path[-1][1][-1][0], state)

    words, last = sorted(encoded), b""
    for word in words:
        shared = len(os.path.commonprefix([word, last]))
        freeze(shared)
        for byte in word[shared:]:
            path[-1][1].append((byte, -1))
            path.append([False, []])
        path[-1][0], last = True, word
    freeze(0)
    root = (path[0][0], tuple(path[0][1]))
    states = [*register, root]
    keys, targets, numbers = [], [], []
    for state, (final, arcs) in enumerate(states):
        passed = int(final)
        for byte, target in arcs:
            keys.append(state << 8 | byte)
            targets.append(target)
            numbers.append(passed)
            passed += sizes[target]
    ids = [encoded[w] for w in words]
    parts = [np.array([len(keys), len(states), len(words)], np.int64), np.array(keys, np.int64), np.array(targets, np.int64),
             np.array(numbers, np.int64), np.array([f for f, _ in states], np.int64),
             np.cumsum([0, *map(len, ids)]), np.array([i for x in ids for i in x], np.int64)]
    return b"".join(p.astype("<i8").tobytes() for p in parts)


class Lexicon:
    """Looks words up in a compiled, memory-mapped transducer."""

    def __init__(self, path: str):
        with open(path, "rb") as file:
            data = np.frombuffer(mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ), "<i8")
        arcs, states, words = map(int, data[:3])
        self.keys, self.targets, self.numbers, self.final, self.starts, self.ids = np.split(
            data[3:], np.cumsum([arcs, arcs, arcs, states, words + 1]))
        self.root = states - 1

    def find(self, words: list[bytes]) -> list[list[int] | None]:
        """The ids of each word, or None where the lexicon lacks it; all words walk the automaton together."""
        if not len(self.keys):
            return [None] * len(words)
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        offsets = np.cumsum(lengths) - lengths
        text = np.frombuffer(b"".join(words) + b"\0", np.uint8)
        state, position = np.full(len(words), self.root), np.zeros(len(words), np.int64)
        live, step = np.flatnonzero(lengths), 0
        while len(live):
            key = state[live] << 8 | text[offsets[live] + step]
            arc = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            known = self.keys[arc] == key
            state[live] = np.where(known, self.targets[arc], -1)
            position[live] += np.where(known, self.numbers[arc], 0)
            step += 1
            live = live[known & (lengths[live] > step)]
        found = (state >= 0) & (self.final[state] == 1)
        starts = self.starts
        return [self.ids[starts[p]:starts[p + 1]].tolist() if ok else None for ok, p in zip(found.tolist(), position.tolist())]


def frequent_words(docs: DataFrame, text_col: str = "text", one_in_bytes: int = 1_000_000) -> list[str]:
    """The words that occur at least once in every ``one_in_bytes`` bytes, counted over all texts.

    There can be no more than ``one_in_bytes`` of them, however large the
    corpus is, and there are far fewer.
    """

    def totals(found: Counter) -> pa.RecordBatch:
        words: dict[str, int] = {}
        for piece, n in found.items():
            for word in WORDS.findall(piece):
                words[word] = words.get(word, 0) + n
        found.clear()
        return pa.RecordBatch.from_pydict({"word": pa.array(words, pa.string()), "n": pa.array(words.values(), pa.int64())})

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = Counter()
        for batch in batches:
            for text in batch[0]:
                found.update(pieces(text.as_py() or ""))
                if len(found) > 200_000:
                    yield totals(found)
        yield totals(found)

    size = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    counts = docs.select(text_col).mapInArrow(count, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))
    return [r["word"] for r in counts.filter(F.col("n") * one_in_bytes >= size).collect()]


def publish_lexicon(spark: SparkSession, content: bytes) -> str:
    """Write the compiled lexicon to the shared folder and send it to every executor; returns its file name."""
    name = f"lexicon-{uuid.uuid4().hex}.bin"
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{checkpoint_root(spark)}/{name}")
    out = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(target)
    for i in range(0, len(content), 1 << 20):
        out.write(bytearray(content[i:i + (1 << 20)]))
    out.close()
    spark.sparkContext.addFile(target.toString())
    return name


def _decoded_digest(parts: list[bytes]) -> str:
    """The SHA-256 sum of the text that decoded tokens make up."""
    return hashlib.sha256(b"".join(parts).decode("utf-8", "replace").encode()).hexdigest()


@dataclass(frozen=True)
class Encoder:
    """The vocabulary file's content and the name of the published lexicon."""

    vocabulary: str
    lexicon: str

    def _start(self, describe, combine, memo_words: int = 300_000):
        """A function of several texts.

        ``describe`` is applied once to a word's ids and bytes and kept for
        later texts of the task; ``combine`` makes a text's result of what
        its words gave.
        """
        vocabulary, lexicon = Vocabulary.parse(self.vocabulary), Lexicon(SparkFiles.get(self.lexicon))
        split, special = WORDS.findall, vocabulary.special
        cut = re.compile("(" + "|".join(map(re.escape, sorted(special, key=len, reverse=True))) + ")").split if special else None
        memo: dict[str, tuple] = {}

        def words_of(text: str | None) -> list[str]:
            if not text:
                return []
            if not cut:
                return split(text)
            return [w for part in cut(text) for w in ([part] if part in special else split(part))]

        def several(texts: list[str | None]) -> list:
            if len(memo) > memo_words:
                memo.clear()
            words = [words_of(text) for text in texts]
            missing = list(set().union(*words).difference(memo))
            known = lexicon.find([w.encode() for w in missing])
            unseen = [i for i, ids in enumerate(known) if ids is None]
            for i, ids in zip(unseen, vocabulary.merge([missing[i].encode() for i in unseen])):
                known[i] = ids
            for word, ids in zip(missing, known):
                if word in special:
                    ids = [special[word]]
                memo[word] = describe(ids, b"".join(map(vocabulary.token_bytes.__getitem__, ids)))
            return [combine(list(map(memo.__getitem__, found))) for found in words]

        return several

    def encode(self, text: Column) -> Column:
        """The token ids of each text, as an array; null counts as empty."""
        return texts_udf(lambda: self._start(
            lambda ids, data: np.array(ids, np.int32).tobytes(),
            lambda found: np.frombuffer(b"".join(found), np.int32)), "array<int>", rows=64)(text)

    def decode(self, ids: Column) -> Column:
        """The text that token ids stand for; null counts as empty, and broken UTF-8 gives replacement characters."""
        def start():
            token_bytes = Vocabulary.parse(self.vocabulary).token_bytes
            return lambda rows: [b"".join(map(token_bytes.__getitem__, row or ())).decode("utf-8", "replace") for row in rows]

        return texts_udf(start, "string", rows=64)(ids)

    def encode_and_decode(self, text: Column) -> Column:
        """A struct of the token ids of each text and the SHA-256 sum of the text decoded from them."""
        def both(found: list[tuple[bytes, bytes]]) -> dict:
            return {"ids": np.frombuffer(b"".join([ids for ids, _ in found]), np.int32),
                    "decoded_sha256": _decoded_digest([data for _, data in found])}

        return texts_udf(lambda: self._start(lambda ids, data: (np.array(ids, np.int32).tobytes(), data), both),
                         "ids array<int>, decoded_sha256 string", rows=64)(text)

    def digests(self, text: Column) -> Column:
        """A struct of the number of tokens and SHA-256 sums of the ids, comma-joined, and of the decoded text."""
        def summary(found: list[tuple[str, bytes]]) -> dict:
            ids = ",".join([ids for ids, _ in found])
            return {"n_tokens": ids.count(",") + 1 if found else 0,
                    "ids_sha256": hashlib.sha256(ids.encode()).hexdigest(),
                    "decoded_sha256": _decoded_digest([data for _, data in found])}

        return texts_udf(lambda: self._start(lambda ids, data: (",".join(map(str, ids)), data), summary), DIGESTS)(text)


def build_encoder(docs: DataFrame, tokenizer_file: str, text_col: str = "text") -> Encoder:
    """An encoder whose lexicon holds the frequent words of ``docs``.

    ``tokenizer_file`` is a byte-level BPE vocabulary in JSON, read once by
    the caller's process.  What the lexicon holds changes the speed only,
    never the ids.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        content = file.read()
    vocabulary = Vocabulary.parse(content)
    words = [w.encode() for w in frequent_words(docs, text_col)]
    return Encoder(content, publish_lexicon(docs.sparkSession, compile_lexicon(dict(zip(words, vocabulary.merge(words))))))


def document_tokens(spark: SparkSession, tables: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's token count and digests of its ids and of the text decoded from them."""
    docs = read_documents(spark, tables).select("doc_id", "text")
    encoder = build_encoder(docs, os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    return docs.select("doc_id", encoder.digests(F.col("text")).alias("d")).select("doc_id", "d.*")
