"""Suffix arrays by induced sorting, and permuted common prefixes, on numpy arrays.

Texts are arrays of symbols above 0 that end with a single 0.
"""

from __future__ import annotations

import numpy as np


def smaller_suffixes(text: np.ndarray) -> np.ndarray:
    """Whether each suffix is smaller than the one after it; the last counts as smaller."""
    rises = np.r_[np.sign(text[1:].astype(np.int32) - text[:-1]), 1]
    decided = np.where(rises != 0, np.arange(len(text)), len(text))
    return rises[np.minimum.accumulate(decided[::-1])[::-1]] > 0


def _deal(suffixes: np.ndarray, symbols: np.ndarray, buckets: list[list[np.ndarray]]) -> None:
    """Append suffixes, in order, to the bucket of their first symbol."""
    order = np.argsort(symbols, kind="stable")
    suffixes, symbols = suffixes[order], symbols[order]
    edges = np.flatnonzero(np.r_[True, symbols[1:] != symbols[:-1]]) if len(symbols) else []
    for a, part in zip(edges, np.split(suffixes, edges[1:]) if len(edges) else []):
        buckets[symbols[a]].append(part)


def induce(text: np.ndarray, smaller: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """The order of all suffixes, induced from the order of the leftmost smaller ones.

    One pass over the buckets upwards places the larger suffixes, one pass
    downwards the smaller ones.  A whole bucket is handled at a time; only
    runs of its own symbol need further steps.
    """
    n_symbols = int(text.max()) + 1
    seeded: list[list[np.ndarray]] = [[] for _ in range(n_symbols)]
    _deal(seeds, text[seeds], seeded)
    none = seeds[:0]

    def fill(symbol: int, placed: list[np.ndarray], want: bool) -> np.ndarray:
        found = step = np.concatenate([none, *placed])
        rounds = [found]
        while len(step):
            step = step[step > 0] - 1
            step = step[(smaller[step] == want) & (text[step] == symbol)]
            rounds.append(step)
        return np.concatenate(rounds)

    def pass_on(sources: np.ndarray, symbol: int, want: bool, buckets: list[list[np.ndarray]]) -> None:
        before = sources[sources > 0] - 1
        before = before[(smaller[before] == want) & (text[before] != symbol)]
        _deal(before, text[before], buckets)

    larger_in: list[list[np.ndarray]] = [[] for _ in range(n_symbols)]
    larger = []
    for symbol in range(n_symbols):
        larger.append(fill(symbol, larger_in[symbol], False))
        pass_on(np.concatenate([larger[symbol], *seeded[symbol]]), symbol, False, larger_in)
    smaller_in: list[list[np.ndarray]] = [[] for _ in range(n_symbols)]
    smaller_in[0].append(np.array([len(text) - 1], seeds.dtype))
    order = []
    for symbol in reversed(range(n_symbols)):
        down = fill(symbol, smaller_in[symbol], True)
        pass_on(np.concatenate([down, larger[symbol][::-1]]), symbol, True, smaller_in)
        order += [down[::-1], larger[symbol]]
    return np.concatenate(order[::-1])


def _rank(names: np.ndarray, span: int) -> np.ndarray:
    """Ranks of all suffixes of ``names`` by their first ``span`` names at least, from ranks by half as many."""
    if span <= 1:
        return names
    half = (span + 1) // 2
    ranks = _rank(names, half)
    if ranks.max() + 1 == len(ranks):
        return ranks
    key = ranks * (len(ranks) + 1)
    key[:-half] += ranks[half:] + 1
    order = np.argsort(key, kind="stable")
    out = np.empty_like(ranks)
    out[order] = np.cumsum(np.r_[0, np.diff(key[order]) != 0])
    return out


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """All suffixes in the order of their first ``depth`` symbols; ties come in any order."""
    smaller = smaller_suffixes(text)
    leftmost = np.flatnonzero(smaller & np.r_[False, ~smaller[:-1]]).astype(np.int32)
    if len(leftmost) < 2:
        return induce(text, smaller, leftmost)
    # Sort the substrings between leftmost smaller suffixes, and name them in that order.
    is_leftmost = np.zeros(len(text), bool)
    is_leftmost[leftmost] = True
    order = induce(text, smaller, leftmost)
    order = order[is_leftmost[order]]
    number = np.zeros(len(text), np.int32)
    number[leftmost] = np.arange(len(leftmost))
    length = np.diff(np.r_[leftmost, len(text) - 1]) + 1
    spans = length[number[order]]
    differs = spans[1:] != spans[:-1]
    open_, step = np.flatnonzero(~differs), 0
    while len(open_):
        other = text[order[open_] + step] != text[order[open_ + 1] + step]
        differs[open_[other]] = True
        step += 1
        open_ = open_[~other]
        open_ = open_[spans[open_] > step]
    names = np.empty(len(leftmost), np.int64)
    names[number[order]] = np.cumsum(np.r_[0, differs])
    # Two of them start at least two symbols apart.
    ranks = _rank(names, depth // 2 + 1)
    return induce(text, smaller, leftmost[np.argsort(ranks, kind="stable")])


def common_prefixes(text: np.ndarray, order: np.ndarray) -> np.ndarray:
    """How many symbols each suffix, by its position, shares with the one before it in ``order``.

    Where a suffix and its predecessor each follow the pair before them, over
    equal symbols, the value is one less than there; only the others are
    compared.
    """
    n = len(text)
    previous = np.empty(n, np.int64)
    previous[order[1:]] = order[:-1]
    previous[order[0]] = n - 1
    at = np.arange(n)
    fresh = np.r_[True, (previous[1:] != previous[:-1] + 1) | (text[:-1] != text[previous[1:] - 1])]
    start = np.flatnonzero(fresh)
    padded = np.ascontiguousarray(np.r_[text, np.zeros(4, text.dtype)].astype("<u2"))
    four = np.ndarray((n + 1,), "<u8", padded, strides=(2,))
    value, open_, step = np.zeros(len(start), np.int64), np.arange(len(start)), 0
    while len(open_):
        a, b = start[open_] + step, previous[start[open_]] + step
        inside = (a < n) & (b < n)
        open_, a, b = open_[inside], a[inside], b[inside]
        mixed = four[a] ^ four[b]
        same = mixed == 0
        low = mixed & (~mixed + np.uint64(1))
        value[open_] = step + np.where(same, 4, np.bitwise_count(low - np.uint64(1)).astype(np.int64) // 16)
        open_, step = open_[same], step + 4
    return np.maximum(np.repeat(value + start, np.diff(np.r_[start, n])) - at, 0)
