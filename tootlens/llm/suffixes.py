"""Suffix sorting by difference cover, to a bounded depth."""

import numpy as np


def suffix_order(symbols: np.ndarray, depth: int) -> np.ndarray:
    """Positions of ``symbols`` in the order of the ``depth`` symbols that start there.

    Symbols are at least 1 and below 2**21, as is their number; more raise a
    ValueError, as their ranks would run into the symbols.  Positions
    1 and 2 modulo 3 are a difference cover: they are sorted first, by naming
    their triples and recursing on the names.  A position 0 modulo 3 is then
    ordered by its symbol and the rank of the next position, and merged in.
    Positions with equal symbols come in any order; the end counts as lowest.
    """
    n = len(symbols)
    if max(n, int(symbols.max(initial=1))) >= 1 << 21:
        raise ValueError(f"{n} symbols up to {symbols.max()}; both must be below {1 << 21}")
    bits = np.uint64(int(symbols.max(initial=1)).bit_length())
    padded = np.concatenate([symbols, np.zeros(3, symbols.dtype)]).astype(np.uint64)

    def joined(*values: np.ndarray) -> np.ndarray:
        out = values[0]
        for value in values[1:-1]:
            out = out << bits | value
        return out << np.uint64(21) | values[-1]

    def triples(at: np.ndarray) -> np.ndarray:
        return (padded[at] << bits | padded[at + 1]) << bits | padded[at + 2]

    if depth <= 3 or n < 3:
        return np.argsort(triples(np.arange(n)), kind="stable")
    # The first group of names must end in one that reaches past the end, or it would run on into the second.
    ones, twos, rest = np.arange(1, n + (n % 3 == 1), 3), np.arange(2, n, 3), np.arange(0, n, 3)
    sampled = np.concatenate([ones, twos])
    kinds, names = np.unique(triples(sampled), return_inverse=True)
    order = np.argsort(names) if len(kinds) == len(names) else suffix_order(names + 1, -(-depth // 3))
    rank = np.zeros(n + 3, np.uint64)
    rank[sampled[order]] = np.arange(1, len(sampled) + 1, dtype=np.uint64)

    next_one = lambda at: joined(padded[at], rank[at + 1])
    next_two = lambda at: joined(padded[at], padded[at + 1], rank[at + 2])
    rest = rest[np.argsort(next_one(rest), kind="stable")]
    before = np.searchsorted(np.sort(next_one(ones)), next_one(rest)) + np.searchsorted(np.sort(next_two(twos)), next_two(rest))
    merged = np.insert(sampled[order], np.maximum.accumulate(before), rest)
    return merged[merged < n]


def equal_prefixes(raw: np.ndarray, order: np.ndarray, depth: int) -> np.ndarray:
    """Class of each position in ``order``: neighbours share one if their next ``depth`` bytes are equal."""
    words = np.lib.stride_tricks.sliding_window_view(raw, 8).copy().view(np.uint64)[:, 0]
    same = np.ones(max(0, len(order) - 1), bool)
    for offset in {*range(0, depth - 7, 8), depth - 8}:
        value = words[order + offset]
        same &= value[1:] == value[:-1]
    return np.concatenate([[0], np.cumsum(~same)]) if len(order) else np.zeros(0, np.int64)
