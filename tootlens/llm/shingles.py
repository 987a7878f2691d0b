"""Hashed word shingles of many texts at a time."""

import numpy as np

BASE = np.uint64(0x9E3779B97F4A7C15)
PAIR = np.uint64(0xD6E8FEB86659FD93)
SHORT = np.uint64(0xA0761D6478BD642F)
#: Bits of a shingle's hash; the rest number the text within a group.
HASH_BITS = 52
#: Texts are hashed in groups of about this many bytes, which stay in the processor's cache.
GROUP_BYTES, MOST_TEXTS = 1 << 18, (1 << (64 - HASH_BITS)) - 1

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
IS_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * BASE
    return x ^ (x >> np.uint64(29))


class Powers:
    """Powers of the base and of its inverse, as far as texts have needed them."""

    def __init__(self):
        self.up = self.down = np.ones(1, np.uint64)

    def need(self, n: int) -> None:
        if len(self.up) < n:
            inverse = np.uint64(pow(int(BASE), -1, 2**64))
            steps = np.full(n, BASE), np.full(n, inverse)
            for one in steps:
                one[0] = 1
            self.up, self.down = (np.multiply.accumulate(one) for one in steps)


POWERS = Powers()


def grouped(texts: list[bytes]) -> list[list[bytes]]:
    """Texts in order, in groups that ``shingle_sets`` takes at a time."""
    out: list[list[bytes]] = []
    room = 0
    for text in texts:
        if room <= 0 or len(out[-1]) == MOST_TEXTS:
            out.append([])
            room = GROUP_BYTES
        out[-1].append(text)
        room -= len(text)
    return out


def word_hashes(raw: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of each word of ``raw``, without regard to the case of ASCII letters.

    Words are taken some GROUP_BYTES at a time, so a long text needs little more memory than its words.
    """
    out = np.empty(len(starts), np.uint64)
    low = 0
    while low < len(starts):
        base = starts[low]
        high = max(low + 1, int(np.searchsorted(ends, base + GROUP_BYTES, side="right")))
        own = raw[base : ends[high - 1]]
        POWERS.need(len(own) + 1)
        total = np.zeros(len(own) + 1, np.uint64)
        np.cumsum((LOWER[own].astype(np.uint64) + np.uint64(1)) * POWERS.up[: len(own)], out=total[1:])
        first, last = starts[low:high] - base, ends[low:high] - base
        out[low:high] = _mix((total[last] - total[first]) * POWERS.down[first])
        low = high
    return out


def shingle_sets(texts: list[bytes], length: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashes of each text's shingles of ``length`` words, sorted, one text after the other, and where each text ends.

    A text of fewer words has all of them as its only shingle; one without words has none.
    """
    raw = np.frombuffer(b" ".join([b"", *texts, b""]), np.uint8)
    space = IS_SPACE[raw]
    starts = np.flatnonzero(space[:-1] & ~space[1:]) + 1
    ends = np.flatnonzero(~space[:-1] & space[1:]) + 1
    words = word_hashes(raw, starts, ends)
    bounds = np.cumsum([len(text) + 1 for text in texts])
    of = np.searchsorted(bounds, starts, side="left")
    counts = np.bincount(of, minlength=len(texts))
    first = np.cumsum(counts) - counts
    hashes, owner, run = [], [], words
    for size in range(1, length):
        short = np.flatnonzero(counts == size)
        hashes.append(_mix(run[first[short]] ^ SHORT))
        owner.append(short)
        run = _mix(run[:-1] * PAIR + words[size:])
    same = of[: len(run)] == of[length - 1 :]
    hashes = np.concatenate([*hashes, run[same]])
    owner = np.concatenate([*owner, of[: len(run)][same]]).astype(np.uint64)
    keys = np.unique(owner << np.uint64(HASH_BITS) | hashes >> np.uint64(64 - HASH_BITS))
    ends = np.searchsorted(keys >> np.uint64(HASH_BITS), np.arange(len(texts), dtype=np.uint64), side="right")
    return keys & np.uint64((1 << HASH_BITS) - 1), ends
