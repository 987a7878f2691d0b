"""Suffix order against sorting the suffixes themselves."""

import numpy as np
import pytest

from tootlens.llm.suffixes import equal_prefixes, suffix_order


@pytest.mark.parametrize("letters", [1, 2, 4, 200])
@pytest.mark.parametrize("depth", [3, 7, 50])
def test_order_to_depth(letters, depth):
    rng = np.random.default_rng(letters * depth)
    for n in [1, 2, 3, 4, 5, 6, 7, 50, 51, 52, 300, 301, 302]:
        for _ in range(5):
            text = rng.integers(1, letters + 1, n)
            order = suffix_order(text, depth)
            assert sorted(order) == list(range(n))
            prefixes = [tuple(text[i : i + depth]) for i in order]
            assert prefixes == sorted(prefixes)


def test_equal_prefixes():
    rng = np.random.default_rng(5)
    raw = np.concatenate([rng.integers(65, 67, 400), rng.integers(65, 67, 400)]).astype(np.uint8)
    raw[500:700] = raw[100:300]
    order = suffix_order(raw.astype(np.int64), 50)
    order = order[order <= len(raw) - 50]
    classes = equal_prefixes(raw, order, 50)
    windows = [raw[i : i + 50].tobytes() for i in order]
    assert len(set(windows)) == classes[-1] + 1
    assert all((a == b) == (x == y) for a, b, x, y in zip(windows, windows[1:], classes, classes[1:]))


def test_too_many_symbols_are_refused():
    for symbols in (np.ones(1 << 21, np.int64), np.array([1, 1 << 21, 1])):
        with pytest.raises(ValueError, match="must be below"):
            suffix_order(symbols, 50)
