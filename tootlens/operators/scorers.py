"""Sentiment scorers that run on each post in place.

They work on the tokens of one text with the lexicon as a dictionary, inside
Arrow-batched pandas UDFs, so scoring moves no rows.  The rules are those of
``tootlens.operators.sentiment``.
"""

import math
import re
import uuid
from collections.abc import Callable, Iterator
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from tootlens.operators import rules as R

#: Letters, digits, underscores and apostrophes; underscores are taken out first.
TOKENS = re.compile(r"[\w']+")


class Entry(NamedTuple):
    """A lexicon word."""

    kind: str | None
    polarity: float | None
    subjectivity: float | None
    intensity: float | None
    valence: float | None


Words = dict[str, Entry]


def tokens(text: str | None) -> list[str]:
    """Tokens of a text in their original case."""
    return TOKENS.findall((text or "").replace("_", " "))


def _negates(words: Words, token: str) -> bool:
    entry = words.get(token)
    return token.endswith(R.NEGATION_SUFFIX) or entry is not None and entry.kind == "negator"


def _modifier(words: Words, token: str) -> float | None:
    """Intensity of a modifier (1 where none is given), None for other words."""
    entry = words.get(token)
    if entry is None or entry.kind != "modifier":
        return None
    return 1.0 if entry.intensity is None else entry.intensity


def mean_score(words: Words, text: str | None) -> tuple[float, float]:
    """Mean polarity and subjectivity of a text's terms, 0.0 without any."""
    lower = [t.lower() for t in tokens(text)]
    # Plain additions in token order: a compensated sum could turn a sum of exactly zero.
    total_p = total_s = 0.0
    n = 0
    for i, token in enumerate(lower):
        entry = words.get(token)
        if entry is None or entry.kind != "term" or entry.polarity is None:
            continue
        p, s = entry.polarity, entry.subjectivity or 0.0
        by = _modifier(words, lower[i - 1]) if i else None
        if by is not None:
            p, s = min(max(p * by, -1.0), 1.0), min(max(s * by, 0.0), 1.0)
        if i and _negates(words, lower[i - 1]) or by is not None and i > 1 and _negates(words, lower[i - 2]):
            p *= R.MEAN_NEGATION_FACTOR
        total_p, total_s, n = total_p + p, total_s + s, n + 1
    return (total_p / n, total_s / n) if n else (0.0, 0.0)


def _shouts(token: str) -> bool:
    return token == token.upper() and token != token.lower()


def valence_score(words: Words, text: str | None) -> tuple[float, float]:
    """Compound score and neutral share of a text, 0.0 without tokens."""
    own = tokens(text)
    if not own:
        return 0.0, 0.0
    lower = [t.lower() for t in own]
    hits = [i for i, t in enumerate(lower) if (e := words.get(t)) is not None and e.kind == "term" and e.valence is not None]
    mixed_case = bool(hits) and not all(map(_shouts, own))
    but = lower.index("but") if hits and "but" in lower else -1
    total = size = 0.0
    for i in hits:
        v = words[lower[i]].valence
        sign = (v > 0) - (v < 0)
        if mixed_case and _shouts(own[i]):
            v += sign * R.CAPS_BOOST
        step, negators = 0.0, 0
        for distance, weight in enumerate(R.MODIFIER_DISTANCE_WEIGHTS, 1):
            if distance > i:
                break
            by = _modifier(words, lower[i - distance])
            if by is not None:
                step += (-R.MODIFIER_STEP if by < 1 else R.MODIFIER_STEP) * weight
            negators += _negates(words, lower[i - distance])
        v = (v + sign * step) * R.NEGATION_FACTOR**negators
        if but >= 0 and i != but:
            v *= R.BEFORE_BUT if i < but else R.AFTER_BUT
        total, size = total + v, size + abs(v) + 1
    marks = min(text.count("!"), R.MAX_EXCLAMATIONS) * R.EXCLAMATION_STEP if total else 0.0
    compound = total + math.copysign(marks, total)
    other = len(own) - len(hits)
    return compound / math.sqrt(compound * compound + R.COMPOUND_ALPHA), other / (other + size + marks)


def score_pairs(score: Callable[[Words, str | None], tuple[float, float]], words: Words, text: Column) -> Column:
    """Both scores of each text as a struct of ``first`` and ``second``."""
    import pandas as pd

    @F.pandas_udf("first double, second double")
    def scored(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([score(words, t) for t in texts], columns=["first", "second"], dtype="float64")

    return scored(text)


#: What this process has loaded, by the scorer's own name.
_LOADED: dict[str, Callable] = {}


def shared_scorer(load: Callable[[], Callable[[str], float]]) -> Callable[[Column], Column]:
    """A scorer that every Python worker loads once, by calling ``load``, and then keeps.

    Only ``load`` itself is sent along with the tasks, so it can open a model of any
    size that the executors can reach.  Null text is passed as None.
    """
    import pandas as pd

    name = uuid.uuid4().hex

    @F.pandas_udf("double")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        from tootlens.operators.scorers import _LOADED as loaded

        if name not in loaded:
            loaded[name] = load()
        for texts in batches:
            yield pd.Series([None if t is None else float(loaded[name](t)) for t in texts], dtype="float64")

    return scored
