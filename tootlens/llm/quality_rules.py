"""Quality filtering by a learned decision list.

``measures`` describes each text by counts.  ``learn`` grows an ordered list
of rules from labelled documents by sequential covering: each rule is a
conjunction of thresholds that is grown condition by condition for information
gain, then pruned on rows held out from growing.  ``DecisionList.column``
turns the list into one conditional expression, so scoring is a projection.
"""

from dataclasses import dataclass
from math import log2

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tootlens.llm.common import SPACE, let, stored, words

#: What rules may test, as ratios of the counted columns.
FEATURES = {
    "n_words": "double(n_words)",
    "word_length": "try_divide(word_chars, n_words)",
    "symbols": "try_divide(n_symbols, word_chars)",
    "repeated_words": "try_divide(n_repeat_words, n_words)",
    "repeated_lines": "try_divide(n_dup_lines, n_lines)",
    "distinct_words": "try_divide(n_distinct_words, n_words)",
    "words_per_line": "try_divide(n_words, n_lines)",
    "digits": "try_divide(n_digits, word_chars)",
}


def feature(name: str) -> Column:
    """A feature's value; 0 where it is undefined."""
    return F.coalesce(F.expr(FEATURES[name]), F.lit(0.0))


def repeated_words(words_: Column) -> Column:
    """Words inside three-word windows that occur at least twice in the array.

    Windows are compared by 64-bit hash.  Sorting them with their positions
    keeps the work near-linear in the length of the text.
    """
    size = F.size(words_)
    window = lambda i: F.struct(F.xxhash64(F.get(words_, i), F.get(words_, i + 1), F.get(words_, i + 2)).alias("h"), i.alias("i"))
    windows = F.when(size >= 3, F.transform(F.sequence(F.lit(0), size - 3), window))

    def positions(sorted_: Column) -> Column:
        same = lambda x, k: F.coalesce(x["h"] == F.get(sorted_, k)["h"], F.lit(False))
        return F.sort_array(F.transform(F.filter(sorted_, lambda x, k: ((k > 0) & same(x, k - 1)) | same(x, k + 1)), lambda x: x["i"]))

    # Each window covers three words, less those that the window before it covers.
    start = F.struct(F.lit(0).alias("n"), F.lit(-3).alias("last"))
    step = lambda a, p: F.struct((a["n"] + F.least(F.lit(3), p - a["last"])).alias("n"), p.alias("last"))
    return F.coalesce(F.aggregate(let(F.sort_array(windows), positions), start, step, lambda a: a["n"]), F.lit(0))


def _kept_length(text: Column, dropped: str) -> Column:
    return F.length(F.regexp_replace(text, dropped, ""))


def measures(docs: DataFrame) -> DataFrame:
    """Counts for every document: ``doc_id``, ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines``, ``n_repeat_words``, ``n_lines``, ``n_distinct_words`` and ``n_digits``.

    Null and empty texts count as zero words.  Lines without a word are not counted.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n", -1), lambda line: line.rlike(f"[^{SPACE[1:]}"))
    counted = let(words(text), lambda w: F.struct(F.size(w).alias("n_words"), repeated_words(w).alias("n_repeat_words"), F.size(F.array_distinct(w)).alias("n_distinct_words")))
    by_line = let(lines, lambda x: F.struct(F.size(x).alias("n_lines"), (F.size(x) - F.size(F.array_distinct(x))).alias("n_dup_lines")))
    counts = docs.select(
        "doc_id",
        counted.alias("w"),
        by_line.alias("l"),
        _kept_length(text, SPACE + "+").alias("word_chars"),
        (F.length(text) - _kept_length(text, r"[#*$%&|<>]+")).alias("n_symbols"),
        (F.length(text) - _kept_length(text, "[0-9]+")).alias("n_digits"),
    )
    order = ["w.n_words", "word_chars", "n_symbols", "l.n_dup_lines", "w.n_repeat_words", "l.n_lines", "w.n_distinct_words", "n_digits"]
    return counts.select("doc_id", *(F.col(c).cast("long").alias(c.split(".")[-1]) for c in order))


@dataclass(frozen=True)
class Condition:
    """A threshold on one feature."""

    feature: str
    above: bool
    value: float

    def column(self) -> Column:
        value = feature(self.feature)
        return value > self.value if self.above else value <= self.value

    def __str__(self):
        return f"{self.feature} {'>' if self.above else '<='} {self.value:g}"


@dataclass(frozen=True)
class DecisionList:
    """Rules in order; a row that none of them matches is kept."""

    rules: list[list[Condition]]

    def column(self) -> Column:
        """True for rows to keep."""
        verdict = F.lit(True)
        for rule in reversed(self.rules):
            verdict = F.when(all_of(rule), F.lit(False)).otherwise(verdict)
        return verdict

    def __str__(self):
        return "\n".join(["drop if " + " and ".join(map(str, rule)) for rule in self.rules] + ["else keep"])


def all_of(rule: list[Condition]) -> Column:
    """True where every condition holds."""
    out = F.lit(True)
    for condition in rule:
        out = out & condition.column()
    return out


def _gain(before: tuple[int, int], after: tuple[int, int]) -> float:
    """Information that a condition gains about the rows to drop."""
    (p0, n0), (p1, n1) = before, after
    return p1 * (log2(p1 / (p1 + n1)) - log2(p0 / (p0 + n0))) if p1 and p0 else 0.0


def learn(labelled: DataFrame, bins: int = 64, most_rules: int = 8, most_conditions: int = 3, precision: float = 0.8, support: int = 5) -> DecisionList:
    """Learn when to drop a document from ``measures`` columns and a boolean ``bad``.

    All labelled rows take part.  Each step is one grouped count over
    ``features x bins`` cells, so what reaches the driver is that small at any
    size.  A rule is accepted while at least ``support`` held-out rows match
    it and ``precision`` of them are bad.  Without bad rows the list is empty.
    """
    values = {name: feature(name) for name in FEATURES}
    steps = [i / bins for i in range(1, bins)]
    cut = labelled.agg(*(F.percentile_approx(v, steps, 10_000).alias(k) for k, v in values.items())).first()
    cuts = {k: sorted(set(cut[k] or [])) for k in values}
    held_out = F.pmod(F.xxhash64("doc_id"), F.lit(3)) == 0
    rest = F.lit(True)
    rules: list[list[Condition]] = []
    if not any(cuts.values()):
        return DecisionList([])
    # A value's bin is the number of cuts below it.
    bin_of = lambda k: F.size(F.filter(F.array(*map(F.lit, cuts[k])), lambda cut: values[k] > cut))
    cells = F.array(*(F.struct(F.lit(k).alias("feature"), bin_of(k).alias("bin")) for k in values if cuts[k]))
    binned = stored(labelled.withColumns({"held_out": held_out, "cells": cells}), "labelled_measures")
    bad, good = F.count_if("bad").alias("bad"), F.count_if(~F.col("bad")).alias("good")
    while len(rules) < most_rules:
        rule: list[Condition] = []
        while len(rule) < most_conditions:
            covered = binned.where(rest & all_of(rule) & ~F.col("held_out"))
            table: dict[str, list[tuple[int, int, int]]] = {}
            for r in covered.select("bad", F.explode("cells").alias("c")).groupBy("c.feature", "c.bin").agg(bad, good).collect():
                table.setdefault(r["feature"], []).append((r["bin"], r["bad"], r["good"]))
            best = (0.0, None)
            for name, counts in sorted(table.items()):
                p, n = sum(c[1] for c in counts), sum(c[2] for c in counts)
                low_p = low_n = 0
                for place, dp, dn in sorted(counts):
                    low_p, low_n = low_p + dp, low_n + dn
                    if place < len(cuts[name]):
                        value = cuts[name][place]
                        for above, side in ((False, (low_p, low_n)), (True, (p - low_p, n - low_n))):
                            best = max(best, (_gain((p, n), side), Condition(name, above, value)), key=lambda x: x[0])
            if best[1] is None or best[0] <= 0:
                break
            rule.append(best[1])
            if n == 0:
                break
        if not rule:
            break
        # Prune: keep the shortest beginning of the rule that is most precise on held-out rows.
        prefixes = [rule[:i] for i in range(1, len(rule) + 1)]
        tests = [F.count_if(all_of(x) & F.col("bad")).alias(f"p{i}") for i, x in enumerate(prefixes)] + [F.count_if(all_of(x)).alias(f"n{i}") for i, x in enumerate(prefixes)]
        counted = binned.where(rest & F.col("held_out")).agg(*tests).first()
        scored = [((counted[f"p{i}"] + 1) / (counted[f"n{i}"] + 2), -i) for i in range(len(prefixes))]
        score, at = max(scored)
        if counted[f"n{-at}"] < support or counted[f"p{-at}"] < precision * counted[f"n{-at}"]:
            break
        rules.append(prefixes[-at])
        rest = rest & ~all_of(prefixes[-at])
    return DecisionList(rules)


def filter_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Measures and verdict for every document.

    ``base_failed`` marks texts of fewer than 50 words and texts with more
    than half of their words in repeated three-word windows; ``kept`` is false
    for those and where a rule learned from ``labels`` (``doc_id``,
    ``quality``) drops the text.  Labels that are null or contradict each
    other are not learned from.
    """
    measured = stored(measures(docs), "measures")
    known = labels.where("doc_id is not null and quality is not null").groupBy("doc_id").agg(F.min("quality").alias("low"), F.max("quality").alias("high")).where("low = high")
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    judged = measured.withColumn("base_failed", failed)
    rules = learn(judged.where("not base_failed").join(known, "doc_id").withColumn("bad", F.col("low") == 0))
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return judged.select("doc_id", *counts, "base_failed", (~F.col("base_failed") & rules.column()).alias("kept"))
