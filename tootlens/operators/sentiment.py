"""Lexicon sentiment scoring as Spark joins and aggregations.

Text is split into tokens (maximal runs of Unicode letters, digits and
apostrophes), looked up lower-cased in a lexicon table of ``term``,
``modifier`` and ``negator`` words.  A token ending in "n't" is a negator too.

The lexicon is a dimension table.  As long as it is small (its rows are counted
first), it is sent to every task as a dictionary and posts are scored in place
(``tootlens.operators.scorers``), without any exchange.  A larger one is joined:

1. every post's tokens are generated together with the one to three tokens
   before each, plus one sentinel row per post so that posts without any term keep a row;
2. a join with the lexicon keeps only term hits and the sentinels;
3. left joins attach the kind and intensity of the preceding tokens;
4. per-post sums are aggregated by the post key together with the columns the
   caller wants to keep (they depend on the key, so there is one group per post).

Mean scorer: each term contributes its polarity ``p`` and subjectivity ``s``;
a modifier just before multiplies both by its intensity (then clamped to
[-1, 1] and [0, 1]); a negator just before the term, or before that modifier,
multiplies ``p`` by -0.5.  Scores are the means over terms, 0.0 without any.

Valence scorer: each term's valence grows by 0.733 in magnitude when it is all
upper case and some other token is not; by 0.293 times 1, 0.95 and 0.9 for a
modifier one, two or three tokens before (shrinks instead for intensities
below 1); is multiplied by -0.74 per negator among those three tokens, and by
0.5 before and 1.5 after the first "but".  ``s`` is the sum, ``e`` adds 0.292
per '!' (at most four) in magnitude when ``s`` is not zero, then
``compound = s / sqrt(s*s + 15)`` and ``neu = z / (z + sum(|v| + 1) + e)``,
where ``z`` counts the other tokens.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tootlens.functions.labels import label_banded
from tootlens.operators import scorers
from tootlens.operators.rules import (
    AFTER_BUT,
    BEFORE_BUT,
    CAPS_BOOST,
    COMPOUND_ALPHA,
    EXCLAMATION_STEP,
    MAX_EXCLAMATIONS,
    MEAN_NEGATION_FACTOR,
    MODIFIER_DISTANCE_WEIGHTS,
    MODIFIER_STEP,
    NEGATION_FACTOR,
    NEGATION_SUFFIX,
)

TOKEN = r"[\p{L}\p{N}']+"

# Largest lexicon sent to every task; a larger one is joined.
MAX_SENT_LEXICON_ROWS = 200_000


def tokens(text) -> Column:
    """Tokens of ``text`` in their original case (empty for null)."""
    t = F.col(text) if isinstance(text, str) else text
    return F.regexp_extract_all(F.coalesce(t, F.lit("")), F.lit(TOKEN), 0)


class Lexicon:
    """Lookups into a lexicon DataFrame (word, kind, polarity, subjectivity, intensity, valence).

    ``words`` holds it as a dictionary where it has at most ``max_rows`` rows,
    and is None otherwise.  Reading stops after ``max_rows + 1`` rows.
    """

    def __init__(self, lexicon: DataFrame, max_rows: int = MAX_SENT_LEXICON_ROWS):
        fields = ["kind", "polarity", "subjectivity", "intensity", "valence"]
        self.table = lexicon.select(F.lower("word").alias("word"), *fields).where(F.col("word").isNotNull())
        rows = self.table.limit(max_rows + 1).collect()
        self.words = {r["word"]: scorers.Entry(*(r[f] for f in fields)) for r in rows} if len(rows) <= max_rows else None

    def attach_terms(self, toks: DataFrame, value: str) -> DataFrame:
        """Term hits and sentinel rows of ``toks``, with the term's ``value``
        (and its subjectivity, null as 0.0, for the polarity value).

        The left join keeps every sentinel; tokens that are not terms with a
        non-null ``value`` are dropped right after it.
        """
        t = self.table.alias("_lt")
        joined = toks.join(t, toks["word"] == F.col("_lt.word"), "left")
        values = [F.col(f"_lt.{value}").alias(value)]
        if value == "polarity":
            values.append(F.coalesce(F.col("_lt.subjectivity"), F.lit(0.0)).alias("subjectivity"))
        is_term = (F.col("_lt.kind") == "term") & F.col(f"_lt.{value}").isNotNull()
        kept = joined.where((toks["pos"] == -1) | F.coalesce(is_term, F.lit(False)))
        return kept.select(*[toks[c] for c in toks.columns], *values)

    def attach_context(self, rows: DataFrame, i: int) -> DataFrame:
        """Kind and intensity (missing counts as 1) of the token ``i`` places back."""
        name = f"_lc{i}"
        c = self.table.alias(name)
        joined = rows.join(c, rows[f"prev{i}"] == F.col(f"{name}.word"), "left")
        return joined.select(
            *[rows[x] for x in rows.columns],
            F.col(f"{name}.kind").alias(f"kind{i}"),
            F.coalesce(F.col(f"{name}.intensity"), F.lit(1.0)).alias(f"int{i}"),
        )


def _is_negator(i: int) -> Column:
    return F.coalesce(
        (F.col(f"kind{i}") == "negator") | F.col(f"prev{i}").endswith(NEGATION_SUFFIX), F.lit(False)
    )


def _is_modifier(i: int) -> Column:
    return F.coalesce(F.col(f"kind{i}") == "modifier", F.lit(False))


def _clamp(c: Column, lo: float, hi: float) -> Column:
    return F.least(F.greatest(c, F.lit(lo)), F.lit(hi))


def _token_windows(
    posts: DataFrame, key: list, carry: list, text: Column, depth: int, extra=(), with_orig: bool = False
) -> DataFrame:
    """One row per token plus one sentinel row (``pos`` = -1) per post.

    Columns: key and carried columns, per-post ``extra`` columns, ``pos``,
    ``word`` (lower case), ``prev1..prev{depth}`` and, with ``with_orig``,
    ``orig`` (the token as written).
    """
    staged = posts.select(*key, *carry, tokens(text).alias("_orig"), *extra).withColumn(
        "_toks", F.transform("_orig", lambda t: F.lower(t))
    )
    extra_names = [c for c in staged.columns if c not in key and c not in carry and c not in ("_orig", "_toks")]
    names = ["pos", "word"] + (["orig"] if with_orig else []) + [f"prev{k}" for k in range(1, depth + 1)]

    def window(t, i):
        values = [i, t] + ([F.get(F.col("_orig"), i)] if with_orig else [])
        values += [F.get(F.col("_toks"), i - k) for k in range(1, depth + 1)]
        return F.struct(*[v.alias(n) for v, n in zip(values, names)])

    none = F.lit(None).cast("string")
    sentinel = F.struct(*[v.alias(n) for v, n in zip([F.lit(-1)] + [none] * (len(names) - 1), names)])
    rows = F.concat(F.array(sentinel), F.transform("_toks", window))
    return staged.select(*key, *carry, *extra_names, F.inline(rows))


def _split_columns(posts: DataFrame, key, carry):
    key = [key] if isinstance(key, str) else list(key)
    if carry is None:
        carry = [c for c in posts.columns if c not in key]
    return key, list(carry)


def _in_place(posts: DataFrame, kept: list, score, lexicon: "Lexicon", text: Column, first: str, second: str) -> DataFrame:
    """The ``kept`` columns of ``posts`` and both scores of ``text``."""
    scored = posts.select(*kept, scorers.score_pairs(score, lexicon.words, text).alias("_scores"))
    return scored.select(*kept, F.col("_scores.first").alias(first), F.col("_scores.second").alias(second))


def mean_scores(
    posts: DataFrame,
    key,
    text,
    lexicon: "Lexicon",
    carry=None,
    polarity_col: str = "polarity",
    subjectivity_col: str = "subjectivity",
) -> DataFrame:
    """Mean polarity and subjectivity of ``text`` per post, 0.0 without terms.

    Returns the key, the ``carry`` columns (default: every other column of
    ``posts``) and the two scores, one row per post.
    """
    key, carry = _split_columns(posts, key, carry)
    text = F.col(text) if isinstance(text, str) else text
    if lexicon.words is not None:
        return _in_place(posts, key + carry, scorers.mean_score, lexicon, text, polarity_col, subjectivity_col)
    toks = _token_windows(posts, key, carry, text, 2)
    hits = lexicon.attach_terms(toks, "polarity")
    hits = lexicon.attach_context(lexicon.attach_context(hits, 1), 2)
    mod = _is_modifier(1)
    p = F.when(mod, _clamp(F.col("polarity") * F.col("int1"), -1.0, 1.0)).otherwise(F.col("polarity"))
    s = F.when(mod, _clamp(F.col("subjectivity") * F.col("int1"), 0.0, 1.0)).otherwise(F.col("subjectivity"))
    negated = _is_negator(1) | (mod & _is_negator(2))
    p = F.when(negated, p * MEAN_NEGATION_FACTOR).otherwise(p)
    sums = hits.groupBy(*key, *carry).agg(
        F.sum(p).alias("_sum_p"), F.sum(s).alias("_sum_s"), F.count("polarity").alias("_n")
    )
    n = F.col("_n")
    return sums.select(
        *key,
        *carry,
        F.when(n > 0, F.col("_sum_p") / n).otherwise(F.lit(0.0)).alias(polarity_col),
        F.when(n > 0, F.col("_sum_s") / n).otherwise(F.lit(0.0)).alias(subjectivity_col),
    )


def with_mean_scores(
    posts: DataFrame,
    key,
    text,
    lexicon: "Lexicon",
    polarity_col: str = "polarity",
    subjectivity_col: str = "subjectivity",
) -> DataFrame:
    """``posts`` (every column kept) plus mean polarity and subjectivity of ``text``."""
    return mean_scores(posts, key, text, lexicon, None, polarity_col, subjectivity_col)


def _is_upper(t: Column) -> Column:
    return (t == F.upper(t)) & (t != F.lower(t))


def valence_scores(
    posts: DataFrame, key, text, lexicon: "Lexicon", carry=None, compound_col: str = "compound", neu_col: str = "neu"
) -> DataFrame:
    """Valence compound score and neutral share of ``text`` per post.

    Returns the key, the ``carry`` columns (default: every other column of
    ``posts``) and the two scores, one row per post.
    """
    key, carry = _split_columns(posts, key, carry)
    text = F.col(text) if isinstance(text, str) else text
    if lexicon.words is not None:
        return _in_place(posts, key + carry, scorers.valence_score, lexicon, text, compound_col, neu_col)
    orig = tokens(text)
    t = F.coalesce(text, F.lit(""))
    extra = [
        F.exists(orig, lambda x: ~_is_upper(x)).alias("_any_not_upper"),
        (F.array_position(F.transform(orig, lambda x: F.lower(x)), "but") - 1).alias("_but_pos"),
        F.size(orig).alias("_n_tok"),
        F.least(F.length(t) - F.length(F.replace(t, F.lit("!"), F.lit(""))), F.lit(MAX_EXCLAMATIONS)).alias("_excl"),
    ]
    toks = _token_windows(posts, key, carry, text, 3, extra=extra, with_orig=True)
    hits = lexicon.attach_terms(toks, "valence")
    for i in (1, 2, 3):
        hits = lexicon.attach_context(hits, i)
    v = F.col("valence")
    sign = F.signum(v)
    caps = _is_upper(F.col("orig")) & F.col("_any_not_upper")
    v = F.when(caps, v + sign * CAPS_BOOST).otherwise(v)
    delta = F.lit(0.0)
    for i, w in zip((1, 2, 3), MODIFIER_DISTANCE_WEIGHTS):
        step = F.when(F.col(f"int{i}") < 1, -MODIFIER_STEP * w).otherwise(MODIFIER_STEP * w)
        delta = delta + F.when(_is_modifier(i), step).otherwise(0.0)
    v = v + sign * delta
    n_neg = sum(_is_negator(i).cast("int") for i in (1, 2, 3))
    v = v * F.pow(F.lit(NEGATION_FACTOR), n_neg)
    but = F.col("_but_pos")
    v = (
        F.when(but < 0, v)
        .when(F.col("pos") < but, v * BEFORE_BUT)
        .when(F.col("pos") > but, v * AFTER_BUT)
        .otherwise(v)
    )
    sums = hits.groupBy(*key, *carry).agg(
        F.sum(v).alias("_sum_v"),
        F.sum(F.abs(v) + 1).alias("_sum_abs1"),
        F.count("valence").alias("_n_val"),
        F.max("_n_tok").alias("_n_tok"),
        F.max("_excl").alias("_excl"),
    )
    s = F.coalesce(F.col("_sum_v"), F.lit(0.0))
    e = F.when(s != 0, F.col("_excl") * EXCLAMATION_STEP).otherwise(F.lit(0.0))
    s2 = s + F.signum(s) * e
    z = F.col("_n_tok") - F.col("_n_val")
    none = F.col("_n_tok") == 0
    compound = F.when(none, 0.0).otherwise(s2 / F.sqrt(s2 * s2 + COMPOUND_ALPHA))
    neu = F.when(none, 0.0).otherwise(z / (z + F.coalesce(F.col("_sum_abs1"), F.lit(0.0)) + e))
    return sums.select(
        *key, *carry, compound.cast("double").alias(compound_col), neu.cast("double").alias(neu_col)
    )


def with_valence_scores(
    posts: DataFrame, key, text, lexicon: "Lexicon", compound_col: str = "compound", neu_col: str = "neu"
) -> DataFrame:
    """``posts`` (every column kept) plus the valence compound score and neutral share."""
    return valence_scores(posts, key, text, lexicon, None, compound_col, neu_col)


def analyze_sentiment(posts: DataFrame, key, text, lexicon: "Lexicon", scorer: str = "mean", carry=None) -> DataFrame:
    """``posts`` plus ``polarity``, ``subjectivity`` and a banded ``label``.

    ``scorer='mean'`` uses the mean lexicon scores; ``scorer='valence'`` reports
    the compound score as polarity and the neutral share as subjectivity.
    Null or empty text gives (0.0, 0.0, 'neutral') under either scorer.
    Keeps the key and ``carry`` (default: every other column of ``posts``).
    """
    key, carry = _split_columns(posts, key, carry)
    text = F.col(text) if isinstance(text, str) else text
    staged = posts.withColumn("_empty", text.isNull() | (text == ""))
    kept = carry + ["_empty"]
    if scorer == "mean":
        scored = mean_scores(staged, key, text, lexicon, kept, "_pol", "_subj")
    elif scorer == "valence":
        scored = valence_scores(staged, key, text, lexicon, kept, "_pol", "_subj")
    else:
        raise ValueError(f"unknown scorer {scorer!r}; use 'mean' or 'valence'")
    empty = F.col("_empty")
    return (
        scored.withColumn("polarity", F.when(empty, 0.0).otherwise(F.col("_pol")))
        .withColumn("subjectivity", F.when(empty, 0.0).otherwise(F.col("_subj")))
        .withColumn("label", label_banded("polarity"))
        .drop("_pol", "_subj", "_empty")
    )


def with_python_scores(posts: DataFrame, text, load, out: str = "polarity", empty_score: float = 0.0) -> DataFrame:
    """``posts`` plus ``out``, a caller's own score of ``text``, with ``empty_score`` for null or '' text.

    This is the extension point for an external sentiment library: ``load()`` returns the
    function ``score(text) -> float`` and is called once in every Python worker.
    """
    t = F.col(text) if isinstance(text, str) else text
    return posts.withColumn(out, F.when(t.isNull() | (t == ""), F.lit(empty_score)).otherwise(scorers.shared_scorer(load)(t)))
