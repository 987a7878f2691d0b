"""Language identification that fuses text, declared language, address and host evidence.

For a record r and language l the posterior is

    P(l | r)  ~  P(text | l) * P(declared | l) * P(l | host)

* ``P(text | l)``: hashed byte trigrams, counted per language over all labelled documents;
* ``P(declared | l)``: how often records of language l declare each language,
  so that a mark-up attribute counts as much as it has proved right;
* ``P(l | host)``: language shares of the host, smoothed toward its domain,
  the domain toward its address suffix and the suffix toward the whole corpus.

The last two come from grouped sums of what the text alone says.

One more hypothesis stands for none of the known languages.  Under it all
trigrams are equally likely, so it wins where a text has mostly trigrams that
are rare in every known language.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tootlens.llm.common import stored
from tootlens.llm.memory import release_memory

GRAM_BITS = 14
#: Overlapping trigrams repeat each byte three times, so each one counts a third.
GRAM_WEIGHT = 1 / 3
#: Log-probability of a trigram in none of the known languages.
UNKNOWN = -GRAM_BITS * float(np.log(2)) * GRAM_WEIGHT
#: Languages of the model, which has one column for each: those that most texts declare.
MOST_LANGUAGES = 500
#: ASCII letters in lower case; everything else in ASCII becomes a space.
LETTERS = bytes(b if b > 127 or chr(b).isalpha() else 32 for b in range(256))


@dataclass(frozen=True)
class TextModel:
    """Log-probabilities of trigrams (rows) in each language (columns)."""

    languages: list[str]
    weights: np.ndarray


def grams(text: str | None) -> np.ndarray:
    """Hashed trigrams of a text's letters; none for a text without letters."""
    letters = b" ".join((text or "").lower().encode().translate(LETTERS).split())
    if not letters:
        return np.zeros(0, np.uint32)
    b = np.frombuffer(b" " + letters + b" ", np.uint8).astype(np.uint32)
    return (((b[:-2] << 16) | (b[1:-1] << 8) | b[2:]) * np.uint32(2654435761)) >> np.uint32(32 - GRAM_BITS)


def primary_language(tag: Column) -> Column:
    """The language part of a tag in lower case (``pt-BR`` is ``pt``); null when there is none."""
    code = F.regexp_extract(F.lower(F.trim(tag)), "^([a-z]{2,3})([-_].*)?$", 1)
    return F.when(code != "", code)


def train(labelled: DataFrame) -> TextModel:
    """Count trigrams per language over all rows of ``text`` and ``language`` that have both.

    Beyond the MOST_LANGUAGES that most rows declare, languages are not modelled;
    their texts count as none of the known ones.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            for text, language in zip(batch.column(0), batch.column(1), strict=True):
                total = counts.setdefault(language.as_py(), np.zeros(1 << GRAM_BITS, np.int64))
                total += np.bincount(grams(text.as_py()), minlength=1 << GRAM_BITS)
        for language, total in counts.items():
            seen = np.flatnonzero(total)
            yield pa.RecordBatch.from_pydict({"language": [language] * len(seen), "gram": seen, "n": total[seen]})
        release_memory()

    known = labelled.select("text", "language").where("text is not null and language is not null")
    usual = known.groupBy("language").agg(F.count("*").alias("n")).orderBy(F.desc("n"), "language").limit(MOST_LANGUAGES)
    known = known.where(F.col("language").isin([r["language"] for r in usual.collect()]))
    counted = known.mapInArrow(count, "language string, gram long, n long")
    # At most MOST_LANGUAGES * 2**GRAM_BITS rows, however large the corpus.
    rows = counted.groupBy("language", "gram").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(rows["language"].unique())
    counts = np.zeros((1 << GRAM_BITS, len(languages)))
    counts[rows["gram"].to_numpy(int), np.searchsorted(languages, rows["language"])] = rows["n"]
    smooth = counts + 0.5
    return TextModel(languages, (np.log(smooth / smooth.sum(axis=0)) * GRAM_WEIGHT).astype(np.float32))


def text_scores(text: Column, model: TextModel) -> Column:
    """Log-likelihood of a text in each language and, last, in none of them, less the highest; null without letters."""
    languages, weights = model.languages, model.weights

    @F.pandas_udf("array<double>")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        def one(text):
            found = grams(text)
            if not len(found) or not languages:
                return None
            total = np.append(weights[found].sum(axis=0, dtype=np.float64), UNKNOWN * len(found))
            return total - total.max()

        for texts in batches:
            yield texts.map(one)
        release_memory()

    return score(text)


def _shares(values: list[Column]) -> list[Column]:
    total = sum(values[1:], values[0])
    return [v / total for v in values]


def _smoothed(children: DataFrame, parents: DataFrame, key: str, n: int, strength: float) -> DataFrame:
    """Language shares of each child, drawn toward its parent's by ``strength`` pseudo-records."""
    joined = children.join(parents.select(key, *(F.col(f"p{i}").alias(f"up{i}") for i in range(n))), key)
    shares = _shares([F.col(f"n{i}") + strength * F.col(f"up{i}") for i in range(n)])
    return joined.select(*(c for c in children.columns if not c.startswith("n")), *(s.alias(f"p{i}") for i, s in enumerate(shares)))


def identify(
    records: DataFrame, model: TextModel, text: Column, declared: Column, host: Column, strength: float = 20.0, sure: float = 0.5
) -> DataFrame:
    """Add ``language``, ``language_probability`` and ``language_kept`` to every record.

    ``text``, ``declared`` (a language tag) and ``host`` are columns of
    ``records``; any of them may be null.  A record without letters has no
    language; others get the likeliest of the known ones, with a low probability
    where it is likely none of them.  ``language_kept`` is false where no
    language reaches the probability ``sure``.  Repeated rows get equal results.  The
    input must not have columns of the three added names.
    """
    n = len(model.languages) + 1  # the last is none of them
    if n == 1:
        return records.withColumns({"language": F.lit(None).cast("string"), "language_probability": F.lit(None).cast("double"), "language_kept": F.lit(False)})
    host = F.lower(F.coalesce(host, F.lit("")))
    evidence = {"_host": host, "_declared": F.coalesce(primary_language(declared), F.lit("")), "_scores": text_scores(text, model)}
    by_text = F.transform("_scores", F.exp)
    total = F.aggregate(by_text, F.lit(0.0), lambda a, b: a + b)
    # What the text alone says, summed per host and declared language: one row for each pair.
    sums = [F.sum(F.element_at(by_text, i + 1) / total).alias(f"n{i}") for i in range(n)]
    # Records without scores drop out after the sums: a filter before them would have every text scored twice.
    seen = records.select(*(c.alias(k) for k, c in evidence.items()))
    counts = stored(seen.groupBy("_host", "_declared").agg(*sums).where("n0 is not null"), "language_evidence")

    again = [F.sum(f"n{i}").alias(f"n{i}") for i in range(n)]
    labels = F.split("_host", r"\.")
    hosts = counts.groupBy("_host").agg(*again).withColumns(
        {"_domain": F.array_join(F.slice(labels, F.greatest(F.size(labels) - 1, F.lit(1)), 2), "."), "_suffix": F.when(F.size(labels) > 1, F.element_at(labels, -1)).otherwise("")}
    )
    domains = hosts.groupBy("_domain", "_suffix").agg(*again)
    suffixes = domains.groupBy("_suffix").agg(*again)
    corpus = [float(v or 0) + 1 for v in suffixes.agg(*again).first()]
    parent = suffixes.select("_suffix", *(F.lit(v / sum(corpus)).alias(f"p{i}") for i, v in enumerate(corpus)))
    for child, key in ((suffixes, "_suffix"), (domains, "_suffix"), (hosts, "_domain")):
        parent = _smoothed(child, parent, key, n, strength)
    priors = stored(parent.select("_host", F.array(*(F.log(f"p{i}") for i in range(n))).alias("_prior")), "host_priors")

    # P(declared | language): each language's records spread over what they declare.
    tags = [r.asDict() for r in counts.groupBy("_declared").agg(*again).collect()]  # one row per language tag
    totals = [sum(t[f"n{i}"] for t in tags) + len(tags) + 1 for i in range(n)]
    reliability = F.create_map(*(x for t in tags for x in (F.lit(t["_declared"]), F.array(*(F.lit(float(np.log((t[f"n{i}"] + 1) / totals[i]))) for i in range(n)))))) if tags else F.lit(None)

    joined = records.withColumns(evidence).join(priors, "_host", "left")
    zeros = F.array(*(F.lit(0.0) for _ in range(n)))
    told = F.coalesce(F.element_at(reliability, F.col("_declared")), zeros) if tags else zeros
    add = lambda a, b: a + b
    log_posterior = F.zip_with(F.zip_with("_scores", F.coalesce("_prior", zeros), add), told, add)
    joined = joined.withColumn("_posterior", log_posterior)
    known = F.slice("_posterior", 1, n - 1)
    top = F.array_max(known)
    language = F.element_at(F.array(*map(F.lit, model.languages)), F.array_position(known, top).cast("int"))
    share = F.exp(top - F.array_max("_posterior")) / F.aggregate(F.transform("_posterior", lambda x: F.exp(x - F.array_max("_posterior"))), F.lit(0.0), add)
    told_by_text = F.col("_scores").isNotNull()
    joined = joined.withColumns({"language": F.when(told_by_text, language), "language_probability": F.when(told_by_text, share)})
    joined = joined.withColumn("language_kept", F.coalesce(F.col("language_probability") >= sure, F.lit(False)))
    return joined.select(*records.columns, "language", "language_probability", "language_kept")


def identify_documents(docs: DataFrame) -> DataFrame:
    """Languages of documents: ``lang`` is what they declare, ``source`` their host."""
    model = train(docs.select("text", primary_language(docs["lang"]).alias("language")))
    return identify(docs, model, docs["text"], docs["lang"], docs["source"])


def page_text(html: Column) -> Column:
    """Readable text of a page: scripts, styles, comments and tags become spaces."""
    hidden = F.regexp_replace(html, r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->", " ")
    return F.regexp_replace(hidden, r"(?s)<[^>]*>", " ")


def identify_pages(pages: DataFrame, model: TextModel) -> DataFrame:
    """Languages of web pages from their text, ``<html lang>`` attribute and address."""
    declared = F.regexp_extract("html", r"""(?i)<html\b[^>]*?\blang\s*=\s*["']?([A-Za-z_-]+)""", 1)
    host = F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1)
    return identify(pages, model, page_text(F.col("html")), declared, host)


def keep_identified(docs: DataFrame) -> DataFrame:
    """The documents whose language is identified, with the columns of ``docs`` as they are, whatever their names."""
    model = train(docs.select("text", primary_language(docs["lang"]).alias("language")))
    whole = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("record"))
    told = identify(whole, model, F.col("record.text"), F.col("record.lang"), F.col("record.source"))
    return told.where("language_kept").select("record.*")
