"""Find licence notices in texts, also when words were changed, added or left out.

All word triples of every notice are in an inverted index.  A triple
of a document that is in the index proposes a notice and the place where it
would start; a banded local alignment of words then tells how much of the
notice is there and which part of the document it spans.

Notices of different licences often differ in one word, so the names, version
numbers and qualifiers of a notice must all be there, and of overlapping
matches of different licences the closest one stays.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tootlens.llm.license_notices import NAMES, NOTICES, QUALIFIERS

TOKEN = re.compile("[a-z0-9]+")
#: A version number; a zero says nothing, as version 3 is version 3.0.
NUMBER = re.compile("v?[1-9][0-9]*")
GRAM = 3
#: Words that a match may shift against its notice.
BAND = 8
MATCH, MISS = 2, -1


def lowered(text: str) -> str:
    """ASCII letters in lower case; every character keeps its place."""
    return text.translate({c: c + 32 for c in range(65, 91)})


@dataclass(frozen=True)
class Index:
    """Notices as word ids, the words that each must have, the ids of all words, and the triples with their places."""

    notices: list[np.ndarray]
    needed: list[list[int]]
    qualifiers: frozenset[int]
    vocabulary: dict[str, int]
    grams: np.ndarray
    places: list[list[tuple[int, int]]]


def gram_codes(ids: np.ndarray, base: int) -> np.ndarray:
    """A number for each word triple; -1 where a word is in no notice (id 0)."""
    if len(ids) < GRAM:
        return np.zeros(0, np.int64)
    a, b, c = ids[:-2], ids[1:-1], ids[2:]
    return np.where((a > 0) & (b > 0) & (c > 0), (a * base + b) * base + c, -1)


def build_index(texts: list[str]) -> Index:
    """Index the triples of the notices."""
    split = [TOKEN.findall(lowered(text)) for text in texts]
    vocabulary = {word: i + 1 for i, word in enumerate(sorted(QUALIFIERS.union(*split)))}
    notices = [np.array([vocabulary[w] for w in words], np.int64) for words in split]
    # A number that comes again, as in an address, is needed once.
    tells = lambda word: word in NAMES or word in QUALIFIERS or NUMBER.fullmatch(word)
    needed = [[vocabulary[w] for w in dict.fromkeys(words) if tells(w)] for words in split]
    found: dict[int, list[tuple[int, int]]] = {}
    for number, ids in enumerate(notices):
        for at, code in enumerate(gram_codes(ids, len(vocabulary) + 1).tolist()):
            found.setdefault(code, []).append((number, at))
    grams = np.array(sorted(found), np.int64)
    return Index(notices, needed, frozenset(vocabulary[w] for w in QUALIFIERS), vocabulary, grams, [found[g] for g in grams.tolist()])


def align(notice: list[int], words: list[int], shift: int, band: int = BAND) -> tuple[int, int, int]:
    """Best local alignment within ``band`` words of the diagonal ``shift``.

    Returns the number of equal words and the first and last document word.
    """
    best = (0, 0, 0, 0)  # score, equal words, start, end
    above: dict[int, tuple[int, int, int]] = {}
    for i, word in enumerate(notice):
        row: dict[int, tuple[int, int, int]] = {}
        for j in range(max(0, i + shift - band), min(len(words), i + shift + band + 1)):
            score, equal, start = above.get(j - 1, (0, 0, j))
            if score <= 0:
                score, equal, start = 0, 0, j
            hit = words[j] == word
            options = [(score + (MATCH if hit else MISS), equal + hit, start)]
            for before in (above.get(j), row.get(j - 1)):
                if before:
                    options.append((before[0] + MISS, before[1], before[2]))
            row[j] = max(options, key=lambda x: (x[0], x[1], -x[2]))
            if hit and row[j][:2] > best[:2]:
                best = (*row[j], j)
        above = row
    return best[1], best[2], best[3]


def tells_same(index: Index, notice: int, span: list[int]) -> bool:
    """Whether ``span`` has the needed words of a notice in order, and no qualifier that the notice lacks."""
    rest = iter(span)
    return all(word in rest for word in index.needed[notice]) and index.qualifiers.intersection(span) <= set(index.needed[notice])


def matches(index: Index, names: list[str], words: list[int], hits: list[tuple[int, int]], coverage: float) -> list[tuple[int, int, int, int]]:
    """Notice, equal words, first and last word of every match.

    None overlaps another of its notice or of another licence.  ``names`` are
    the licences of the notices, ``hits`` (word position, index entry) pairs.
    """
    tried, found = set(), []
    for at, gram in hits:
        for notice, place in index.places[gram]:
            shift = at - place
            if any((notice, s) in tried for s in range(shift - BAND // 2, shift + BAND // 2 + 1)):
                continue
            tried.add((notice, shift))
            ids = index.notices[notice].tolist()
            low = max(0, shift - BAND)
            near = words[low : shift + len(ids) + BAND]
            # Most places share a triple and little else, which is seen without an alignment.
            there = set(near)
            if not there.issuperset(index.needed[notice]) or sum(word in there for word in ids) < coverage * len(ids):
                continue
            equal, start, end = align(ids, near, shift - low)
            if equal >= coverage * len(ids) and tells_same(index, notice, words[low + start : low + end + 1]):
                found.append((notice, equal, low + start, low + end))

    def closeness(match: tuple[int, int, int, int]) -> int:
        """Equal words, twice, less those that only the notice or only the text has."""
        notice, equal, first, last = match
        return 4 * equal - len(index.notices[notice]) - (last - first + 1)

    kept: list[tuple[int, int, int, int]] = []
    for one in sorted(found, key=lambda m: (-closeness(m), m[0], m[2])):
        if not any((k[0] == one[0] or names[k[0]] != names[one[0]]) and k[2] <= one[3] and one[2] <= k[3] for k in kept):
            kept.append(one)
    return sorted(kept, key=lambda m: (m[2], m[0]))


def scan(docs: DataFrame, notices: list[tuple[str, str]] = NOTICES, coverage: float = 0.8) -> DataFrame:
    """Licence notices in the ``text`` of every document.

    One row per match: ``doc_id``, ``license``, ``notice`` (its number in
    ``notices``), ``coverage`` (share of the notice's words that match in
    order), ``matched_words``, and the characters ``span_start`` to
    ``span_end`` of the text.  Null, empty and unlicensed texts give no rows;
    repeated rows give repeated matches.
    """
    index = build_index([text for _, text in notices])
    licenses = [name for name, _ in notices]
    schema = "doc_id long, license string, notice int, coverage double, matched_words int, span_start int, span_end int"

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, base = index.vocabulary.get, len(index.vocabulary) + 1
        for batch in batches:
            texts = [lowered(text.as_py()) for text in batch.column(1)]
            split = [TOKEN.findall(text) for text in texts]
            ends = np.cumsum([len(words) + 1 for words in split])
            # All texts of the batch as one row of ids, parted by zeros.
            ids = np.fromiter((known(w, 0) for words in split for w in (*words, "")), np.int64, int(ends[-1]) if len(ends) else 0)
            codes = gram_codes(ids, base)
            at = np.flatnonzero(np.isin(codes, index.grams))
            rows = []
            for number in np.unique(np.searchsorted(ends, at, side="right")).tolist():
                start = int(ends[number - 1]) if number else 0
                own = at[(at >= start) & (at < ends[number])]
                hits = list(zip((own - start).tolist(), np.searchsorted(index.grams, codes[own]).tolist(), strict=True))
                found = matches(index, licenses, ids[start : int(ends[number]) - 1].tolist(), hits, coverage)
                spans = [m.span() for m in TOKEN.finditer(texts[number])] if found else []
                for notice, equal, first, last in found:
                    share = equal / len(index.notices[notice])
                    rows.append((batch.column(0)[number].as_py(), licenses[notice], notice, share, equal, spans[first][0], spans[last][1]))
            names = [field.split()[0] for field in schema.split(", ")]
            kinds = [pa.int64(), pa.string(), pa.int32(), pa.float64(), pa.int32(), pa.int32(), pa.int32()]
            columns = list(zip(*rows, strict=True)) if rows else [()] * len(names)
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=names)

    return docs.select("doc_id", "text").where("text is not null").mapInArrow(find, schema)
