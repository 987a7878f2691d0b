"""Score texts by prediction by partial matching over bytes.

A text's words are joined by single spaces and closed by a line feed; every byte
is predicted from the ORDER bytes before it.  The model is a trie of byte contexts
with the counts of what follows each one in the training texts.  A byte that the longest
known context has not seen is sought in the next shorter one, at the cost of an
escape, and the bytes that the longer one has seen are excluded there.

Contexts are read backwards, so a context and its longer forms lie in one branch.

1. Texts are gathered in blocks.  Each block counts its byte strings of ORDER + 1
   bytes and its words, and sends them to the parts of the model they belong to
   (``block_rows``).
2. Each part adds up its branches, and answers every block with the
   log-probability of each byte after its context and the count of each
   word (``answers``).  The branches above them, contexts of SHORT bytes or fewer, have at
   most 256 ** (SHORT + 1) entries and go to every part.
3. Each block adds up the answers for its texts (``score_texts``).
"""

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tootlens.llm.common import stored

ORDER, SHORT = 5, 2
#: Text bytes in a block at most, unless a single text is longer.
BLOCK_BYTES = 1 << 23
#: Text bytes whose contexts are listed at a time.
SLICE = 1 << 20
#: Text bytes for each part of the model.
PART_BYTES = 1 << 24

GRAMS, WORDS, TOTALS = 0, 1, 2
ROWS = "block long, kind int, part int, data array<binary>"
ROW_TYPE = pa.schema([("block", pa.int64()), ("kind", pa.int32()), ("part", pa.int32()), ("data", pa.list_(pa.binary()))])
BYTE = np.uint64(8)


def normal_words(text: str | None) -> list[bytes]:
    """Words of a text with A to Z in lower case."""
    return (text or "").encode().lower().split()


def as_stream(words: list[bytes]) -> bytes:
    """The bytes that are predicted: words, single spaces and the closing line feed."""
    return b" ".join(words) + b"\n"


def strings_of(streams: list[bytes]) -> Iterator[np.ndarray]:
    """Every byte of the streams with its context, in order, a slice at a time.

    The predicted byte is the lowest of a 64-bit number and the one just before it the
    highest that is used.  Each stream starts after ORDER line feeds.
    """
    raw = np.frombuffer(b"".join(b"\n" * ORDER + s for s in streams), np.uint8)
    ends = np.cumsum([len(s) + ORDER for s in streams])
    real = np.ones(len(raw), bool)
    for i in range(ORDER):
        real[ends - [len(s) + ORDER for s in streams] + i] = False
    for low in range(ORDER, len(raw), SLICE):
        high = min(low + SLICE, len(raw))
        out = raw[low:high].astype(np.uint64)
        for back in range(1, ORDER + 1):
            out |= raw[low - back : high - back].astype(np.uint64) << np.uint64(8 * (ORDER + 1 - back))
        yield out[real[low:high]]


def added(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, with the sums of their counts."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.diff(keys, prepend=keys[:1] + keys.dtype.type(1)))
    return keys[first], np.add.reduceat(counts[order], first, dtype=np.int64) if len(first) else np.zeros(0, np.int64)


def string_counts(streams: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct strings of ORDER + 1 bytes in the streams, in order, and their counts."""
    parts = [np.unique(s, return_counts=True) for s in strings_of(streams)]
    if not parts:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    return added(*(np.concatenate(column) for column in zip(*parts, strict=True)))


def shortened(strings: np.ndarray) -> np.ndarray:
    """Strings without the oldest byte of their context."""
    return strings >> np.uint64(16) << BYTE | strings & np.uint64(255)


def cut_to(strings: np.ndarray, order: int) -> np.ndarray:
    """Strings with ``order`` bytes of context."""
    return strings >> np.uint64(8 * (ORDER - order + 1)) << BYTE | strings & np.uint64(255)


def found(values: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Place of each wanted value in sorted ``values``, or -1."""
    if not len(values):
        return np.full(len(wanted), -1)
    at = np.minimum(np.searchsorted(values, wanted), len(values) - 1)
    return np.where(values[at] == wanted, at, -1)


class Level:
    """Contexts of one length, with the counts of the bytes that follow them."""

    def __init__(self, strings: np.ndarray, counts: np.ndarray):
        self.strings, self.counts = strings, counts
        contexts = strings >> BYTE
        self.first = np.flatnonzero(np.diff(contexts, prepend=contexts[:1] + np.uint64(1)))
        self.contexts = contexts[self.first]
        self.total = self.sums(counts)
        self.kinds = np.diff(self.first, append=len(strings))

    def sums(self, values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, self.first) if len(self.first) else values[:0]


def log_probabilities(wanted: np.ndarray, strings: np.ndarray, counts: np.ndarray, short: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """Log10-probability of the last byte of each ``wanted`` string after its context.

    ``strings`` and their ``counts`` are those of the training texts in the same branches;
    ``short`` those of all training texts with SHORT bytes of context.  A context
    with total t and k different bytes gives a byte that it has seen n times
    (2n - 1) / 2t and escapes with k / 2t, both without the excluded bytes.
    """
    levels = {ORDER: Level(strings, counts)}
    for order in range(ORDER - 1, -1, -1):
        levels[order] = Level(*(short if order == SHORT else added(shortened(levels[order + 1].strings), levels[order + 1].counts)))
    out = np.zeros(len(wanted))
    open_ = np.arange(len(wanted))
    longer = np.full(len(wanted), -1)  # place of the longer context, if it is known
    for order in range(ORDER, -1, -1):
        level = levels[order]
        asked = cut_to(wanted[open_], order)
        context = found(level.contexts, asked >> BYTE)
        known = context >= 0
        total, kinds = (np.where(known, v[context] if len(v) else 0, 0) for v in (level.total, level.kinds))
        if order < ORDER:
            above = levels[order + 1]
            excluded = above.sums(level.counts[np.searchsorted(level.strings, shortened(above.strings))] if len(above.strings) else above.counts)
            has = longer >= 0
            total[has] -= excluded[longer[has]]
            kinds[has] -= above.kinds[longer[has]]
        at = found(level.strings, asked)
        seen = at >= 0
        out[open_[seen]] += np.log10((2 * level.counts[at[seen]] - 1) / (2 * total[seen]))
        escaped = ~seen & (total > 0)
        out[open_[escaped]] += np.log10(kinds[escaped] / (2 * total[escaped]))
        open_, longer = open_[~seen], context[~seen]
    return out - np.where(np.isin(np.arange(len(wanted)), open_), np.log10(max(1, 256 - len(levels[0].strings))), 0)


def packed(values: np.ndarray) -> bytes:
    """An array compressed with zstd, its first bytes together, then its second ones, and so on."""
    return zstandard.ZstdCompressor(level=1).compress(np.ascontiguousarray(values.view(np.uint8).reshape(-1, values.itemsize).T).tobytes())


def unpacked(data: bytes, kind: type) -> np.ndarray:
    """The array that ``packed`` compressed."""
    raw = np.frombuffer(zstandard.ZstdDecompressor().decompress(data), np.uint8)
    return np.ascontiguousarray(raw.reshape(np.dtype(kind).itemsize, -1).T).view(kind)[:, 0]


def packed_keys(keys: np.ndarray) -> bytes:
    """Sorted keys as their differences, compressed."""
    return packed(np.diff(keys, prepend=np.uint64(0)))


def unpacked_keys(data: bytes) -> np.ndarray:
    """The keys that ``packed_keys`` compressed."""
    return np.cumsum(unpacked(data, np.uint64), dtype=np.uint64)


def _dealt(block: int, kind: int, parts: int, keys: np.ndarray, counts: np.ndarray) -> list[dict]:
    """Rows of a block's keys and counts for the parts of the model that they belong to."""
    branch = keys >> np.uint64(8 * (ORDER - SHORT)) if kind == GRAMS else keys
    part = (branch * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(33)).astype(np.int64) % parts
    order = np.argsort(part, kind="stable")
    which, first = np.unique(part[order], return_index=True)
    rows = zip(which.tolist(), np.split(order, first[1:]), strict=True)
    return [{"block": block, "kind": kind, "part": p, "data": [packed_keys(keys[own]), packed(counts[own].astype(np.int32))]} for p, own in rows]


def word_keys(words) -> np.ndarray:
    """64-bit keys of words."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def block_rows(texts: DataFrame, parts: int) -> DataFrame:
    """Counts of each block of ``texts`` (ROWS), dealt out to ``parts`` parts.

    ``texts`` has ``block``, ``trained`` and ``text``.  What only other texts hold counts 0.
    """

    def listed(table: pa.Table) -> pa.Table:
        streams: tuple[list, list] = ([], [])
        words: tuple[Counter, Counter] = (Counter(), Counter())
        for trained, text in zip(table["trained"].to_pylist(), table["text"], strict=True):
            own = normal_words(text.as_py())
            streams[bool(trained)].append(as_stream(own))
            words[bool(trained)].update(own)
            words[bool(trained)][b""] += 1  # the end
        strings = [string_counts(s) for s in streams]
        counts = [np.fromiter(w.values(), np.int64, len(w)) for w in words]
        rows = []
        block = table["block"][0].as_py()
        for kind, keys, own in ((GRAMS, [s for s, _ in strings], [n for _, n in strings]), (WORDS, [word_keys(w) for w in words], counts)):
            total = added(np.concatenate(keys), np.concatenate([own[0] * 0, own[1]]))
            rows += _dealt(block, kind, parts, *total)
        return pa.Table.from_pylist(rows, ROW_TYPE)

    return texts.select("block", "trained", "text").groupBy("block").applyInArrow(listed, ROWS)


def short_contexts(rows: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Strings of SHORT + 1 bytes in the training texts and their counts, from the rows of all blocks."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for keys, counts in batch.column(0).to_pylist():
                counts = unpacked(counts, np.int32)
                keys, counts = added(cut_to(unpacked_keys(keys)[counts > 0], SHORT), counts[counts > 0])
                yield pa.RecordBatch.from_arrays([pa.array(keys.astype(np.int64)), pa.array(counts)], names=["string", "n"])

    each = rows.where(F.col("kind") == GRAMS).select("data").mapInArrow(cut, "string long, n long")
    # At most 256 ** (SHORT + 1) rows, however large the corpus.
    total = each.groupBy("string").agg(F.sum("n").alias("n")).toArrow().sort_by("string")
    return total["string"].to_numpy().astype(np.uint64), total["n"].to_numpy().astype(np.int64)


def answers(rows: DataFrame, short: tuple[np.ndarray, np.ndarray]) -> DataFrame:
    """What each part of the model tells each block (ROWS): log10-probabilities of byte strings, counts of words.

    One more row for each part holds the number of training words in it and of different ones.
    """

    def told(table: pa.Table) -> pa.Table:
        kind, part = table["kind"][0].as_py(), table["part"][0].as_py()
        data = table["data"].to_pylist()
        keys = [unpacked_keys(d[0]) for d in data]
        total, counts = added(np.concatenate(keys), np.concatenate([unpacked(d[1], np.int32) for d in data]))
        if kind == GRAMS:
            values = log_probabilities(total, total[counts > 0], counts[counts > 0], short).astype(np.float32)
        else:
            values = counts
        out = [
            {"block": block, "kind": kind, "part": part, "data": [packed_keys(own), packed(values[np.searchsorted(total, own)])]}
            for block, own in zip(table["block"].to_pylist(), keys, strict=True)
        ]
        if kind == WORDS:
            out.append({"block": -1, "kind": TOTALS, "part": part, "data": [np.array([counts.sum(), np.count_nonzero(counts)]).tobytes()]})
        return pa.Table.from_pylist(out, ROW_TYPE)

    return rows.groupBy("kind", "part").applyInArrow(told, ROWS)


def _joined(rows: list[dict], kind: int, value: type) -> tuple[np.ndarray, np.ndarray]:
    """Keys and values of all answers of one kind, by key."""
    data = [r["data"] for r in rows if r["kind"] == kind]
    keys, values = np.concatenate([unpacked_keys(d[0]) for d in data]), np.concatenate([unpacked(d[1], value) for d in data])
    order = np.argsort(keys)
    return keys[order], values[order]


class Places:
    """Places of keys in a sorted array that holds them all, mostly found in one step."""

    def __init__(self, keys: np.ndarray):
        self.keys, self.shift = keys, np.uint64(62 - len(keys).bit_length())
        self.slots = np.zeros(1 << (64 - int(self.shift)), np.int32)
        self.slots[self._slot(keys)] = np.arange(len(keys))

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return keys * np.uint64(0x9E3779B97F4A7C15) >> self.shift

    def __call__(self, wanted: np.ndarray) -> np.ndarray:
        at = self.slots[self._slot(wanted)]
        missed = np.flatnonzero(self.keys[at] != wanted)
        at[missed] = np.searchsorted(self.keys, wanted[missed])
        return at


def score_texts(texts: DataFrame, told: DataFrame, words: int, kinds: int) -> DataFrame:
    """Add up the answers for every text; ``words`` and ``kinds`` count the training words and different ones."""

    def scored(table: pa.Table, answered: pa.Table) -> pa.Table:
        rows = answered.to_pylist()
        strings, logs = _joined(rows, GRAMS, np.float32)
        keys, counts = _joined(rows, WORDS, np.int64)
        place = Places(strings)
        known: dict[bytes, int] = {}
        out = []
        for text in table["text"]:
            own = [*normal_words(text.as_py()), b""]
            new = list(set(own).difference(known))
            known.update(zip(new, counts[np.searchsorted(keys, word_keys(new))].tolist(), strict=True))
            c = np.fromiter(map(known.__getitem__, own), np.int64, len(own))
            base = float(np.log10((c + 1) / (words + kinds + 1)).sum())
            score = sum(float(logs[place(part)].sum(dtype=np.float64)) for part in strings_of([as_stream(own[:-1])]))
            out.append((len(own), int(np.count_nonzero(c)), base, score))
        columns = [pa.array(c, k) for c, k in zip(zip(*out, strict=True), (pa.int64(), pa.int64(), pa.float64(), pa.float64()), strict=True)]
        return pa.Table.from_arrays([table["doc_id"], table["trained"], *columns], names=["doc_id", "trained", "n_tokens", "n_known", "base_score", "score"])

    schema = "doc_id long, trained boolean, n_tokens long, n_known long, base_score double, score double"
    return texts.groupBy("block").cogroup(told.groupBy("block")).applyInArrow(scored, schema)


def score_documents(docs: DataFrame, trained: Column) -> DataFrame:
    """Log10-probability of every text under a model of those that ``trained`` marks.

    Returns ``doc_id``, ``trained``, ``n_tokens`` (words and one end), ``n_known`` (those that the
    training texts hold), ``train_tokens``, ``base_score`` (words alone, each count
    raised by one) and ``score`` (the model's).  Every row gives one row; a null text counts as
    empty, a null mark as false, and other columns are ignored.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks, parts = (max(1, -(-size // step)) for step in (BLOCK_BYTES, PART_BYTES))
    texts = docs.select(
        F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks)).alias("block"), "doc_id", F.coalesce(trained, F.lit(False)).alias("trained"), "text"
    )
    rows = stored(block_rows(texts, parts), "context_counts")
    told = stored(answers(rows, short_contexts(rows)), "context_answers")
    totals = [np.frombuffer(r[0][0], np.int64) for r in told.where(F.col("kind") == TOTALS).select("data").collect()]  # one row for each part
    words, kinds = (int(n) for n in sum(totals, np.zeros(2, np.int64)))
    scored = score_texts(texts, told.where("block >= 0"), words, kinds)
    return scored.select("doc_id", "trained", "n_tokens", "n_known", F.lit(words).cast("long").alias("train_tokens"), "base_score", "score")
