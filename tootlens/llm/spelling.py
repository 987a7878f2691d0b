"""Group spelling variants: words that differ by one letter, by a bit-sliced position index.

1. Every text's words are counted (``word_counts``).
2. Two words that differ by one inserted, deleted or replaced letter agree in all but one
   of PARTS parts.  So every word is noted once for each part, under its letters with
   that part left open (``spe***ng``), and such words meet in a group.  A group has few
   words however many there are in all, for most of their letters are given.
3. A group's words are numbered, the most frequent first, and every position of the
   open part and every letter gets the bitset of the words that have it there.  A word is looked up
   letter by letter: one set follows the words without an error so far, others
   those with one replaced, one added or one missing letter, the latter two one position
   ahead or behind.  64 words are compared in one operation, and the lowest bit of
   the result is the most frequent variant.  Small groups share an index.
4. Links to a far more frequent variant are followed to their end.
"""

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tootlens.llm.common import stored

LEAST, PARTS = 7, 3
#: A run of letters that is long enough, in a text whose A to Z are in lower case.
LONG_RUN = re.compile(f"[a-zÀ-ÿ]{{{LEAST},}}")
#: Words counted in a task before their counts are passed on.
HELD = 300_000
#: Words of a group that one task looks up; a larger group is looked up in several.
ASKED = 20_000
#: Rows that are looked up together, in groups that stay whole.
DEALT = 100_000
#: Words in one index and words looked up at a time.
INDEXED, AT_ONCE = 1 << 16, 512

ONE = np.uint64(1)


def runs_of(text: str | None) -> list[str]:
    """Runs of LEAST or more letters, with A to Z in lower case."""
    return LONG_RUN.findall((text or "").encode().lower().decode())


def word_counts(docs: DataFrame, least: int = 2) -> DataFrame:
    """``word`` and its occurrences ``n`` in all texts, for words with at least ``least``.

    Words are runs of LEAST or more letters with A to Z in lower case.  A null text has none.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter = Counter()

        def passed_on() -> pa.RecordBatch:
            batch = pa.RecordBatch.from_arrays([pa.array(held.keys(), pa.string()), pa.array(held.values(), pa.int64())], names=["word", "n"])
            held.clear()
            return batch

        for batch in batches:
            for text in batch.column(0):
                held.update(runs_of(text.as_py()))
                if len(held) > HELD:
                    yield passed_on()
        yield passed_on()

    counted = docs.select("text").mapInArrow(count, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least)


def packed(flags: np.ndarray) -> np.ndarray:
    """Rows of booleans as rows of 64-bit words."""
    rows, n = flags.shape
    out = np.zeros((rows, -(-n // 64) * 8), np.uint8)
    out[:, : -(-n // 8)] = np.packbits(flags, axis=1, bitorder="little")
    return out.view(np.uint64)


class PositionIndex:
    """Bitsets of words by position and letter; bit i stands for the i-th word.

    ``letters`` has one row for the open part of each word, padded with 0,
    ``sizes`` their lengths and ``groups`` the groups of the words.
    """

    def __init__(self, letters: np.ndarray, sizes: np.ndarray, groups: np.ndarray):
        self.letters, self.sizes, self.groups = letters, sizes, groups
        self.number = np.zeros(256, np.int64)
        used = np.flatnonzero(np.bincount(letters.ravel(), minlength=256))
        used = used[used > 0]
        self.number[used] = np.arange(1, len(used) + 1)
        self.used = used.astype(np.uint8)
        self.slices: dict[int, np.ndarray] = {}

    def at(self, position: int) -> np.ndarray:
        """Bitsets of the words with each letter at a position; row 0, for unknown letters, is empty."""
        if position not in self.slices:
            self.slices.pop(position - 16, None)
            column = self.letters[:, position] if 0 <= position < self.letters.shape[1] else np.zeros(len(self.letters), np.uint8)
            self.slices[position] = packed(np.concatenate([np.zeros((1, len(column)), bool), self.used[:, None] == column[None, :]]))
        return self.slices[position]

    def of_size(self, size: int) -> np.ndarray:
        """Bitset of the words of one length."""
        return packed((self.sizes == size)[None, :])[0]

    def of_groups(self, groups: np.ndarray) -> np.ndarray:
        """Bitsets of the words of each group."""
        known, row = np.unique(groups, return_inverse=True)
        return packed(known[:, None] == self.groups[None, :])[row]

    def near(self, queries: np.ndarray, groups: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Bitsets of the words of each query's group that have one letter replaced or one more.

        All queries have one length.  An additional letter in front of the open part
        could as well stand at the end of the part before, whose group has the two words too,
        so it counts only where the open part is the ``first``.
        """
        size = queries.shape[1]
        exact = self.of_groups(groups)
        in_front = exact * ~first[:, None]
        replaced, added = np.zeros_like(exact), np.zeros_like(exact)
        for i in range(size):
            letter = self.number[queries[:, i]]
            here, ahead = self.at(i)[letter], self.at(i + 1)[letter]
            replaced = (replaced & here) | (exact & ~here)
            added = (added | exact) & ahead
            in_front &= ahead
            exact = exact & here
        return (replaced & self.of_size(size)) | ((added | exact) & ~in_front & self.of_size(size + 1))

    def near_shorter(self, queries: np.ndarray, groups: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Bitsets of the words of each query's group that lack one of its letters, by the same rule."""
        size = queries.shape[1]
        exact = self.of_groups(groups)
        in_front = exact * ~first[:, None]
        missing = exact
        for i in range(1, size):
            exact = exact & self.at(i - 1)[self.number[queries[:, i - 1]]]
            behind = self.at(i - 1)[self.number[queries[:, i]]]
            missing = (missing & behind) | exact
            in_front &= behind
        return missing & ~in_front & self.of_size(size - 1)


def lowest_bit(sets: np.ndarray) -> np.ndarray:
    """Number of the lowest bit of each (non-empty) row."""
    column = np.argmax(sets != 0, axis=1)
    word = sets[np.arange(len(sets)), column]
    return column * 64 + np.bitwise_count((word & (~word + ONE)) - ONE).astype(np.int64)


def as_letters(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Words as rows of Latin-1 letters, padded with 0, and their lengths."""
    sizes = np.array([len(w) for w in words], np.int64)
    width = int(sizes.max(initial=1))
    return np.array(words, f"S{width}").view(np.uint8).reshape(len(words), width), sizes


def variants(parts: list[bytes], longer: np.ndarray, groups: np.ndarray, first: np.ndarray, asked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Look up the ``asked`` words: how many variants each has in its group, and the most frequent one.

    ``parts`` are the letters of the open parts, which all have one length, or
    one more where ``longer``.  Words are sorted by group, then the most frequent first.
    Two longer words are left to the groups where both are short.
    """
    letters, sizes = as_letters(parts)
    size = int(sizes[0] - longer[0])
    n_near, best = np.zeros(len(parts), np.int64), np.full(len(parts), len(parts))
    queries = np.flatnonzero(asked)
    for start in range(0, len(queries), AT_ONCE):
        rows = queries[start : start + AT_ONCE]
        begin, end = np.searchsorted(groups, groups[rows[0]]), np.searchsorted(groups, groups[rows[-1]], "right")
        for low in range(begin, end, INDEXED):
            part = slice(low, min(low + INDEXED, end))
            index = PositionIndex(letters[part], sizes[part], groups[part])
            for look_up, some, width in ((index.near, rows[~longer[rows]], size), (index.near_shorter, rows[longer[rows]], size + 1)):
                if len(some):
                    near = look_up(letters[some, :width], groups[some], first[some])
                    found = near.any(axis=1)
                    some, near = some[found], near[found]
                    n_near[some] += np.bitwise_count(near).sum(axis=1, dtype=np.int64)
                    best[some] = np.minimum(best[some], low + lowest_bit(near))
    return n_near, best


def opened(words: DataFrame) -> DataFrame:
    """Every ``word`` in its groups: its letters with one part left open (``hole``), and the letters of that ``part``.

    It is there for words of its length and, a letter longer than the hole, for shorter ones.
    """
    places = F.array(*(F.struct(F.lit(more).alias("more"), F.lit(i).alias("i")) for more in (0, 1) for i in range(PARTS)))
    placed = words.select("word", "n", F.inline(places)).withColumn("size", F.octet_length("word") - F.col("more")).where(F.col("size") >= LEAST)
    placed = placed.withColumn("start", F.expr(f"int(size * i div {PARTS})")).withColumn("end", F.expr(f"int(size * (i + 1) div {PARTS})"))
    hole = "concat(substring(word, 1, start), binary(repeat('*', end - start)), substring(word, end + more + 1, size))"
    return placed.select("word", "n", F.expr(hole).alias("hole"), F.expr("substring(word, start + 1, end - start + more)").alias("part"))


def near_words(words: DataFrame) -> DataFrame:
    """For every word with variants: ``word``, their number ``n_near``, and the most frequent one's
    ``best_n`` and ``best``, ties going to the smallest."""
    bins = max(1, -(-2 * PARTS * words.count() // DEALT))
    words = words.select(F.encode("word", "ISO-8859-1").alias("word"), "n")
    keyed = opened(words).withColumn("mark", F.xxhash64("hole"))
    # A group that is asked for much is repeated, and each copy answers for some of its words.
    # There is at most one such group for every ASKED rows.
    large = keyed.groupBy("mark").agg(F.count("*").alias("size")).where(F.col("size") > ASKED)
    copies = F.coalesce(F.ceil(F.col("size") / ASKED), F.lit(1))
    dealt = keyed.join(F.broadcast(large), "mark", "left").withColumn("copy", F.explode(F.sequence(F.lit(0).cast("long"), copies - 1)))
    dealt = dealt.withColumn("asked", F.col("copy") == F.pmod(F.xxhash64("word"), copies)).withColumn("bin", F.pmod(F.xxhash64("mark", "copy"), F.lit(bins)))

    def look_up(table: pa.Table) -> pa.Table:
        hole, copy = table["hole"].combine_chunks(), table["copy"].to_numpy()
        longer = pc.not_equal(pc.binary_length(table["word"]), pc.binary_length(hole)).to_numpy()
        group = hole.dictionary_encode().indices.to_numpy() * (copy.max() + 1) + copy
        _, group, size = np.unique(group, return_inverse=True, return_counts=True)
        # Variants need company, and one of the two is short.
        kept = (size > 1) & (np.bincount(group, ~longer) > 0)
        table = table.append_column("group", pa.array(group)).append_column("longer", pa.array(longer))
        table = table.append_column("size", pc.subtract(pc.binary_length(table["part"]), pa.array(longer.astype(np.int32))))
        table = table.filter(pa.array(kept[group])).sort_by([("size", "ascending"), ("group", "ascending"), ("n", "descending"), ("word", "ascending")])
        first = pc.starts_with(table["hole"], "*").to_numpy()
        part, size = table["part"].to_pylist(), table["size"].to_numpy()
        group, longer, asked = (table[c].to_numpy() for c in ("group", "longer", "asked"))
        n_near, best = np.zeros(len(part), np.int64), np.zeros(len(part), np.int64)
        cuts = [0, *(np.flatnonzero(np.diff(size)) + 1).tolist(), len(part)]
        for low, high in zip(cuts, cuts[1:], strict=False):
            if low < high:
                n_near[low:high], best[low:high] = variants(part[low:high], longer[low:high], group[low:high], first[low:high], asked[low:high])
                best[low:high] += low
        has = np.flatnonzero(n_near)
        best = pa.array(best[has])
        columns = [table["word"].take(pa.array(has)), pa.array(n_near[has]), table["n"].take(best), table["word"].take(best)]
        return pa.Table.from_arrays(columns, names=["word", "n_near", "best_n", "best"])

    found = dealt.select("bin", "hole", "part", "copy", "asked", "word", "n").groupBy("bin").applyInArrow(look_up, "word binary, n_near long, best_n long, best binary")
    first = F.min(F.struct((-F.col("best_n")).alias("n"), "best")).alias("first")
    found = found.groupBy("word").agg(F.sum("n_near").alias("n_near"), first)
    text = lambda c: F.decode(c, "ISO-8859-1")
    return found.select(text("word").alias("word"), "n_near", (-F.col("first.n")).alias("best_n"), text("first.best").alias("best"))


def group_variants(words: DataFrame, ratio: int = 10) -> DataFrame:
    """Give every word its usual spelling.

    ``words`` holds distinct ``word`` (LEAST or more of the letters a to z and
    U+00C0 to U+00FF) and their counts ``n``.  Adds ``n_near``, the number of words that differ by one
    letter; ``form``, the most frequent of those if it is ``ratio`` times as
    frequent or more (null otherwise), with its count ``form_n``; and ``root``, where the
    forms lead to in the end (the word itself without a form).
    """
    words = stored(words.select("word", "n"), "spelling_words")
    far = F.col("best_n") >= ratio * F.col("n")
    told = words.join(near_words(words), "word", "left").select(
        "word", F.when(far, F.col("best")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(far, F.col("best_n")).alias("form_n")
    )
    told = stored(told, "spelling_forms")
    roots = told.where("form is not null").select("word", F.col("form").alias("root"))
    # Counts grow by ``ratio`` with each form, so a chain is short; every round doubles the steps taken.
    most = told.agg(F.max("n")).first()[0] or 1
    steps, longest = 1, np.log(most) / np.log(ratio)
    while steps < longest:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = stored(roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "spelling_roots")
        steps *= 2
    return told.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
