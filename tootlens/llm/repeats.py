"""Remove passages that repeat text of earlier documents, by suffix sorting.

Two passages of WINDOW bytes are equal when their suffixes are neighbours in
suffix order and agree in WINDOW bytes.  To sort the suffixes of a large
corpus in many tasks, they are dealt out by an anchor: the lowest hash among
the GRAM-byte strings of a window.  Equal windows have equal anchors, so they
meet in one task.

1. Each block of documents lists its anchors; those of two or more documents
   are shared.  Other windows cannot repeat and are never sorted.
2. Blocks send the text around shared anchors, each distinct piece once.
3. Each task sorts the suffixes of its pieces with a difference cover and
   compares neighbours, which gives the first document of every window.
4. Blocks cut the windows that start in an earlier document too.

Documents are grouped into blocks by hash, so copies of a text and long
sources are spread over all blocks.
"""

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tootlens.llm.common import stored
from tootlens.llm.memory import release_memory
from tootlens.llm.shingles import GROUP_BYTES, POWERS, _mix
from tootlens.llm.suffixes import equal_prefixes, suffix_order

WINDOW = 50
GRAM = 20
#: Windows in a piece at most; runs with one anchor are longer only where a text repeats itself.
RUN = 32
BLOCK_BYTES = 1 << 22
#: An anchor with more runs than this is common: its windows are dealt out one by one.
#: The pieces of any other anchor stay well below SORT_BYTES.
COMMON = 5_000
#: Bytes of pieces whose suffixes are sorted at a time.
SORT_BYTES = 1 << 20
#: Stands for a missing id: after all others.
LAST = np.iinfo(np.int64).max

MESSAGE = "block int, kind int, part int, data array<binary>"


def gram_hashes(raw: np.ndarray, size: int) -> np.ndarray:
    """A hash of the ``size`` bytes that start at each position."""
    POWERS.need(len(raw) + 1)
    total = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum((raw.astype(np.uint64) + np.uint64(1)) * POWERS.up[: len(raw)], out=total[1:])
    return _mix((total[size:] - total[:-size]) * POWERS.down[: max(0, len(raw) - size + 1)])


def lowest(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each ``width`` neighbours."""
    done = 1
    while done * 2 <= width:
        values, done = np.minimum(values[:-done], values[done:]), done * 2
    return np.minimum(values[: len(values) - (width - done)], values[width - done :]) if width > done else values


def distinct_pieces(raw: np.ndarray, starts: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First of each distinct piece of ``counts`` windows from ``starts``, and the distinct piece of each one."""
    width = RUN + WINDOW
    keyed = np.zeros((len(starts), width), np.uint8)
    keyed[:, 0] = counts
    size = counts + WINDOW - 1
    for column in range(width - 1):
        has = size > column
        keyed[has, column + 1] = raw[starts[has] + column]
    _, first, of = np.unique(keyed.view(f"V{width}")[:, 0], return_index=True, return_inverse=True)
    return first, of


def ranges(low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All numbers from each ``low`` up to its ``high``, and the range that each one comes from."""
    n = high - low
    return np.repeat(low - (np.cumsum(n) - n), n) + np.arange(n.sum()), np.repeat(np.arange(len(n)), n)


class Block:
    """The texts of a block as one row of bytes, with the runs of windows that share an anchor."""

    def __init__(self, table: pa.Table):
        ids = [LAST if i is None else i for i in table["id"].to_pylist()]
        texts = [(t or "").encode() for t in table["text"].to_pylist()]
        self.order = sorted(range(len(ids)), key=lambda i: (ids[i], texts[i]))
        self.ids = np.array([ids[i] for i in self.order], np.int64)
        self.texts = [texts[i] for i in self.order]
        self.ends = np.cumsum([len(t) for t in self.texts], dtype=np.int64)
        self.raw = np.frombuffer(b"".join(self.texts), np.uint8)
        starts, counts, anchors = [], [], []
        # Stretches that overlap by all but one byte of a window, so that long texts take no more memory than short ones.
        for low in range(0, len(self.raw) - WINDOW + 1, GROUP_BYTES):
            found = lowest(gram_hashes(self.raw[low : low + GROUP_BYTES + WINDOW - 1], GRAM), WINDOW - GRAM + 1)
            high = low + len(found)
            at = np.arange(low, high)
            from_doc, to_doc = np.searchsorted(self.ends, [low, high - 1], side="right")
            ends = self.ends[from_doc : to_doc + 1]
            doc = np.repeat(np.arange(len(ends)), np.diff(np.minimum(ends, high), prepend=low))
            whole = at + WINDOW <= ends[doc]
            at, found, doc = at[whole], found[whole], doc[whole]
            new = np.ones(len(at), bool)
            new[1:] = (found[1:] != found[:-1]) | (doc[1:] != doc[:-1])
            first = np.flatnonzero(new)
            # Long runs are cut into pieces.
            new[np.arange(len(at)) - np.repeat(first, np.diff(first, append=len(at))) & (RUN - 1) == 0] = True
            first = np.flatnonzero(new)
            starts.append(at[first])
            counts.append(np.diff(first, append=len(at)))
            anchors.append(found[first])
        self.starts = np.concatenate([*starts, np.zeros(0, np.int64)])
        self.counts = np.concatenate([*counts, np.zeros(0, np.int64)])
        self.anchors = np.concatenate([*anchors, np.zeros(0, np.uint64)])
        self.docs = np.searchsorted(self.ends, self.starts, side="right")

    def pieces(self, shared: np.ndarray, common: np.ndarray) -> None:
        """Keep the runs whose anchors are ``shared``; split those of ``common`` anchors into windows."""
        keep = np.isin(self.anchors, shared)
        starts, counts, anchors = self.starts[keep], self.counts[keep], self.anchors[keep]
        many = np.isin(anchors, common)
        each, _ = ranges(starts[many], starts[many] + counts[many])
        if len(each):
            blocks = [_mix(self._words(each + offset)) for offset in (0, 8, 16, 24, 32, 40, 42)]
            own = np.zeros(len(each), np.uint64)
            for value in blocks:
                own = _mix(own * np.uint64(31) + value)
            starts = np.concatenate([starts[~many], each])
            counts = np.concatenate([counts[~many], np.ones(len(each), np.int64)])
            anchors = np.concatenate([anchors[~many], own])
        self.starts, self.counts, self.anchors = starts, counts, anchors
        self.docs = np.searchsorted(self.ends, starts, side="right")
        # Equal pieces are sent once, with the first document that has them.
        self.sent, self.piece = distinct_pieces(self.raw, starts, counts)
        self.first_ids = np.full(len(self.sent), LAST)
        np.minimum.at(self.first_ids, self.piece, self.ids[self.docs])

    def _words(self, at: np.ndarray) -> np.ndarray:
        return self.raw[at[:, None] + np.arange(8)].copy().view(np.uint64)[:, 0]


def _messages(block: int, kind: int, parts: np.ndarray, arrays: list[np.ndarray]) -> Iterator[dict]:
    """One message per part, with the rows of ``arrays`` that belong to it."""
    order = np.argsort(parts, kind="stable")
    kinds, first = np.unique(parts[order], return_index=True)
    for part, rows in zip(kinds.tolist(), np.split(order, first[1:]), strict=True):
        yield {"block": block, "kind": kind, "part": part, "data": [a[rows].tobytes() for a in arrays]}


def _table(rows: list[dict]) -> pa.Table:
    """Messages as a table, the last thing that a step makes of its group."""
    release_memory()
    kinds = pa.schema([("block", pa.int32()), ("kind", pa.int32()), ("part", pa.int32()), ("data", pa.list_(pa.binary()))])
    return pa.Table.from_pylist(rows, kinds)


def _joined(rows: list[dict], index: int, kind) -> np.ndarray:
    return np.frombuffer(b"".join(r["data"][index] for r in rows), kind)


def _part(anchors: np.ndarray, parts: int) -> np.ndarray:
    return ((anchors * np.uint64(0xD6E8FEB86659FD93)) >> np.uint64(33)).astype(np.int64) % parts


SHARED, FIRST = 0, 1


def shared_anchors(blocks: DataFrame, parts: int) -> DataFrame:
    """Anchors of two or more documents, sent to every block that has them."""

    def listed(table: pa.Table) -> pa.Table:
        block = Block(table)
        order = np.argsort(block.anchors, kind="stable")
        anchors, docs = block.anchors[order], block.docs[order]
        new = np.ones(len(anchors), bool)
        new[1:] = anchors[1:] != anchors[:-1]
        other = new.copy()
        other[1:] |= docs[1:] != docs[:-1]
        first = np.flatnonzero(new)
        several = np.add.reduceat(other.astype(np.int64), first) > 1 if len(first) else np.zeros(0, bool)
        # The number of runs, and in the lowest bit whether they lie in several documents.
        counts = np.minimum(np.diff(first, append=len(anchors)), 32_767) << 1 | several
        number = table["block"][0].as_py()
        return _table(list(_messages(number, SHARED, _part(anchors[first], parts), [anchors[first], counts.astype(np.uint16)])))

    def compared(table: pa.Table) -> pa.Table:
        rows = table.to_pylist()
        anchors, counts = _joined(rows, 0, np.uint64), _joined(rows, 1, np.uint16)
        _, of = np.unique(anchors, return_inverse=True)
        runs = np.bincount(of, counts >> 1)[of]
        owner = np.repeat([r["block"] for r in rows], [len(r["data"][0]) // 8 for r in rows])
        keep = (np.bincount(of) + np.bincount(of, counts & 1) > 1)[of]
        return _table([m | {"block": m["part"]} for m in _messages(0, SHARED, owner[keep], [anchors[keep], runs[keep] > COMMON])])

    return blocks.groupBy("block").applyInArrow(listed, MESSAGE).groupBy("part").applyInArrow(compared, MESSAGE)


def _with_shared(table: pa.Table, rows: list[dict]) -> Block:
    block = Block(table)
    shared, common = _joined(rows, 0, np.uint64), _joined(rows, 1, bool)
    block.pieces(shared, shared[common])
    return block


def first_documents(blocks: DataFrame, shared: DataFrame, parts: int) -> DataFrame:
    """The first document of every window around a shared anchor, sent back to the blocks."""

    def sent(table: pa.Table, messages: pa.Table) -> pa.Table:
        if not table.num_rows or not messages.num_rows:
            return _table([])
        block = _with_shared(table, messages.to_pylist())
        starts, counts = block.starts[block.sent], block.counts[block.sent]
        number = table["block"][0].as_py()
        out = []
        owner = _part(block.anchors[block.sent], parts)
        pieces = np.arange(len(starts), dtype=np.uint32)
        for m in _messages(number, FIRST, owner, [pieces, counts.astype(np.uint8), block.first_ids, block.anchors[block.sent]]):
            own = np.frombuffer(m["data"][0], np.uint32)
            size = counts[own] + WINDOW - 1
            at, _ = ranges(starts[own], starts[own] + size)
            m["data"].append(block.raw[at].tobytes())
            out.append(m)
        return _table(out)

    def sorted_(table: pa.Table) -> pa.Table:
        rows = table.to_pylist()
        pieces, counts = _joined(rows, 0, np.uint32), _joined(rows, 1, np.uint8).astype(np.int64)
        ids, anchors, text = _joined(rows, 2, np.int64), _joined(rows, 3, np.uint64), _joined(rows, 4, np.uint8)
        owner = np.repeat([r["block"] for r in rows], [len(r["data"][1]) for r in rows])
        size = counts + WINDOW - 1
        at = np.cumsum(size) - size
        # Pieces of one anchor are sorted together, and as many anchors as fit at a time; those of single windows come first.
        _, of = np.unique(anchors, return_inverse=True)
        order = np.lexsort((anchors, np.bincount(of, counts > 1)[of] > 0))
        same = np.flatnonzero(np.diff(anchors[order], prepend=anchors[order][:1] + np.uint64(1)))
        ends = np.cumsum(size[order])
        cuts, filled = [0], 0
        for start, end in zip(same.tolist(), [*same[1:].tolist(), len(order)], strict=True):
            if start > cuts[-1] and ends[end - 1] - filled > SORT_BYTES:
                cuts.append(start)
                filled = int(ends[start - 1])
        out: list[dict] = []
        found = [[], [], [], [], []]
        for low, high in zip(cuts, [*cuts[1:], len(order)], strict=True):
            own = order[low:high]
            for values, more in zip(found, first_in_class(text, at[own], counts[own], ids[own]), strict=False):
                values.append(more)
            found[4].append(own[found[0][-1]])
        which, offset, length, first = (np.concatenate(found[i]) for i in (4, 1, 2, 3))
        for m in _messages(0, FIRST, owner[which], [pieces[which], offset.astype(np.uint8), length.astype(np.uint8), first]):
            out.append(m | {"block": m["part"]})
        return _table(out)

    return blocks.groupBy("block").cogroup(shared.groupBy("block")).applyInArrow(sent, MESSAGE).groupBy("part").applyInArrow(sorted_, MESSAGE)


def first_in_class(text: np.ndarray, at: np.ndarray, counts: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, ...]:
    """Sort the suffixes of some pieces of ``text`` and find each window's lowest id.

    Returns runs of windows as (piece, first window, windows, lowest id).
    Equal pieces, which copies of a text bring from many blocks, are sorted once.
    """
    chosen, of = distinct_pieces(text, at, counts)
    lows = np.full(len(chosen), LAST)
    np.minimum.at(lows, of, ids)
    if counts.max(initial=1) == 1:
        # Single windows are equal when their pieces are.
        return np.arange(len(of)), np.zeros(len(of), np.int64), np.ones(len(of), np.int64), lows[of]
    at, counts = at[chosen], counts[chosen]
    size = counts + WINDOW - 1
    start = np.cumsum(size) - size
    raw = text[ranges(at, at + size)[0]]
    place, piece = ranges(start, start + counts)
    number = np.full(len(raw), -1)
    number[place] = np.arange(len(piece))
    order = suffix_order(raw.astype(np.int64) + 1, WINDOW)
    order = order[number[order] >= 0]
    classes = equal_prefixes(raw, order, WINDOW)
    own = number[order]
    low = np.minimum.reduceat(lows[piece[own]], np.flatnonzero(np.diff(classes, prepend=-1)))
    first = np.empty(len(piece), np.int64)
    first[own] = low[classes]
    new = np.ones(len(piece), bool)
    new[1:] = (piece[1:] != piece[:-1]) | (first[1:] != first[:-1])
    runs = np.flatnonzero(new)
    length = np.diff(runs, append=len(piece))
    run, which = ranges(np.searchsorted(piece[runs], of, side="left"), np.searchsorted(piece[runs], of, side="right"))
    runs = runs[run]
    return which, place[runs] - start[piece[runs]], length[run], first[runs]


def cut(blocks: DataFrame, messages: DataFrame, with_text: bool) -> DataFrame:
    """Cut repeated windows from every document of every block."""
    rest = blocks.schema["rest"].dataType.simpleString()
    schema = f"rest {rest}, id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, text string"

    def done(table: pa.Table, told: pa.Table) -> pa.Table:
        rows = told.to_pylist()
        block = _with_shared(table, [r for r in rows if r["kind"] == SHARED])
        answers = [r for r in rows if r["kind"] == FIRST]
        pieces, offset, length, first = (_joined(answers, i, k) for i, k in enumerate((np.uint32, np.uint8, np.uint8, np.int64)))
        order = np.argsort(pieces, kind="stable")
        low, high = (np.searchsorted(pieces[order], block.piece, side=s) for s in ("left", "right"))
        run, place = ranges(low, high)
        run = order[run]
        earlier = first[run] < block.ids[block.docs[place]]
        run, place = run[earlier], place[earlier]
        begin = block.starts[place] + offset[run]
        edge = np.zeros(len(block.raw) + 1, np.int32)
        np.add.at(edge, begin, 1)
        np.add.at(edge, begin + length[run] + (WINDOW - 1), -1)
        gone = np.cumsum(edge[:-1]) > 0
        out = []
        for i, (text, end) in enumerate(zip(block.texts, block.ends.tolist(), strict=True)):
            own = gone[end - len(text) : end]
            removed = int(np.count_nonzero(own))
            kept = block.raw[end - len(text) : end][~own].tobytes() if removed else text
            spans = int(own[0]) + int(np.count_nonzero(own[1:] & ~own[:-1])) if removed else 0
            out.append((len(text), removed, spans, hashlib.sha256(kept).hexdigest(), kept.decode("utf-8", "ignore") if with_text else None))
        source = table.take(pa.array(block.order))
        del gone, edge, block, rows, answers
        release_memory()
        columns = [pa.array(c, k) for c, k in zip(zip(*out, strict=True), (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string()), strict=True)]
        return pa.Table.from_arrays([source["rest"], source["id"], *columns], names=["rest", "id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "text"])

    return blocks.groupBy("block").cogroup(messages.groupBy("block")).applyInArrow(done, schema)


def remove_repeats(docs: DataFrame, with_text: bool = True) -> DataFrame:
    """Cut from every document the bytes of each WINDOW-byte string that also starts in a document
    with a smaller ``doc_id``.

    Returns ``rest`` (the other columns), ``id``, ``n_bytes``, ``n_removed``,
    ``n_spans`` (maximal removed runs), ``kept_sha256`` of the remaining bytes
    and, if wanted, ``text``: the remaining bytes without characters that were
    cut in half.

    Strings are judged on the input, not on what is left.  Null texts count as
    empty.  A document without an id comes after all others; rows that share an
    id do not shorten each other.
    """
    key = F.xxhash64("doc_id", "text")
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(1, -(-size // BLOCK_BYTES))
    others = [F.col(f"`{c}`") for c in docs.columns if c not in ("doc_id", "text")]
    rest = F.struct(*others) if others else F.struct(F.lit(None).cast("int").alias("none"))
    blocks = docs.select(F.pmod(key, F.lit(parts)).cast("int").alias("block"), F.col("doc_id").alias("id"), "text", rest.alias("rest"))
    slim = blocks.select("block", "id", "text")
    shared = stored(shared_anchors(slim, parts), "shared_anchors")
    first = stored(first_documents(slim, shared, parts), "first_documents")
    return cut(blocks, shared.union(first), with_text)


def cut_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated passages cut from ``text`` and ``n_chars``, if there is one, brought up to date.

    Documents of which nothing is left are dropped.
    """
    done = remove_repeats(docs).where("n_removed < n_bytes or n_bytes = 0")
    columns = {"doc_id": F.col("id"), "text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return done.select(*(columns.get(c, F.col(f"rest.`{c}`")).alias(c) for c in docs.columns))
