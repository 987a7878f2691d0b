"""Align the tokens of two tokenizers, and count in how many documents each pair of ids is linked.

Tokens are grouped where both tokenizers end one, and all tokens of a group are
linked.  The pairs of a corpus are far too many for memory, so they are counted outside it:

1. Texts are split where neither tokenizer has a token across (``SPLIT``), so
   every piece is encoded and aligned once per worker.
2. Each block of documents counts its pairs and deals them out by the first
   tokenizer's id, each part as a sorted run, compressed with zstd (``block_rows``).
3. A part merges its runs with a heap, MOST_MERGED at a time, and adds up each
   pair.  Pairs of one id follow each other, which gives its highest count.  Then every
   run is read again and gets the counts of its pairs (``count_pairs``).
4. Each block adds them up for its documents (``align_documents``).
"""

import hashlib
import heapq
import json
import re
import uuid
from array import array
from collections import Counter
from collections.abc import Iterator
from functools import cached_property, lru_cache
from itertools import accumulate, groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tootlens.llm.common import stored
from tootlens.llm.pretokens import PATTERN, Memo

#: A text is cut before a space or line feed that follows something else than white space, and between a letter and MARKS.
MARKS = """[.,;:!?)"]"""
LETTER = r"[^\W\d_\u00b2\u00b3\u00b9]"
CUT = rf"(?<=\S)(?=[ \n])|(?<={LETTER})(?={MARKS})|\Z"
#: Pieces of a text: words, found fast, and whatever else lies between two cuts.
SPLIT = re.compile(rf" ?{LETTER}+(?=[ \n]|{MARKS}|\Z)|.+?(?:{CUT})", re.DOTALL)
#: Text characters in a block at most, unless a single text is longer.
BLOCK_CHARS = 1 << 21
#: Text bytes for each part that counts pairs.
PART_BYTES = 1 << 25
MOST_MERGED = 200
#: Beyond this many characters a piece goes to the encoder that is made for long ones.
LONG = 500
#: A pair (first id in the high half) and its number of documents.
RECORD = np.dtype([("pair", "<u8"), ("n", "<u4")])
LOW = np.uint64(32)

NUMBERS = ["n_a", "n_b", "n_groups", "n_links"]
ROWS = f"block long, part int, doc_id long, {', '.join(f'{c} long' for c in NUMBERS)}, groups_sha256 string, data array<binary>"
ANSWERS = "block long, part int, data array<binary>"


class Aligned(NamedTuple):
    """A piece with its tokens aligned."""

    n_a: int
    n_b: int
    n_groups: int
    n_links: int
    #: The groups as text.
    groups: str
    #: The linked pairs, each as one 64-bit number, and how often each is linked (None: once).
    pairs: bytes
    times: bytes | None


NOTHING = Aligned(0, 0, 0, 0, "", b"", None)
#: Links of a group that are listed one by one; those of larger groups are counted by pair.
FEW = 64


class Aligner:
    """Aligns a byte-level BPE tokenizer (A, its JSON file) with a sentencepiece model (B)."""

    def __init__(self, tokenizer_json: bytes, piece_model: bytes):
        import sentencepiece
        import tiktoken
        from tokenizers.pre_tokenizers import ByteLevel

        model = json.loads(tokenizer_json)["model"]
        chars = sorted(ByteLevel.alphabet())
        own = [b for b in range(256) if chr(b) in chars]  # printable bytes stand for themselves, the others follow in order
        of = {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in own)}
        special = {t["id"] for t in json.loads(tokenizer_json).get("added_tokens", [])}
        ranks = {bytes(of[c] for c in token): i for token, i in model["vocab"].items() if i not in special}
        self.a_sizes = {i: len(raw) for raw, i in ranks.items()}
        merged = ["".join(m if isinstance(m, list) else m.split(" ")) for m in model["merges"]]
        ids = [model["vocab"][m] for m in merged]
        if ids != sorted(ids):
            raise ValueError("the tokenizer's ids are not in the order of its merges")
        self.fast = tiktoken.Encoding("a", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.tokenizer_json = tokenizer_json

        self.b = sentencepiece.SentencePieceProcessor()
        self.b.LoadFromSerializedProto(piece_model)
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.b_bytes = [
            bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)
        ]
        self.b_sizes = [len(p) for p in self.b_bytes]
        across = re.compile(rf"[^▁]▁|.\n|\n.|{LETTER}{MARKS}", re.DOTALL)
        if any(across.search(p) for p in pieces):
            raise ValueError("the sentencepiece model has pieces that go on where texts are cut")
        self.space = pieces.index("▁")
        self.memo = Memo(self.align)

    @cached_property
    def slow(self):
        """The encoder for long pieces, made when the first one comes."""
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_buffer(self.tokenizer_json)
        tokenizer.encode_special_tokens = True
        return tokenizer

    def encode_b(self, piece: str) -> list[int]:
        """Ids of B for a piece.  The model puts a space before every text, and no token crosses a line feed."""
        if piece[0] != " ":
            return self.b.encode("\n" + piece)[2:]
        return self.b.encode(piece[1:]) if piece != " " else [self.space]

    def align(self, piece: str) -> Aligned | None:
        """Align a piece; None if either tokenizer does not give back its bytes."""
        a = self.fast.encode_ordinary(piece) if len(piece) <= LONG else self.slow.encode(piece, add_special_tokens=False).ids
        b = self.encode_b(piece)
        ends_a = list(accumulate([self.a_sizes[i] for i in a]))
        ends_b = list(accumulate([self.b_sizes[i] for i in b]))
        plain = piece.isascii()
        raw = piece if plain else piece.encode()
        if ends_a[-1] != len(raw) or ends_b[-1] != len(raw) or not plain and b"".join([self.b_bytes[i] for i in b]) != raw:
            return None
        if len(a) == len(b) == 1:
            return Aligned(1, 1, 1, 1, f"{a[0]}|{b[0]}", (a[0] << 32 | b[0]).to_bytes(8, "little"), None)
        groups, pairs, times = [], [], None
        i = j = low_i = low_j = 0
        while i < len(a):
            if ends_a[i] < ends_b[j]:
                i += 1
            elif ends_b[j] < ends_a[i]:
                j += 1
            else:
                i, j = i + 1, j + 1
                some_a, some_b = a[low_i:i], b[low_j:j]
                groups.append(f"{str(some_a)[1:-1]}|{str(some_b)[1:-1]}")
                if len(some_a) * len(some_b) <= FEW:
                    pairs += [x << 32 | y for x in some_a for y in some_b]
                else:
                    times = times or []
                    times += [1] * (len(pairs) - len(times))
                    often = Counter(some_b).items()
                    for x, n in Counter(some_a).items():
                        pairs += [x << 32 | y for y, _ in often]
                        times += [n * m for _, m in often]
                low_i, low_j = i, j
        if times:
            times += [1] * (len(pairs) - len(times))
        n_links = sum(times) if times else len(pairs)
        return Aligned(len(a), len(b), len(groups), n_links, ";".join(groups).replace(" ", ""), array("Q", pairs).tobytes(), times and array("q", times).tobytes())


@lru_cache(maxsize=1)
def aligner(tokenizer_json: bytes, piece_model: bytes) -> Aligner:
    """The aligner of two tokenizer files, kept for the life of a Python worker."""
    return Aligner(tokenizer_json, piece_model)


class Numbered(dict):
    """Numbers keys in the order they come."""

    def __missing__(self, key: str) -> int:
        self[key] = number = len(self)
        return number


def spread(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All numbers from each start on, as many as its size."""
    return np.repeat(starts - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())


def distinct(values: np.ndarray) -> np.ndarray:
    """Distinct values in order."""
    values = np.sort(values)
    return values[np.diff(values, prepend=-1) != 0]


def align_block(ids: list, texts: list, tools: Aligner, parts: int) -> Iterator[dict]:
    """Rows of one block: its documents, the links of its pieces, and a run of pairs for each part."""
    block = uuid.uuid4().int >> 65
    number = Numbered()
    held = [np.fromiter(map(number.__getitem__, SPLIT.findall(" " + t)), np.uint32) if t else np.zeros(0, np.uint32) for t in texts]
    pieces = [tools.memo[p] for p in number]
    lost = np.array([p is None for p in pieces], bool)
    if lost.any():
        held = [h if not lost[h].any() else h[:0] for h in held]
    pieces = [p or NOTHING for p in pieces]
    sizes = np.array([len(p.pairs) // 8 for p in pieces], np.int64)
    pairs = np.frombuffer(b"".join([p.pairs for p in pieces]), np.uint64)
    once = np.ones(int(sizes.max(initial=0)), np.int64).tobytes()
    times = np.frombuffer(b"".join([p.times or once[: len(p.pairs)] for p in pieces]), np.int64)
    linked, of = np.unique(pairs, return_inverse=True)
    part = (linked >> LOW).astype(np.int64) % parts
    order = np.argsort(part, kind="stable")
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))
    of, linked, part = place[of], linked[order], part[order]

    # Documents that hold each pair: distinct pieces of a document first, then distinct pairs.
    doc = np.repeat(np.arange(len(held)), [len(h) for h in held])
    several = distinct(doc * len(pieces) + np.concatenate([*held, np.zeros(0, np.uint32)]).astype(np.int64))
    doc, piece = np.divmod(several, max(1, len(pieces)))
    at = spread((np.cumsum(sizes) - sizes)[piece], sizes[piece])
    several = distinct(np.repeat(doc, sizes[piece]) * len(linked) + of[at])
    records = np.empty(len(linked), RECORD)
    records["pair"], records["n"] = linked, np.bincount(several % max(1, len(linked)), minlength=len(linked))

    nothing = dict.fromkeys(["doc_id", *NUMBERS, "groups_sha256"])
    links = [sizes.astype(np.uint32).tobytes(), of.astype(np.uint32).tobytes(), times.tobytes()]
    yield {"block": block, "part": -1, **nothing, "data": links}
    pack = zstandard.ZstdCompressor(level=1).compress
    which, first = np.unique(part, return_index=True)
    for p, run in zip(which.tolist(), np.split(records, first[1:]), strict=False):
        run = run[run["n"] > 0]
        yield {"block": block, "part": p, **nothing, "data": [pack(run.tobytes())]}
    numbers = np.array([p[:4] for p in pieces], np.int64).reshape(-1, 4)
    groups = [p.groups for p in pieces]
    for doc_id, h in zip(ids, held, strict=True):
        text = ";".join(map(groups.__getitem__, h.tolist()))
        digest = hashlib.sha256(text.encode()).hexdigest() if len(h) else ""
        yield {"block": block, "part": None, "doc_id": doc_id, **dict(zip(NUMBERS, numbers[h].sum(axis=0).tolist(), strict=True)), "groups_sha256": digest, "data": [h.tobytes()]}


def block_rows(docs: DataFrame, tokenizer_json: bytes, piece_model: bytes, parts: int) -> DataFrame:
    """Align all documents, in blocks (ROWS)."""
    numbers = [pa.field(c, pa.int64()) for c in NUMBERS]
    kinds = pa.schema([("block", pa.int64()), ("part", pa.int32()), ("doc_id", pa.int64()), *numbers, ("groups_sha256", pa.string()), ("data", pa.list_(pa.binary()))])

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tools = aligner(tokenizer_json, piece_model)
        ids, texts, size = [], [], 0

        def done() -> list[pa.RecordBatch]:
            out = pa.Table.from_pylist(list(align_block(ids, texts, tools, parts)), kinds).to_batches()
            ids.clear()
            texts.clear()
            return out

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids.append(doc_id)
                texts.append(text.as_py())
                size += len(texts[-1] or "")
                if size >= BLOCK_CHARS:
                    yield from done()
                    size = 0
        if ids:
            yield from done()

    return docs.select("doc_id", "text").mapInArrow(aligned, ROWS)


def read_run(run: bytes) -> Iterator[tuple[int, int]]:
    """Pairs and their counts from a compressed run, a piece at a time."""
    with zstandard.ZstdDecompressor().stream_reader(run) as reader:
        while data := reader.read(RECORD.itemsize << 12):
            while len(data) % RECORD.itemsize:
                data += reader.read(RECORD.itemsize - len(data) % RECORD.itemsize)
            records = np.frombuffer(data, RECORD)
            yield from zip(records["pair"].tolist(), records["n"].tolist(), strict=True)


def merged(runs: list[bytes]) -> np.ndarray:
    """Merge sorted runs and add up the counts of each pair."""
    pairs, counts = array("Q"), array("Q")
    for pair, same in groupby(heapq.merge(*map(read_run, runs)), itemgetter(0)):
        pairs.append(pair)
        counts.append(sum(n for _, n in same))
    out = np.empty(len(pairs), RECORD)
    out["pair"], out["n"] = np.frombuffer(pairs, np.uint64), np.frombuffer(counts, np.uint64)
    return out


def count_pairs(rows: DataFrame) -> DataFrame:
    """For every run, the number of documents of each of its pairs in the corpus, and whether it is the highest of its first id (ANSWERS)."""

    def counted(table: pa.Table) -> pa.Table:
        runs = [data[0] for data in table["data"].to_pylist()]
        pack, unpack = zstandard.ZstdCompressor(level=1).compress, zstandard.ZstdDecompressor().decompress
        left = runs
        while len(left) > MOST_MERGED:
            left = [pack(merged(left[i : i + MOST_MERGED]).tobytes()) for i in range(0, len(left), MOST_MERGED)]
        total = merged(left)
        first_id = total["pair"] >> LOW
        new = np.diff(first_id, prepend=first_id[:1] + np.uint64(1)) != 0
        best = total["n"] == np.maximum.reduceat(total["n"], np.flatnonzero(new))[np.cumsum(new) - 1] if len(total) else new
        out = []
        for run in runs:
            at = np.searchsorted(total["pair"], np.frombuffer(unpack(run), RECORD)["pair"])
            out.append([pack(total["n"][at].tobytes()), pack(best[at].tobytes())])
        return pa.Table.from_arrays([table["block"], table["part"], pa.array(out, pa.list_(pa.binary()))], names=["block", "part", "data"])

    return rows.where("part >= 0").select("block", "part", "data").groupBy("part").applyInArrow(counted, ANSWERS)


def align_documents(docs: DataFrame, tokenizer_json: bytes, piece_model: bytes) -> DataFrame:
    """Tokens, groups and links of every document, and how widespread its links are.

    Both tokenizers encode a space and the text.  Returns ``doc_id``, the numbers of tokens
    ``n_a`` and ``n_b``, of groups ``n_groups`` and of links ``n_links``; ``n_best``, the links
    whose pair is in as many documents as any pair of its first id; ``count_sum``, the documents of
    the pair, summed over the links; and ``groups_sha256`` of the groups written as ``a1,a2|b1;a3|b2``.

    Null and empty texts, and texts that a tokenizer does not give back byte
    by byte, have no tokens: zeros, and '' for the digest.  Every row counts as a document of its own.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    rows = stored(block_rows(docs, tokenizer_json, piece_model, max(1, -(-size // PART_BYTES))), "aligned_blocks")
    told = stored(count_pairs(rows), "pair_counts").union(rows.where("part = -1").select("block", "part", "data"))
    fields = ["doc_id", *NUMBERS, "groups_sha256"]

    def summed(table: pa.Table, answered: pa.Table) -> pa.Table:
        answered = answered.sort_by("part")
        data = answered["data"].to_pylist()
        sizes, of, times = (np.frombuffer(d, t) for d, t in zip(data[0], (np.uint32, np.uint32, np.int64), strict=True))
        unpack = zstandard.ZstdDecompressor().decompress
        counts, best = (np.frombuffer(b"".join(unpack(d[i]) for d in data[1:]), t) for i, t in enumerate((np.uint32, bool)))
        ends = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
        per_piece = [np.diff(np.concatenate([[0], np.cumsum(times * v[of])])[ends]) for v in (best, counts.astype(np.int64))]
        held = [np.frombuffer(d[0], np.uint32) for d in table["data"].to_pylist()]
        n_best, count_sum = (pa.array([int(v[h].sum()) for h in held], pa.int64()) for v in per_piece)
        return pa.Table.from_arrays([*(table[f] for f in fields), n_best, count_sum], names=[*fields, "n_best", "count_sum"])

    schema = f"doc_id long, {', '.join(f'{c} long' for c in NUMBERS)}, groups_sha256 string, n_best long, count_sum long"
    own = rows.where("part is null").select("block", *fields, "data")
    result = own.groupBy("block").cogroup(told.groupBy("block")).applyInArrow(summed, schema)
    return result.select("doc_id", *NUMBERS, "n_best", "count_sum", "groups_sha256")
