"""Token-id shards with keyed access.

``write_tokens`` lays the ids of all documents out in ascending key order, in
shard files that hold the raw ids and a minimal perfect hash index from
document key to position.  ``TokenShard`` reads one document with a constant
number of look-ups.

File layout: magic, header length, JSON header, then the arrays that the
header lists (name, type, count), each as raw little-endian values:

* ``ids``: the ids of all documents, 16-bit where the vocabulary allows it;
* ``ends``: the position in ``ids`` after each document;
* ``keys``: document keys in order; ``unkeyed`` documents without a key come first;
* ``bits``, ``ranks``: the levels of the hash index and the set bits before each 64-bit word;
* ``prints``, ``rows``: fingerprint and first document row of each index slot.
"""

import json
import os
import re
import uuid
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tootlens.llm.common import stored
from tootlens.llm.pretokens import Memo, split
from tootlens.sinks.writers import run_dir

MAGIC = b"TOKSHARD"
END_ID = 0
#: Text bytes in a shard, about.
SHARD_BYTES = 1 << 24


def mixed(keys: np.ndarray, seed: int) -> np.ndarray:
    """A 64-bit hash of 64-bit keys."""
    with np.errstate(over="ignore"):
        x = keys.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15) * np.uint64(seed + 1)
        x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        return x ^ (x >> np.uint64(31))


class PerfectHash:
    """Minimal perfect hash: distinct keys to 0 .. n-1.

    Each level is a bit array in which a key that hashes alone sets its bit;
    keys that collide go on to the next level.  A key's slot is the number of
    set bits before its own.
    """

    def __init__(self, sizes: list[int], bits: np.ndarray, ranks: np.ndarray):
        self.sizes, self.bits, self.ranks = sizes, bits, ranks

    @classmethod
    def build(cls, keys: np.ndarray) -> "PerfectHash":
        sizes, levels = [], []
        while len(keys):
            size = (2 * len(keys) + 63) // 64 * 64
            at = (mixed(keys, len(sizes)) % np.uint64(size)).astype(np.int64)
            alone = np.bincount(at, minlength=size) == 1
            sizes.append(size)
            levels.append(np.packbits(alone, bitorder="little").view(np.uint64))
            keys = keys[~alone[at]]
        bits = np.concatenate(levels) if levels else np.zeros(0, np.uint64)
        counts = np.bitwise_count(bits).astype(np.int64)
        return cls(sizes, bits, (np.cumsum(counts) - counts).astype(np.uint32))

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Slot of each key; a key that was never indexed gets -1 or any slot."""
        out = np.full(len(keys), -1, np.int64)
        open_, base = np.arange(len(keys)), 0
        for level, size in enumerate(self.sizes):
            at = mixed(keys[open_], level) % np.uint64(size)
            word, bit = base + (at >> np.uint64(6)).astype(np.int64), at & np.uint64(63)
            hit = (self.bits[word] >> bit) & np.uint64(1) == 1
            below = self.bits[word] & ((np.uint64(1) << bit) - np.uint64(1))
            out[open_[hit]] = (self.ranks[word] + np.bitwise_count(below))[hit]
            open_, base = open_[~hit], base + size // 64
        return out


def fingerprints(keys: np.ndarray) -> np.ndarray:
    """32-bit fingerprints that tell an indexed key from others."""
    return (mixed(keys, 1_000) >> np.uint64(32)).astype(np.uint32)


def shard_bytes(keys: np.ndarray, unkeyed: int, ends: np.ndarray, ids: np.ndarray) -> bytes:
    """Contents of a shard file."""
    distinct, rows = np.unique(keys, return_index=True)
    index = PerfectHash.build(distinct)
    slots = index.slots(distinct)
    prints, first = np.empty(len(distinct), np.uint32), np.empty(len(distinct), np.uint32)
    prints[slots], first[slots] = fingerprints(distinct), rows + unkeyed
    arrays = {"bits": index.bits, "ranks": index.ranks, "prints": prints, "rows": first, "keys": keys, "ends": ends, "ids": ids}
    header = {"unkeyed": unkeyed, "levels": index.sizes, "arrays": [[k, v.dtype.str, len(v)] for k, v in arrays.items()]}
    head = json.dumps(header).encode()
    return b"".join([MAGIC, len(head).to_bytes(8, "little"), head, *(v.tobytes() for v in arrays.values())])


class TokenShard:
    """One shard file, from which documents are read by key."""

    def __init__(self, data: bytes):
        if data[:8] != MAGIC:
            raise ValueError("not a token shard")
        start = 16 + int.from_bytes(data[8:16], "little")
        header = json.loads(data[16:start])
        arrays = {}
        for name, kind, count in header["arrays"]:
            arrays[name] = np.frombuffer(data, kind, count, start)
            start += arrays[name].nbytes
        self.unkeyed, self.keys, self.ends, self.ids = header["unkeyed"], arrays["keys"], arrays["ends"], arrays["ids"]
        self.prints, self.rows = arrays["prints"], arrays["rows"]
        self.index = PerfectHash(header["levels"], arrays["bits"], arrays["ranks"])

    def first_rows(self, keys: np.ndarray) -> np.ndarray:
        """Row of the first document of each key, or -1."""
        if not len(self.prints):
            return np.full(len(keys), -1, np.int64)
        slots = self.index.slots(keys)
        return np.where((slots >= 0) & (self.prints[slots] == fingerprints(keys)), self.rows[slots].astype(np.int64), -1)

    def row_ids(self, row: int) -> np.ndarray:
        """Ids of the document in a row."""
        return self.ids[self.ends[row - 1] if row else 0 : self.ends[row]]

    def get(self, key: int) -> np.ndarray | None:
        """Ids of the (first) document with a key, or None."""
        row = int(self.first_rows(np.array([key], np.int64))[0])
        return None if row < 0 else self.row_ids(row)


class Encoder:
    """Encodes texts with the tokenizers library, each distinct pre-token once as long as it is remembered."""

    def __init__(self, tokenizer_json: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one worker per core
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        self.tokenizer = Tokenizer.from_buffer(tokenizer_json)
        self.kind = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 2**16 else "<u4")
        self.code = "H" if self.kind.itemsize == 2 else "I"
        self.specials = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        # Printable bytes stand for themselves in a byte-level vocabulary, the others for what follows the bytes.
        printable = {b for b in range(256) if chr(b) in ByteLevel.alphabet()}
        others = (b for b in range(256) if b not in printable)
        self.chars = {b: 256 + i for i, b in enumerate(others)}
        self.model = self.tokenizer.model
        self.memo = Memo(self.encode_piece)

    def encode_piece(self, piece: str) -> bytes:
        """Ids of a pre-token."""
        return array(self.code, [t.id for t in self.model.tokenize(piece.encode().decode("latin-1").translate(self.chars))]).tobytes()

    def encode(self, text: str | None) -> bytes:
        """Ids of a whole text; the name of a special token inside it gives that token's id."""
        text = text or ""
        if any(special in text for special in self.specials):
            return array(self.code, self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()
        return b"".join(map(self.memo.__getitem__, split(text)))


@lru_cache(maxsize=2)
def encoder(tokenizer_json: bytes) -> Encoder:
    """The encoder of a tokenizer file, kept for the life of a Python worker."""
    return Encoder(tokenizer_json)


def open_folder(folder: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a folder; ``s3a`` and ``s3n``, as Spark writes it, mean S3."""
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", folder))


def write_tokens(docs: DataFrame, tokenizer_json: bytes, text_bytes: int = SHARD_BYTES) -> DataFrame:
    """Encode all documents into shard files in ascending ``doc_id`` order.

    Returns one row per shard: ``path``, ``n_docs``, ``n_ids`` and ``start``,
    the number of ids in all shards before it.  Every document ends with id 0.
    Documents without a ``doc_id`` come first, in text order, and are reached
    by row only.  Rows that repeat a ``doc_id`` are all stored, next to each
    other; the index points to the first.  Null texts count as empty.  A task
    that runs again writes a new file, and only files of finished tasks are
    listed.
    """
    spark = docs.sparkSession
    folder = run_dir(spark, "token_shards")
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = max(1, -(-size // text_bytes))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder(tokenizer_json)
        kind = own.kind
        end = np.array([END_ID], kind).tobytes()
        keys, unkeyed, lengths, parts = [], 0, [], []
        for batch in batches:
            ids = batch.column(0)
            unkeyed += ids.null_count
            keys.append(ids.drop_null().to_numpy(zero_copy_only=False))
            encoded = [own.encode(text.as_py()) + end for text in batch.column(1)]
            lengths += map(len, encoded)
            parts.append(b"".join(encoded))
        if not lengths:
            return
        ends = np.cumsum(np.array(lengths, np.int64) // kind.itemsize)
        data = shard_bytes(np.concatenate(keys).astype(np.int64), unkeyed, ends, np.frombuffer(b"".join(parts), kind))
        files, root = open_folder(folder)
        path = f"{root}/{uuid.uuid4().hex}.tokens"
        files.create_dir(root)
        with files.open_output_stream(path) as out:
            out.write(data)
        first = int(keys[0][0]) if len(keys[0]) and not unkeyed else None
        row = {"path": [path], "first_id": [first], "n_docs": [len(lengths)], "n_ids": [int(ends[-1])]}
        yield pa.RecordBatch.from_pydict(row, pa.schema([("path", pa.string()), ("first_id", pa.int64()), ("n_docs", pa.int64()), ("n_ids", pa.int64())]))

    ordered = docs.select("doc_id", "text").repartitionByRange(shards, F.col("doc_id").asc_nulls_first())
    ordered = ordered.sortWithinPartitions(F.col("doc_id").asc_nulls_first(), "text")
    written = stored(ordered.mapInArrow(write, "path string, first_id long, n_docs long, n_ids long"), "token_manifest")
    # One row per shard, so a single ordered window is small however large the corpus.
    before = Window.orderBy(F.col("first_id").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    start = F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("start")
    return written.select(F.lit(folder).alias("folder"), "path", "n_docs", "n_ids", start)


def read_digests(shards: DataFrame) -> DataFrame:
    """Every document read back from the shard files: ``doc_id``, ``start`` (ids before it in the
    corpus), ``n_tokens`` and ``ids_crc32`` over its ids as little-endian 32-bit integers.

    Documents are found through the hash index; those without a key, and
    repeats of a key, by row.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard_row in batch.to_pylist():
                files, _ = open_folder(shard_row["folder"])
                with files.open_input_file(shard_row["path"]) as file:
                    shard = TokenShard(file.read())
                first = shard.first_rows(shard.keys)
                if (first < 0).any():
                    raise ValueError(f"{shard_row['path']}: a stored key is missing from its index")
                repeat = np.arange(len(first)) + shard.unkeyed - first
                rows = np.concatenate([np.arange(shard.unkeyed), first + repeat])
                starts = np.concatenate([[0], shard.ends[:-1]])[rows]
                crc = [zlib.crc32(shard.row_ids(row).astype("<u4").tobytes()) for row in rows]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([None] * shard.unkeyed + shard.keys.tolist(), pa.int64()),
                        pa.array(starts + shard_row["start"], pa.int64()),
                        pa.array(shard.ends[rows] - starts, pa.int64()),
                        pa.array(crc, pa.int64()),
                    ],
                    names=["doc_id", "start", "n_tokens", "ids_crc32"],
                )

    # The manifest itself is a handful of rows; a fixed number of partitions is kept as it is.
    spread = shards.repartition(max(shards.count(), 1), F.col("path"))
    return spread.mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")
