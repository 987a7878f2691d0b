"""Operators over topic messages: decoding, quarantine, fan-out and encoding.

Topic frames carry ``offset`` (arrival order on a one-partition topic), ``key``
and ``value`` bytes.  Decoding follows ``tootlens.functions.messages``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tootlens.functions import messages as M
from tootlens.schemas import COMPACT, PROCESSED

COMPACT_FIELDS = ["user", "content", "hashtags", "timestamp"]
RICH_FIELDS = [
    "id",
    "created_at",
    "lang",
    "account_acct",
    "account_display_name",
    "reblog",
    "sensitive",
    "tags",
    "content_text",
    "hashtag_tracked",
]
DASHBOARD_KEYS = ("user", "content", "hashtag", "timestamp")


def message_id(df: DataFrame) -> list[str]:
    """Columns that identify a message: offsets are unique only within a topic
    partition, so ``partition`` joins ``offset`` whenever the frame has it."""
    return ["partition", "offset"] if "partition" in df.columns else ["offset"]


def _once(value: Column) -> Column:
    """``value`` as column ``_m`` that is computed once per row.

    The optimizer copies an expression into every filter and column that uses
    it; it does not copy what a generator puts out.
    """
    return F.explode_outer(F.array(value)).alias("_m")


def _fields_of(message: str, fields) -> list:
    return [F.col(f"{message}.{f}").alias(f) for f in fields]


def decode_messages(topic: DataFrame, keep_partition: bool = False, fields=COMPACT_FIELDS) -> DataFrame:
    """Every message as a compact record (all null when undecodable).

    ``keep_partition`` also keeps the topic partition, for steps that must
    tell apart messages of different partitions; ``fields`` names the fields
    to read, each message being parsed once for all of them.
    """
    wanted = StructType([f for f in COMPACT.fields if f.name in fields])
    ids = message_id(topic) if keep_partition else ["offset"]
    return topic.select(*ids, _once(M.decode(M.value_text("value"), wanted))).select(*ids, *_fields_of("_m", fields))


def decode_rich_messages(topic: DataFrame) -> DataFrame:
    """Every message as a rich record, with its key as text."""
    key = F.col("key").cast("string").alias("message_key")
    parsed = topic.select("offset", key, _once(M.decode_rich(M.value_text("value"))))
    return parsed.select("offset", "message_key", *_fields_of("_m", RICH_FIELDS))


def undecodable_messages(topic: DataFrame) -> DataFrame:
    """Messages whose value is not a JSON object, with the reason."""
    return topic.select("offset", M.undecodable_reason("value").alias("reason")).where(F.col("reason").isNotNull())


def message_shape_counts(topic: DataFrame) -> DataFrame:
    """Messages per record shape."""
    return topic.groupBy(M.message_shape("value").alias("shape")).agg(F.count(F.lit(1)).alias("count"))


def object_messages(topic: DataFrame) -> DataFrame:
    """Messages whose value is a JSON object, rich and compact alike: the
    message id columns and ``text``."""
    text = M.value_text("value")
    return topic.select(*message_id(topic), text.alias("text")).where(M.is_object("text"))


def rich_messages(topic: DataFrame) -> DataFrame:
    """Objects holding a ``content_text`` key, decoded as rich records (with
    the message id columns)."""
    ids = message_id(topic)
    text = M.value_text("value")
    has_text = F.array_contains(F.json_object_keys(text), "content_text")
    parsed = topic.select(*ids, _once(F.when(has_text, M.decode_rich(text)))).where(F.col("_m").isNotNull())
    return parsed.select(*ids, *_fields_of("_m", RICH_FIELDS))


def tagged_rows(decoded: DataFrame, key: str = "offset", array_col: str = "hashtags") -> DataFrame:
    """One row per element of ``array_col`` in array order, ``tag_pos`` from 0.

    Null or empty arrays give no row; repeated and null elements stay.  The
    array is kept so later steps can tell an element's first occurrence.
    """
    rest = [c for c in decoded.columns if c != key]
    return decoded.select(key, *rest, F.posexplode(array_col).alias("tag_pos", "hashtag"))


def topic_tagged_rows(topic: DataFrame, fields=COMPACT_FIELDS) -> DataFrame:
    """Tagged rows of the raw topic: offset, tag_pos, hashtag and the given compact fields
    (``hashtags`` among them)."""
    return tagged_rows(decode_messages(topic, fields=fields)).select("offset", "tag_pos", *fields, "hashtag")


def encode_tagged(tagged: DataFrame) -> DataFrame:
    """JSON value of each tagged row as written to the processed topic (null fields omitted)."""
    return tagged.select("offset", "tag_pos", M.encode(*COMPACT_FIELDS, "hashtag").alias("value"))


def complete_rows(processed: DataFrame) -> DataFrame:
    """Processed messages holding every key the dashboard reads (null values pass)."""
    keys = processed.select("offset", _once(M.object_keys(M.value_text("value"))))
    wanted = F.array(*map(F.lit, DASHBOARD_KEYS))
    return keys.where(F.size(F.array_except(wanted, "_m")) == 0).select("offset", F.size("_m").alias("n_keys"))


def dashboard_messages(processed: DataFrame) -> DataFrame:
    """Complete processed messages decoded: offset, user, content, hashtags, timestamp, hashtag
    (and ``tag_pos``, the order of messages that share an offset, where the input has it)."""
    text = M.value_text("value")
    others = ["offset", *(c for c in processed.columns if c == "tag_pos")]
    wanted = F.array(*map(F.lit, DASHBOARD_KEYS))
    complete = F.size(F.array_except(wanted, F.json_object_keys(text))) == 0
    parsed = processed.select(*others, _once(F.when(complete, M.decode_processed(text)))).where(F.col("_m").isNotNull())
    return parsed.select("offset", *_fields_of("_m", PROCESSED.fieldNames()), *others[1:])
