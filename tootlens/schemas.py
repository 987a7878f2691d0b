"""Record shapes.

All fields are nullable: the feed and the topics are dirty, and a reader must
tolerate missing values rather than reject whole batches.
"""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

ACCOUNT = StructType(
    [
        StructField("acct", StringType()),
        StructField("username", StringType()),
        StructField("display_name", StringType()),
    ]
)

# A post as the server delivers it; only the fields the jobs read.
STATUS = StructType(
    [
        StructField("id", StringType()),
        StructField("created_at", StringType()),
        StructField("language", StringType()),
        StructField("account", ACCOUNT),
        StructField("reblog", StringType()),
        StructField("sensitive", BooleanType()),
        StructField("visibility", StringType()),
        StructField("tags", ArrayType(StructType([StructField("name", StringType())]))),
        StructField("content", StringType()),
    ]
)

# One event of the live feed, in arrival order ``seq``.
FEED_EVENT = StructType(
    [
        StructField("seq", LongType()),
        StructField("received_at", TimestampType()),
        StructField("event", StringType()),
        StructField("status", STATUS),
        StructField("deleted_id", StringType()),
    ]
)

# A message of the raw topic as landed from the broker.
TOPIC_MESSAGE = StructType(
    [
        StructField("offset", LongType()),
        StructField("partition", IntegerType()),
        StructField("timestamp", TimestampType()),
        StructField("key", BinaryType()),
        StructField("value", BinaryType()),
    ]
)

# A landed row of a raw topic with several partitions; a message may be landed twice.
PARTITIONED_MESSAGE = StructType([StructField("row_id", LongType())] + TOPIC_MESSAGE.fields)

# A message of the processed topic (one per post and hashtag).
PROCESSED_MESSAGE = StructType(
    [
        StructField("offset", LongType()),
        StructField("timestamp", TimestampType()),
        StructField("key", BinaryType()),
        StructField("value", BinaryType()),
    ]
)

# Compact record of the public feed: user name, raw HTML, tag names, time.
COMPACT = StructType(
    [
        StructField("user", StringType()),
        StructField("content", StringType()),
        StructField("hashtags", ArrayType(StringType())),
        StructField("timestamp", StringType()),
    ]
)

# A compact record fanned out to one hashtag.
PROCESSED = StructType(COMPACT.fields + [StructField("hashtag", StringType())])

# Rich record of the tracked-hashtag feed, with plain text.
RICH = StructType(
    [
        StructField("id", StringType()),
        StructField("created_at", StringType()),
        StructField("lang", StringType()),
        StructField("account_acct", StringType()),
        StructField("account_display_name", StringType()),
        StructField("reblog", BooleanType()),
        StructField("sensitive", BooleanType()),
        StructField("tags", ArrayType(StringType())),
        StructField("content_text", StringType()),
        StructField("hashtag_tracked", StringType()),
    ]
)

# Sentiment lexicon: one row per lower-case word.
LEXICON = StructType(
    [
        StructField("word", StringType()),
        StructField("kind", StringType()),
        StructField("polarity", DoubleType()),
        StructField("subjectivity", DoubleType()),
        StructField("intensity", DoubleType()),
        StructField("valence", DoubleType()),
    ]
)

TABLE_SCHEMAS = {
    "feed_events": FEED_EVENT,
    "topic_messages": TOPIC_MESSAGE,
    "partitioned_messages": PARTITIONED_MESSAGE,
    "processed_messages": PROCESSED_MESSAGE,
    "lexicon": LEXICON,
}
