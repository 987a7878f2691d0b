"""Queries over the raw topic (``topic_messages``) and the processed topic
(``processed_messages``)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tootlens.functions import html as H
from tootlens.functions import messages as M
from tootlens.functions import records as R
from tootlens.operators import hashtags as HT
from tootlens.operators import messages as MS
from tootlens.operators.trends import DAY, HOUR, top_per_window, windowed_counts
from tootlens.sources.tables import PROCESSED, TOPIC, read_table


def _topic(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, TOPIC)


def _processed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, PROCESSED)


def tagged(spark: SparkSession, data_dir: str, fields=MS.COMPACT_FIELDS) -> DataFrame:
    """Tagged rows of the raw topic (one per hashtag element)."""
    return MS.topic_tagged_rows(_topic(spark, data_dir), fields)


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw-topic message decoded as a compact record."""
    return MS.decode_messages(_topic(spark, data_dir))


def decode_rich_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw-topic message decoded as a rich record, with its key as text."""
    return MS.decode_rich_messages(_topic(spark, data_dir))


def encode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """JSON value of every tagged row as written to the processed topic."""
    return MS.encode_tagged(tagged(spark, data_dir))


def undecodable_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw-topic messages whose value is not a JSON object, with the reason."""
    return MS.undecodable_messages(_topic(spark, data_dir))


def message_shape_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw-topic messages per record shape (rich, compact, other, undecodable)."""
    return MS.message_shape_counts(_topic(spark, data_dir))


def complete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Processed-topic messages that hold every key the dashboard reads, with their key count."""
    return MS.complete_rows(_processed(spark, data_dir))


def hashtag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tagged rows per exact hashtag, with the offset and position of its first row."""
    return HT.hashtag_counts(tagged(spark, data_dir, ["hashtags"]))


def top_hashtags(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most frequent exact hashtags; ties go to the one seen first."""
    return HT.top_hashtags(tagged(spark, data_dir, ["hashtags"]), k)


def top_hashtags_lower(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most frequent lower-cased hashtags; ties go to the one seen first."""
    return HT.top_hashtags_lower(tagged(spark, data_dir, ["hashtags"]), k)


def distinct_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of distinct hashtags, exact and lower-cased."""
    return HT.distinct_hashtags(tagged(spark, data_dir, ["hashtags"]))


def hashtag_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of posts that use each two different hashtags together."""
    return HT.hashtag_pairs(MS.decode_messages(_topic(spark, data_dir), fields=["hashtags"]))


def approx_distinct_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog++ estimate of the number of distinct exact hashtags."""
    return HT.approx_distinct_hashtags(tagged(spark, data_dir, ["hashtags"]))


def approx_top_hashtags(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most frequent exact hashtags estimated from a bounded frequent-items sketch."""
    return HT.approx_top_hashtags(tagged(spark, data_dir, ["hashtags"]), k)


def latest_rows(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The ``n`` most recent tagged rows, ranked 1 (oldest) to ``n``."""
    return HT.latest_rows(tagged(spark, data_dir), n)


def _timed_tagged(spark: SparkSession, data_dir: str) -> DataFrame:
    return tagged(spark, data_dir, ["hashtags", "timestamp"]).where(F.col("hashtag").isNotNull()).withColumn(
        "event_time", R.parse_datetime("timestamp")
    )


def hashtag_trend(spark: SparkSession, data_dir: str, width: str = HOUR) -> DataFrame:
    """Tagged rows per tumbling window of post time and exact hashtag."""
    return windowed_counts(_timed_tagged(spark, data_dir), "event_time", width, groups=("hashtag",))


def top_hashtags_per_window(spark: SparkSession, data_dir: str, width: str = DAY, k: int = 5) -> DataFrame:
    """The ``k`` most used exact hashtags of each window (default one UTC day) of post time."""
    return top_per_window(_timed_tagged(spark, data_dir), "event_time", width, k)


def dashboard_top_hashtags(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most frequent hashtag values among complete processed-topic messages."""
    return HT.dashboard_top_hashtags(MS.dashboard_messages(_processed(spark, data_dir)), k)


def dashboard_latest_rows(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The ``n`` newest complete processed-topic messages, ranked 1 (oldest) to ``n``."""
    return HT.dashboard_latest_rows(MS.dashboard_messages(_processed(spark, data_dir)), n)


def dashboard_latest_post(spark: SparkSession, data_dir: str, n: int = 200) -> DataFrame:
    """Preview of the display text of the newest JSON-object message."""
    last = MS.object_messages(_topic(spark, data_dir)).select("offset", "text").orderBy(F.col("offset").desc()).limit(1)
    content = M.decode_compact("text")["content"]
    return last.select("offset", H.preview(H.display_text(content), n).alias("preview"))


# Reference SQL (DuckDB dialect) over the landed tables, used by the tests to
# check the queries above independently of Spark.


def _text_field_sql(doc: str, key: str) -> str:
    path = f"'$.{key}'"
    return (
        f"CASE json_type({doc}, {path}) WHEN 'VARCHAR' THEN json_extract_string({doc}, {path}) "
        f"WHEN 'NULL' THEN NULL ELSE CAST(json_extract({doc}, {path}) AS VARCHAR) END"
    )


# Topic messages with their JSON text when it is an object (else null).
_TOPIC_OBJECTS_SQL = """
SELECT "offset", CASE WHEN json_valid(s) AND json_type(s) = 'OBJECT' THEN s END AS t
FROM (SELECT "offset", try(decode(value)) AS s FROM topic_messages)
"""

DECODE_MESSAGES_SQL = f"""
SELECT "offset",
       {_text_field_sql('t', 'user')} AS "user",
       {_text_field_sql('t', 'content')} AS content,
       CASE WHEN json_type(t, '$.hashtags') = 'ARRAY' THEN json_extract_string(t, '$.hashtags[*]') END AS hashtags,
       {_text_field_sql('t', 'timestamp')} AS "timestamp"
FROM ({_TOPIC_OBJECTS_SQL})
"""

_TAGGED_SQL = f"""
SELECT "offset", CAST(i - 1 AS INTEGER) AS tag_pos, "user", content, hashtags, "timestamp", hashtags[i] AS hashtag
FROM (SELECT *, generate_subscripts(hashtags, 1) AS i FROM ({DECODE_MESSAGES_SQL}) WHERE len(hashtags) > 0)
"""

LATEST_ROWS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY "offset", tag_pos) AS INTEGER) AS rank, *
FROM (SELECT * FROM ({_TAGGED_SQL}) ORDER BY "offset" DESC, tag_pos DESC LIMIT 20)
"""

HASHTAG_COUNTS_SQL = f"""
SELECT hashtag, count(*) AS count, arg_min("offset", ("offset", tag_pos)) AS first_offset,
       arg_min(tag_pos, ("offset", tag_pos)) AS first_pos
FROM ({_TAGGED_SQL}) WHERE hashtag IS NOT NULL
GROUP BY hashtag
"""

TOP_HASHTAGS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY count DESC, first_offset, first_pos) AS INTEGER) AS rank,
       hashtag AS "Hashtag", count AS "Count"
FROM ({HASHTAG_COUNTS_SQL})
ORDER BY count DESC, first_offset, first_pos LIMIT 10
"""

TOP_HASHTAGS_LOWER_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY count DESC, f) AS INTEGER) AS rank, hashtag, count
FROM (SELECT lower(hashtag) AS hashtag, count(*) AS count, min(("offset", tag_pos)) AS f
      FROM ({_TAGGED_SQL}) WHERE hashtag IS NOT NULL GROUP BY 1)
ORDER BY count DESC, f LIMIT 10
"""

DISTINCT_HASHTAGS_SQL = f"""
SELECT count(DISTINCT hashtag) AS n_exact, count(DISTINCT lower(hashtag)) AS n_lower
FROM ({_TAGGED_SQL})
"""

HASHTAG_PAIRS_SQL = f"""
WITH names AS (SELECT DISTINCT "offset", hashtag FROM ({_TAGGED_SQL}) WHERE hashtag IS NOT NULL)
SELECT a.hashtag AS hashtag_a, b.hashtag AS hashtag_b, count(*) AS posts
FROM names a JOIN names b ON a."offset" = b."offset" AND a.hashtag < b.hashtag
GROUP BY 1, 2
"""

_TIMED_TAGGED_SQL = f"""
SELECT *, CASE WHEN regexp_full_match("timestamp",
                 '\\d{{4}}-\\d{{2}}-\\d{{2}}[T ]\\d{{2}}:\\d{{2}}(:\\d{{2}}(\\.\\d{{1,9}})?)?(Z|[+-]\\d{{2}}(:?\\d{{2}})?)')
          THEN try_cast("timestamp" AS TIMESTAMPTZ) END AS ts
FROM ({_TAGGED_SQL}) WHERE hashtag IS NOT NULL
"""

HASHTAG_TREND_SQL = f"""
SELECT date_trunc('hour', timezone('UTC', ts)) AT TIME ZONE 'UTC' AS window_start,
       (date_trunc('hour', timezone('UTC', ts)) + INTERVAL 1 HOUR) AT TIME ZONE 'UTC' AS window_end,
       hashtag, count(*) AS count
FROM ({_TIMED_TAGGED_SQL}) WHERE ts IS NOT NULL
GROUP BY 1, 2, 3
"""

TOP_HASHTAGS_PER_WINDOW_SQL = f"""
SELECT window_start, CAST(rank AS INTEGER) AS rank, hashtag, count FROM (
  SELECT window_start, hashtag, count,
         row_number() OVER (PARTITION BY window_start ORDER BY count DESC, f) AS rank
  FROM (SELECT date_trunc('day', timezone('UTC', ts)) AT TIME ZONE 'UTC' AS window_start, hashtag,
               count(*) AS count, min(("offset", tag_pos)) AS f
        FROM ({_TIMED_TAGGED_SQL}) WHERE ts IS NOT NULL GROUP BY 1, 2))
WHERE rank <= 5
"""

MESSAGE_SHAPE_COUNTS_SQL = f"""
SELECT CASE WHEN t IS NULL THEN 'undecodable'
            WHEN json_exists(t, '$.content_text') THEN 'rich'
            WHEN json_exists(t, '$.hashtags') THEN 'compact'
            ELSE 'other' END AS shape,
       count(*) AS count
FROM ({_TOPIC_OBJECTS_SQL})
GROUP BY 1
"""

UNDECODABLE_MESSAGES_SQL = """
SELECT "offset", reason FROM (
  SELECT "offset",
         CASE WHEN value IS NULL THEN 'null'
              WHEN s IS NULL THEN 'malformed'
              WHEN trim(s, ' ' || chr(9) || chr(10) || chr(13)) = '' THEN 'empty'
              WHEN NOT json_valid(s) THEN 'malformed'
              WHEN json_type(s) <> 'OBJECT' THEN 'not_object'
         END AS reason
  FROM (SELECT "offset", value, try(decode(value)) AS s FROM topic_messages))
WHERE reason IS NOT NULL
"""

# Processed messages with every key the dashboard reads.
_DASHBOARD_SQL = f"""
SELECT "offset",
       {_text_field_sql('t', 'user')} AS "user",
       {_text_field_sql('t', 'content')} AS content,
       CASE WHEN json_type(t, '$.hashtags') = 'ARRAY' THEN json_extract_string(t, '$.hashtags[*]') END AS hashtags,
       {_text_field_sql('t', 'timestamp')} AS "timestamp",
       {_text_field_sql('t', 'hashtag')} AS hashtag
FROM (SELECT "offset", CASE WHEN json_valid(s) AND json_type(s) = 'OBJECT' THEN s END AS t
      FROM (SELECT "offset", try(decode(value)) AS s FROM processed_messages))
WHERE t IS NOT NULL AND json_exists(t, '$.user') AND json_exists(t, '$.content')
  AND json_exists(t, '$.hashtag') AND json_exists(t, '$.timestamp')
"""

COMPLETE_ROWS_SQL = f"""
SELECT "offset", CAST(len(json_keys(t)) AS INTEGER) AS n_keys
FROM (SELECT "offset", CASE WHEN json_valid(s) AND json_type(s) = 'OBJECT' THEN s END AS t
      FROM (SELECT "offset", try(decode(value)) AS s FROM processed_messages))
WHERE t IS NOT NULL AND json_exists(t, '$.user') AND json_exists(t, '$.content')
  AND json_exists(t, '$.hashtag') AND json_exists(t, '$.timestamp')
"""

DASHBOARD_TOP_HASHTAGS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY count DESC, f) AS INTEGER) AS rank, hashtag AS "Hashtag", count AS "Count"
FROM (SELECT hashtag, count(*) AS count, min("offset") AS f FROM ({_DASHBOARD_SQL}) GROUP BY hashtag)
ORDER BY count DESC, f LIMIT 10
"""

DASHBOARD_LATEST_ROWS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY "offset") AS INTEGER) AS rank, *
FROM (SELECT * FROM ({_DASHBOARD_SQL}) ORDER BY "offset" DESC LIMIT 20)
"""

TAGGED_ROWS_SQL = f"""
SELECT "offset", tag_pos, "user", content, hashtags, "timestamp", hashtag FROM ({_TAGGED_SQL})
"""

LOWER_TAGGED_ROWS_SQL = f"""
SELECT "offset", tag_pos, "user", content, hashtags, "timestamp", lower(hashtag) AS hashtag FROM ({_TAGGED_SQL})
"""

DECODE_RICH_MESSAGES_SQL = f"""
SELECT m."offset", CAST(try(decode(m.key)) AS VARCHAR) AS message_key,
       {_text_field_sql('t', 'id')} AS id,
       {_text_field_sql('t', 'created_at')} AS created_at,
       {_text_field_sql('t', 'lang')} AS lang,
       {_text_field_sql('t', 'account_acct')} AS account_acct,
       {_text_field_sql('t', 'account_display_name')} AS account_display_name,
       CASE WHEN json_type(t, '$.reblog') = 'BOOLEAN' THEN CAST(json_extract(t, '$.reblog') AS BOOLEAN) END AS reblog,
       CASE WHEN json_type(t, '$.sensitive') = 'BOOLEAN' THEN CAST(json_extract(t, '$.sensitive') AS BOOLEAN) END
         AS sensitive,
       CASE WHEN json_type(t, '$.tags') = 'ARRAY' THEN json_extract_string(t, '$.tags[*]') END AS tags,
       {_text_field_sql('t', 'content_text')} AS content_text,
       {_text_field_sql('t', 'hashtag_tracked')} AS hashtag_tracked
FROM topic_messages m JOIN ({_TOPIC_OBJECTS_SQL}) o ON o."offset" = m."offset"
"""

DASHBOARD_LATEST_POST_SQL = f"""
SELECT "offset",
       substr(CASE WHEN c IS NULL OR c = '' THEN '[No text]' ELSE regexp_replace(c, '<[^<]+?>', '', 'g') END, 1, 200)
         || '...' AS preview
FROM (SELECT "offset", {_text_field_sql('t', 'content')} AS c FROM ({_TOPIC_OBJECTS_SQL}) WHERE t IS NOT NULL)
ORDER BY "offset" DESC LIMIT 1
"""
