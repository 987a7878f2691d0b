"""Sentiment queries: scores, labels, distributions, trends and report lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tootlens.functions import html as H
from tootlens.functions import labels as L
from tootlens.functions import records as R
from tootlens.operators import feed as FD
from tootlens.operators import messages as MS
from tootlens.operators import sentiment as S
from tootlens.operators import views as V
from tootlens.operators.hashtags import counts_with_first_seen
from tootlens.operators.hashtags import rank_counts
from tootlens.operators.trends import HOUR, windowed_counts
from tootlens.plans import feed as feed_sql
from tootlens.plans import topic as topic_sql
from tootlens.plans.feed import TRACKED_TAG
from tootlens.sources.tables import FEED, LEXICON, TOPIC, read_table


def lexicon(spark: SparkSession, data_dir: str) -> S.Lexicon:
    """Lookups into the lexicon table under ``data_dir``."""
    return S.Lexicon(read_table(spark, data_dir, LEXICON))


def _feed(spark, data_dir) -> DataFrame:
    return read_table(spark, data_dir, FEED)


def _topic(spark, data_dir) -> DataFrame:
    return read_table(spark, data_dir, TOPIC)


def _status_text(spark, data_dir) -> DataFrame:
    return FD.statuses(_feed(spark, data_dir)).select("seq", H.html_to_text("status.content").alias("text"))


def polarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean lexicon polarity of every status's readable text."""
    scored = S.mean_scores(_status_text(spark, data_dir), "seq", "text", lexicon(spark, data_dir), carry=[])
    return scored.select("seq", "polarity")


def subjectivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean lexicon subjectivity of every status's readable text."""
    scored = S.mean_scores(_status_text(spark, data_dir), "seq", "text", lexicon(spark, data_dir), carry=[])
    return scored.select("seq", "subjectivity")


def valence_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valence compound score and neutral share of every status's readable text."""
    scored = S.valence_scores(_status_text(spark, data_dir), "seq", "text", lexicon(spark, data_dir), carry=[])
    return scored.select("seq", "compound", "neu")


def label_banded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Polarity of every status with a label banded at 0.1."""
    p = polarity(spark, data_dir)
    return p.select("seq", "polarity", L.label_banded("polarity").alias("label"))


def label_sign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Polarity of every status with a label by its sign."""
    p = polarity(spark, data_dir)
    return p.select("seq", "polarity", L.label_sign("polarity").alias("label"))


def analyze_sentiment(spark: SparkSession, data_dir: str, scorer: str = "mean", tag: str = TRACKED_TAG) -> DataFrame:
    """Rich records' plain text scored and labelled (no HTML stripping)."""
    rich = FD.rich_records(_feed(spark, data_dir), tag).select("seq", "content_text")
    scored = S.analyze_sentiment(rich, "seq", "content_text", lexicon(spark, data_dir), scorer, carry=[])
    return scored.select("seq", "polarity", "subjectivity", "label")


def _content_polarity(spark, data_dir) -> DataFrame:
    posts = FD.statuses(_feed(spark, data_dir)).select("seq", F.col("status.content").alias("content"))
    return V.with_content_polarity(posts, "seq", "content", lexicon(spark, data_dir), carry=[])


def content_polarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Polarity of every status's raw HTML: tags stripped, 0.0 for empty content."""
    return _content_polarity(spark, data_dir).select("seq", "polarity")


def sentiment_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statuses per sign label of their content polarity."""
    labelled = _content_polarity(spark, data_dir).select(L.label_sign("polarity").alias("label"))
    return V.label_counts(labelled)


def sentiment_trend(spark: SparkSession, data_dir: str, width: str = HOUR) -> DataFrame:
    """Statuses per tumbling window of creation time and sign label."""
    posts = FD.statuses(_feed(spark, data_dir)).select(
        "seq", F.col("status.content").alias("content"), R.parse_instant("status.created_at").alias("event_time")
    ).where(F.col("event_time").isNotNull())
    scored = V.with_content_polarity(posts, "seq", "content", lexicon(spark, data_dir), carry=["event_time"])
    labelled = scored.select("event_time", L.label_sign("polarity").alias("label"))
    return windowed_counts(labelled, "event_time", width, groups=("label",))


def hashtag_polarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and mean post polarity per exact hashtag of the scored fan-out."""
    rows = V.scored_tagged_rows(_topic(spark, data_dir), lexicon(spark, data_dir), fields=[])
    return (
        rows.where(F.col("hashtag").isNotNull())
        .groupBy("hashtag")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.avg("sentiment_polarity").alias("mean_polarity"))
    )


def hashtag_sentiment_trend(spark: SparkSession, data_dir: str, width: str = HOUR) -> DataFrame:
    """Scored hashtag rows per tumbling window of post time and exact hashtag:
    the number of rows and their mean post polarity."""
    rows = V.scored_tagged_rows(_topic(spark, data_dir), lexicon(spark, data_dir), fields=["timestamp"])
    timed = rows.where(F.col("hashtag").isNotNull()).withColumn("event_time", R.parse_datetime("timestamp"))
    timed = timed.where(F.col("event_time").isNotNull())
    agg = timed.groupBy(F.window("event_time", width).alias("w"), "hashtag").agg(
        F.count(F.lit(1)).alias("n_rows"), F.avg("sentiment_polarity").alias("mean_polarity")
    )
    return agg.select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "hashtag", "n_rows", "mean_polarity"
    )


def tracked_sentiment_end_to_end(spark: SparkSession, data_dir: str, tag: str = TRACKED_TAG) -> DataFrame:
    """Report lines of the tracked hashtag's rich records, scored by the mean scorer."""
    rich = FD.tracked_rich_records(_feed(spark, data_dir), tag)
    return V.sentiment_report(rich, "seq", lexicon(spark, data_dir), "mean")


def tracked_sentiment_distribution(spark: SparkSession, data_dir: str, tag: str = TRACKED_TAG) -> DataFrame:
    """Rich records of the tracked hashtag per banded sentiment label."""
    rich = FD.tracked_rich_records(_feed(spark, data_dir), tag).select("seq", "content_text")
    scored = S.analyze_sentiment(rich, "seq", "content_text", lexicon(spark, data_dir), "mean", carry=[])
    return V.label_counts(scored)


def rich_sentiment_report_batch(spark: SparkSession, data_dir: str, scorer: str = "mean") -> DataFrame:
    """Report line of every rich message on the raw topic (batch form)."""
    topic = _topic(spark, data_dir)
    reports = V.sentiment_report(MS.rich_messages(topic), MS.message_id(topic), lexicon(spark, data_dir), scorer)
    return reports.select("offset", "account_acct", "content_text", "polarity", "subjectivity", "label", "report")


def valence_sentiment_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report line of every rich message scored by the valence rules, the
    scorer the tracked-feed consumer falls back to."""
    return rich_sentiment_report_batch(spark, data_dir, "valence")


def valence_label_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rich raw-topic messages per banded label of the valence scorer."""
    topic = _topic(spark, data_dir)
    ids = MS.message_id(topic)
    rich = MS.rich_messages(topic).select(*ids, "content_text")
    scored = S.analyze_sentiment(rich, ids, "content_text", lexicon(spark, data_dir), "valence", carry=[])
    return V.label_counts(scored)


def dashboard_sentiment_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts per sign label of their display text's polarity, over every JSON object."""
    objects = MS.object_messages(_topic(spark, data_dir))
    return V.label_counts(V.dashboard_post_labels(objects, lexicon(spark, data_dir)))


def public_top_hashtags_end_to_end(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Top hashtags of the public feed after the compact hop and the dashboard's
    completeness check (rows with a null user, content, time or tag drop out)."""
    compact = FD.compact_records(_feed(spark, data_dir))
    rows = compact.select(
        "seq", "user", "content", "timestamp", "hashtags", F.posexplode("hashtags").alias("tag_pos", "hashtag")
    ).where(
        F.col("user").isNotNull()
        & F.col("content").isNotNull()
        & F.col("timestamp").isNotNull()
        & F.col("hashtag").isNotNull()
    )
    counts = counts_with_first_seen(rows, "hashtag", "seq", "tag_pos", "hashtags")
    return rank_counts(counts, k, "Hashtag", "Count")


# Reference SQL (DuckDB dialect) over the landed tables, used by the tests to
# check the queries above independently of Spark.


def _mean_scores_sql(posts_sql: str) -> str:
    """Mean lexicon polarity and subjectivity per row of ``posts_sql`` (columns
    ``k`` and ``text``), written with list indexing for the look-behind."""
    neg1 = "(coalesce(m1.kind = 'negator', false) OR coalesce(u.p1 LIKE '%n''t', false))"
    neg2 = "(coalesce(m2.kind = 'negator', false) OR coalesce(u.p2 LIKE '%n''t', false))"
    mod1 = "coalesce(m1.kind = 'modifier', false)"
    return f"""
WITH posts AS ({posts_sql}),
t AS (SELECT k, list_transform(regexp_extract_all(coalesce(text, ''), '[\\p{{L}}\\p{{N}}'']+'), lambda x: lower(x)) AS l
      FROM posts),
u AS (SELECT k, l[i] AS w, CASE WHEN i > 1 THEN l[i - 1] END AS p1, CASE WHEN i > 2 THEN l[i - 2] END AS p2
      FROM (SELECT k, l, generate_subscripts(l, 1) AS i FROM t WHERE len(l) > 0)),
h AS (
  SELECT u.k,
         CASE WHEN {mod1} THEN greatest(-1.0, least(1.0, x.polarity * m1.intensity)) ELSE x.polarity END
           * CASE WHEN {neg1} OR ({mod1} AND {neg2}) THEN -0.5 ELSE 1.0 END AS p,
         CASE WHEN {mod1} THEN greatest(0.0, least(1.0, coalesce(x.subjectivity, 0.0) * m1.intensity))
              ELSE coalesce(x.subjectivity, 0.0) END AS s
  FROM u JOIN lexicon x ON x.word = u.w AND x.kind = 'term' AND x.polarity IS NOT NULL
  LEFT JOIN lexicon m1 ON m1.word = u.p1 AND m1.kind IN ('modifier', 'negator')
  LEFT JOIN lexicon m2 ON m2.word = u.p2 AND m2.kind IN ('modifier', 'negator'))
SELECT posts.k, posts.text, coalesce(avg(h.p), 0.0) AS polarity, coalesce(avg(h.s), 0.0) AS subjectivity
FROM posts LEFT JOIN h ON h.k = posts.k
GROUP BY posts.k, posts.text
"""


def _sign_label_sql(p: str) -> str:
    return (
        f"CASE WHEN round({p}, 9) > 0 THEN 'positive' WHEN round({p}, 9) < 0 THEN 'negative' ELSE 'neutral' END"
    )


def _banded_label_sql(p: str) -> str:
    return (
        f"CASE WHEN round({p}, 9) > 0.1 THEN 'positive' WHEN round({p}, 9) < -0.1 THEN 'negative' "
        "ELSE 'neutral' END"
    )


_STATUS_CONTENT_SQL = """
SELECT seq AS k, status.content AS content, regexp_replace(status.content, '<[^<]+?>', '', 'g') AS text,
       status.created_at AS created_at
FROM feed_events WHERE event = 'update' AND status IS NOT NULL
"""

_CONTENT_SCORES_SQL = f"""
SELECT s.k, c.content, c.created_at,
       CASE WHEN c.content IS NULL OR c.content = '' THEN 0.0 ELSE s.polarity END AS polarity
FROM ({_mean_scores_sql("SELECT k, text FROM (" + _STATUS_CONTENT_SQL + ")")}) s
JOIN ({_STATUS_CONTENT_SQL}) c ON c.k = s.k
"""

CONTENT_POLARITY_SQL = f"SELECT k AS seq, polarity FROM ({_CONTENT_SCORES_SQL})"

SENTIMENT_DISTRIBUTION_SQL = f"""
SELECT {_sign_label_sql('polarity')} AS label, count(*) AS count FROM ({_CONTENT_SCORES_SQL}) GROUP BY 1
"""

SENTIMENT_TREND_SQL = f"""
SELECT date_trunc('hour', timezone('UTC', ts)) AT TIME ZONE 'UTC' AS window_start,
       (date_trunc('hour', timezone('UTC', ts)) + INTERVAL 1 HOUR) AT TIME ZONE 'UTC' AS window_end,
       {_sign_label_sql('polarity')} AS label, count(*) AS count
FROM (SELECT polarity,
             CASE WHEN regexp_full_match(created_at,
                         '\\d{{4}}-\\d{{2}}-\\d{{2}}[T ]\\d{{2}}:\\d{{2}}(:\\d{{2}}(\\.\\d{{1,9}})?)?(Z|[+-]\\d{{2}}(:?\\d{{2}})?)')
                    OR regexp_full_match(created_at, '\\d{{4}}-\\d{{2}}-\\d{{2}}')
                  THEN try_cast(CASE WHEN length(created_at) = 10 THEN created_at || 'T00:00:00Z'
                                     ELSE created_at END AS TIMESTAMPTZ) END AS ts
      FROM ({_CONTENT_SCORES_SQL}))
WHERE ts IS NOT NULL
GROUP BY 1, 2, 3
"""

# Raw-topic objects with their content and plain-text fields.
_TOPIC_OBJECT_FIELDS_SQL = """
SELECT "offset" AS k, t,
       CASE json_type(t, '$.content') WHEN 'VARCHAR' THEN json_extract_string(t, '$.content') WHEN 'NULL' THEN NULL
            ELSE CAST(json_extract(t, '$.content') AS VARCHAR) END AS content,
       CASE json_type(t, '$.content_text') WHEN 'VARCHAR' THEN json_extract_string(t, '$.content_text')
            WHEN 'NULL' THEN NULL ELSE CAST(json_extract(t, '$.content_text') AS VARCHAR) END AS content_text,
       CASE json_type(t, '$.account_acct') WHEN 'VARCHAR' THEN json_extract_string(t, '$.account_acct')
            WHEN 'NULL' THEN NULL ELSE CAST(json_extract(t, '$.account_acct') AS VARCHAR) END AS account_acct,
       CASE WHEN json_type(t, '$.hashtags') = 'ARRAY' THEN json_extract_string(t, '$.hashtags[*]') END AS hashtags
FROM (SELECT "offset", CASE WHEN json_valid(s) AND json_type(s) = 'OBJECT' THEN s END AS t
      FROM (SELECT "offset", try(decode(value)) AS s FROM topic_messages))
WHERE t IS NOT NULL
"""

DASHBOARD_SENTIMENT_DISTRIBUTION_SQL = f"""
SELECT {_sign_label_sql('polarity')} AS label, count(*) AS count
FROM ({_mean_scores_sql(
    "SELECT k, CASE WHEN content IS NULL OR content = '' THEN '[No text]' "
    "ELSE regexp_replace(content, '<[^<]+?>', '', 'g') END AS text FROM (" + _TOPIC_OBJECT_FIELDS_SQL + ")")})
GROUP BY 1
"""

HASHTAG_POLARITY_SQL = f"""
WITH scored AS (
  SELECT o.k, o.hashtags,
         CASE WHEN o.content IS NULL OR o.content = '' THEN 0.0 ELSE s.polarity END AS polarity
  FROM ({_TOPIC_OBJECT_FIELDS_SQL}) o
  JOIN ({_mean_scores_sql(
      "SELECT k, regexp_replace(content, '<[^<]+?>', '', 'g') AS text FROM (" + _TOPIC_OBJECT_FIELDS_SQL + ")")}) s
    ON s.k = o.k)
SELECT hashtag, count(*) AS n_rows, avg(polarity) AS mean_polarity
FROM (SELECT unnest(hashtags) AS hashtag, polarity FROM scored WHERE len(hashtags) > 0)
WHERE hashtag IS NOT NULL
GROUP BY hashtag
"""

_RICH_SCORES_SQL = f"""
SELECT o.k AS "offset", o.account_acct, o.content_text,
       CASE WHEN o.content_text IS NULL OR o.content_text = '' THEN 0.0 ELSE s.polarity END AS polarity,
       CASE WHEN o.content_text IS NULL OR o.content_text = '' THEN 0.0 ELSE s.subjectivity END AS subjectivity
FROM ({_TOPIC_OBJECT_FIELDS_SQL}) o
JOIN ({_mean_scores_sql("SELECT k, content_text AS text FROM (" + _TOPIC_OBJECT_FIELDS_SQL + ")")}) s ON s.k = o.k
WHERE json_exists(o.t, '$.content_text')
"""

RICH_SENTIMENT_REPORT_SQL = f"""
SELECT "offset", account_acct, content_text, polarity, subjectivity, {_banded_label_sql('polarity')} AS label,
       '👤 ' || coalesce(account_acct, 'None') || ' | 📝 ' || coalesce(substr(content_text, 1, 60), 'None')
         || '... | 📊 Sentiment: ' || {_banded_label_sql('polarity')} || ' (' || printf('%.2f', polarity) || ')' AS report
FROM ({_RICH_SCORES_SQL})
"""

PUBLIC_TOP_HASHTAGS_END_TO_END_SQL = f"""
WITH compact AS ({feed_sql.PUBLIC_FEED_TO_COMPACT_TOPIC_SQL}),
rows AS (SELECT seq, i - 1 AS pos, hashtags[i] AS hashtag, "user", content, "timestamp"
         FROM (SELECT *, generate_subscripts(hashtags, 1) AS i FROM compact))
SELECT CAST(row_number() OVER (ORDER BY count DESC, f) AS INTEGER) AS rank, hashtag AS "Hashtag", count AS "Count"
FROM (SELECT hashtag, count(*) AS count, min((seq, pos)) AS f FROM rows
      WHERE "user" IS NOT NULL AND content IS NOT NULL AND "timestamp" IS NOT NULL AND hashtag IS NOT NULL
      GROUP BY hashtag)
ORDER BY count DESC, f LIMIT 10
"""

_SCORED_ROWS_SQL = f"""
WITH msgs AS (SELECT "offset" AS k, "user", content, hashtags, "timestamp" FROM ({topic_sql.DECODE_MESSAGES_SQL})),
scored AS (
  SELECT m.*, CASE WHEN m.content IS NULL OR m.content = '' THEN 0.0 ELSE s.polarity END AS sentiment_polarity
  FROM msgs m
  JOIN ({_mean_scores_sql("SELECT k, regexp_replace(content, '<[^<]+?>', '', 'g') AS text FROM msgs")}) s ON s.k = m.k)
SELECT k AS "offset", CAST(i - 1 AS INTEGER) AS tag_pos, "user", content, "timestamp", hashtags[i] AS hashtag,
       sentiment_polarity
FROM (SELECT *, generate_subscripts(hashtags, 1) AS i FROM scored WHERE len(hashtags) > 0)
"""

SCORE_TOPIC_TO_PROCESSED_SQL = _SCORED_ROWS_SQL

HASHTAG_SENTIMENT_TREND_SQL = f"""
SELECT date_trunc('hour', timezone('UTC', ts)) AT TIME ZONE 'UTC' AS window_start,
       (date_trunc('hour', timezone('UTC', ts)) + INTERVAL 1 HOUR) AT TIME ZONE 'UTC' AS window_end,
       hashtag, count(*) AS n_rows, avg(sentiment_polarity) AS mean_polarity
FROM (SELECT hashtag, sentiment_polarity,
             CASE WHEN regexp_full_match("timestamp",
                    '\\d{{4}}-\\d{{2}}-\\d{{2}}[T ]\\d{{2}}:\\d{{2}}(:\\d{{2}}(\\.\\d{{1,9}})?)?(Z|[+-]\\d{{2}}(:?\\d{{2}})?)')
                  THEN try_cast("timestamp" AS TIMESTAMPTZ) END AS ts
      FROM ({_SCORED_ROWS_SQL}) WHERE hashtag IS NOT NULL)
WHERE ts IS NOT NULL
GROUP BY 1, 2, 3
"""


def _valence_scores_sql(posts_sql: str) -> str:
    """Valence compound score and neutral share per row of ``posts_sql``
    (columns ``k`` and ``text``)."""
    def neg(i: int) -> str:
        return f"(coalesce(c{i}.kind = 'negator', false) OR coalesce(u.p{i} LIKE '%n''t', false))"

    def step(i: int, w: float) -> str:
        return (
            f"CASE WHEN coalesce(c{i}.kind = 'modifier', false) THEN "
            f"(CASE WHEN coalesce(c{i}.intensity, 1.0) < 1 THEN -0.293 ELSE 0.293 END) * {w} ELSE 0.0 END"
        )

    joins = "\n".join(
        f"  LEFT JOIN lexicon c{i} ON c{i}.word = u.p{i} AND c{i}.kind IN ('modifier', 'negator')" for i in (1, 2, 3)
    )
    return f"""
WITH posts AS ({posts_sql}),
t AS (SELECT k, text, o, list_transform(o, lambda x: lower(x)) AS l,
             len(list_filter(o, lambda x: NOT (x = upper(x) AND x <> lower(x)))) > 0 AS any_not_upper
      FROM (SELECT k, text, regexp_extract_all(coalesce(text, ''), '[\\p{{L}}\\p{{N}}'']+') AS o FROM posts)),
u AS (SELECT k, i, o[i] AS ow, l[i] AS w, any_not_upper, list_position(l, 'but') AS but,
             CASE WHEN i > 1 THEN l[i - 1] END AS p1, CASE WHEN i > 2 THEN l[i - 2] END AS p2,
             CASE WHEN i > 3 THEN l[i - 3] END AS p3
      FROM (SELECT *, generate_subscripts(l, 1) AS i FROM t WHERE len(l) > 0)),
v0 AS (
  SELECT u.k, u.i, u.but, x.valence AS v, sign(x.valence) AS sg,
         (u.ow = upper(u.ow) AND u.ow <> lower(u.ow) AND u.any_not_upper) AS caps,
         {step(1, 1.0)} + {step(2, 0.95)} + {step(3, 0.9)} AS delta,
         CAST({neg(1)} AS INTEGER) + CAST({neg(2)} AS INTEGER) + CAST({neg(3)} AS INTEGER) AS n_neg
  FROM u JOIN lexicon x ON x.word = u.w AND x.kind = 'term' AND x.valence IS NOT NULL
{joins}),
v1 AS (
  SELECT k, i, but,
         ((v + CASE WHEN caps THEN sg * 0.733 ELSE 0.0 END + sg * delta) * pow(-0.74, n_neg)) AS v
  FROM v0),
v2 AS (
  SELECT k, CASE WHEN but IS NULL OR but = 0 THEN v WHEN i < but THEN v * 0.5 WHEN i > but THEN v * 1.5 ELSE v END AS v
  FROM v1),
sums AS (SELECT k, sum(v) AS s, sum(abs(v) + 1) AS a, count(*) AS n_val FROM v2 GROUP BY k),
post AS (
  SELECT t.k, len(t.l) AS n_tok, least(length(coalesce(t.text, '')) - length(replace(coalesce(t.text, ''), '!', '')), 4) AS excl,
         coalesce(sums.s, 0.0) AS s, coalesce(sums.a, 0.0) AS a, coalesce(sums.n_val, 0) AS n_val
  FROM t LEFT JOIN sums ON sums.k = t.k),
post2 AS (SELECT *, CASE WHEN s <> 0 THEN 0.292 * excl ELSE 0.0 END AS e FROM post)
SELECT k,
       CASE WHEN n_tok = 0 THEN 0.0 ELSE (s + sign(s) * e) / sqrt((s + sign(s) * e) * (s + sign(s) * e) + 15) END
         AS compound,
       CASE WHEN n_tok = 0 THEN 0.0 ELSE (n_tok - n_val) / ((n_tok - n_val) + a + e) END AS neu
FROM post2
"""


_RICH_VALENCE_SQL = f"""
SELECT o.k AS "offset", o.account_acct, o.content_text,
       CASE WHEN o.content_text IS NULL OR o.content_text = '' THEN 0.0 ELSE s.compound END AS polarity,
       CASE WHEN o.content_text IS NULL OR o.content_text = '' THEN 0.0 ELSE s.neu END AS subjectivity
FROM ({_TOPIC_OBJECT_FIELDS_SQL}) o
JOIN ({_valence_scores_sql("SELECT k, content_text AS text FROM (" + _TOPIC_OBJECT_FIELDS_SQL + ")")}) s ON s.k = o.k
WHERE json_exists(o.t, '$.content_text')
"""

VALENCE_LABEL_DISTRIBUTION_SQL = f"""
SELECT {_banded_label_sql('polarity')} AS label, count(*) AS count FROM ({_RICH_VALENCE_SQL}) GROUP BY 1
"""

VALENCE_SENTIMENT_REPORT_SQL = f"""
SELECT "offset", account_acct, content_text, polarity, subjectivity, {_banded_label_sql('polarity')} AS label,
       '👤 ' || coalesce(account_acct, 'None') || ' | 📝 ' || coalesce(substr(content_text, 1, 60), 'None')
         || '... | 📊 Sentiment: ' || {_banded_label_sql('polarity')} || ' (' || printf('%.2f', polarity) || ')' AS report
FROM ({_RICH_VALENCE_SQL})
"""

_STATUS_TEXT_SQL = f"""
SELECT seq AS k, {feed_sql._html_to_text_sql('status.content')} AS text
FROM feed_events WHERE event = 'update' AND status IS NOT NULL
"""

POLARITY_SQL = f"SELECT k AS seq, polarity FROM ({_mean_scores_sql(_STATUS_TEXT_SQL)})"
SUBJECTIVITY_SQL = f"SELECT k AS seq, subjectivity FROM ({_mean_scores_sql(_STATUS_TEXT_SQL)})"
LABEL_BANDED_SQL = (
    f"SELECT k AS seq, polarity, {_banded_label_sql('polarity')} AS label FROM ({_mean_scores_sql(_STATUS_TEXT_SQL)})"
)
LABEL_SIGN_SQL = (
    f"SELECT k AS seq, polarity, {_sign_label_sql('polarity')} AS label FROM ({_mean_scores_sql(_STATUS_TEXT_SQL)})"
)
VALENCE_SCORES_SQL = f"SELECT k AS seq, compound, neu FROM ({_valence_scores_sql(_STATUS_TEXT_SQL)})"


def _analyzed_sql(rich_sql: str) -> str:
    """Mean scores and banded label of rich records' plain text (0.0 and
    neutral for empty text), with account and text kept."""
    return f"""
SELECT r.seq, r.account_acct, r.content_text,
       CASE WHEN r.content_text IS NULL OR r.content_text = '' THEN 0.0 ELSE s.polarity END AS polarity,
       CASE WHEN r.content_text IS NULL OR r.content_text = '' THEN 0.0 ELSE s.subjectivity END AS subjectivity
FROM ({rich_sql}) r
JOIN ({_mean_scores_sql("SELECT seq AS k, content_text AS text FROM (" + rich_sql + ")")}) s ON s.k = r.seq
"""


ANALYZE_SENTIMENT_SQL = f"""
SELECT seq, polarity, subjectivity, {_banded_label_sql('polarity')} AS label
FROM ({_analyzed_sql(feed_sql.NORMALIZE_STATUSES_SQL)})
"""

TRACKED_SENTIMENT_END_TO_END_SQL = f"""
SELECT seq, account_acct, content_text, polarity, subjectivity, {_banded_label_sql('polarity')} AS label,
       '👤 ' || coalesce(account_acct, 'None') || ' | 📝 ' || coalesce(substr(content_text, 1, 60), 'None')
         || '... | 📊 Sentiment: ' || {_banded_label_sql('polarity')} || ' (' || printf('%.2f', polarity) || ')' AS report
FROM ({_analyzed_sql(feed_sql.TRACKED_FEED_TO_RICH_TOPIC_SQL)})
"""

TRACKED_SENTIMENT_DISTRIBUTION_SQL = f"""
SELECT {_banded_label_sql('polarity')} AS label, count(*) AS count
FROM ({_analyzed_sql(feed_sql.TRACKED_FEED_TO_RICH_TOPIC_SQL)})
GROUP BY 1
"""
