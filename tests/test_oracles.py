"""Queries against their reference SQL, run by DuckDB over the same tables."""

import os

import duckdb
import pytest

from tests.compare import assert_same_rows, norm, spark_rows
from tootlens.plans import feed as F
from tootlens.plans import sentiment as S
from tootlens.plans import streams as ST
from tootlens.plans import topic as T

CASES = {
    "route_feed_events": (F.route_feed_events, F.ROUTE_FEED_EVENTS_SQL),
    "with_hashtags": (F.with_hashtags, F.WITH_HASHTAGS_SQL),
    "track_hashtag": (F.track_hashtag, F.TRACK_HASHTAG_SQL),
    "tag_names": (F.tag_names, F.TAG_NAMES_SQL),
    "normalize_language": (F.normalize_language, F.NORMALIZE_LANGUAGE_SQL),
    "status_flags": (F.status_flags, F.STATUS_FLAGS_SQL),
    "account_fields": (F.account_fields, F.ACCOUNT_FIELDS_SQL),
    "message_key": (F.message_key, F.MESSAGE_KEY_SQL),
    "reject_bad_statuses": (F.reject_bad_statuses, F.REJECT_BAD_STATUSES_SQL),
    "strip_tags": (F.strip_tags, F.STRIP_TAGS_SQL),
    "display_text": (F.display_text, F.DISPLAY_TEXT_SQL),
    "latest_post": (F.latest_post, F.LATEST_POST_SQL),
    "render_timestamp": (F.render_timestamp, F.RENDER_TIMESTAMP_SQL),
    "public_feed_to_compact_topic": (F.public_feed_to_compact_topic, F.PUBLIC_FEED_TO_COMPACT_TOPIC_SQL),
    "post_trend": (F.post_trend, F.POST_TREND_SQL),
    "recent_posts_for_tag": (F.recent_posts_for_tag, F.RECENT_POSTS_FOR_TAG_SQL),
    "decode_messages": (T.decode_messages, T.DECODE_MESSAGES_SQL),
    "latest_rows": (T.latest_rows, T.LATEST_ROWS_SQL),
    "hashtag_counts": (T.hashtag_counts, T.HASHTAG_COUNTS_SQL),
    "top_hashtags": (T.top_hashtags, T.TOP_HASHTAGS_SQL),
    "top_hashtags_lower": (T.top_hashtags_lower, T.TOP_HASHTAGS_LOWER_SQL),
    "distinct_hashtags": (T.distinct_hashtags, T.DISTINCT_HASHTAGS_SQL),
    "hashtag_pairs": (T.hashtag_pairs, T.HASHTAG_PAIRS_SQL),
    "hashtag_trend": (T.hashtag_trend, T.HASHTAG_TREND_SQL),
    "top_hashtags_per_window": (T.top_hashtags_per_window, T.TOP_HASHTAGS_PER_WINDOW_SQL),
    "message_shape_counts": (T.message_shape_counts, T.MESSAGE_SHAPE_COUNTS_SQL),
    "undecodable_messages": (T.undecodable_messages, T.UNDECODABLE_MESSAGES_SQL),
    "complete_rows": (T.complete_rows, T.COMPLETE_ROWS_SQL),
    "dashboard_top_hashtags": (T.dashboard_top_hashtags, T.DASHBOARD_TOP_HASHTAGS_SQL),
    "dashboard_latest_rows": (T.dashboard_latest_rows, T.DASHBOARD_LATEST_ROWS_SQL),
    "content_polarity": (S.content_polarity, S.CONTENT_POLARITY_SQL),
    "sentiment_distribution": (S.sentiment_distribution, S.SENTIMENT_DISTRIBUTION_SQL),
    "sentiment_trend": (S.sentiment_trend, S.SENTIMENT_TREND_SQL),
    "dashboard_sentiment_distribution": (S.dashboard_sentiment_distribution, S.DASHBOARD_SENTIMENT_DISTRIBUTION_SQL),
    "hashtag_polarity": (S.hashtag_polarity, S.HASHTAG_POLARITY_SQL),
    "rich_sentiment_report": (ST.rich_sentiment_report, S.RICH_SENTIMENT_REPORT_SQL),
    "explode_topic_to_processed": (ST.explode_topic_to_processed, T.TAGGED_ROWS_SQL),
    "explode_topic_lower_console": (ST.explode_topic_lower_console, T.LOWER_TAGGED_ROWS_SQL),
    "decode_rich_messages": (T.decode_rich_messages, T.DECODE_RICH_MESSAGES_SQL),
    "dashboard_latest_post": (T.dashboard_latest_post, T.DASHBOARD_LATEST_POST_SQL),
    "deletion_log": (F.deletion_log, F.DELETION_LOG_SQL),
    "skipped_compact_statuses": (F.skipped_compact_statuses, F.SKIPPED_COMPACT_STATUSES_SQL),
    "public_top_hashtags_end_to_end": (S.public_top_hashtags_end_to_end, S.PUBLIC_TOP_HASHTAGS_END_TO_END_SQL),
    "score_topic_to_processed": (ST.score_topic_to_processed, S.SCORE_TOPIC_TO_PROCESSED_SQL),
    "hashtag_sentiment_trend": (S.hashtag_sentiment_trend, S.HASHTAG_SENTIMENT_TREND_SQL),
    "html_to_text": (F.html_to_text, F.HTML_TO_TEXT_SQL),
    "preview": (F.preview, F.PREVIEW_SQL),
    "normalize_statuses": (F.normalize_statuses, F.NORMALIZE_STATUSES_SQL),
    "tracked_feed_to_rich_topic": (F.tracked_feed_to_rich_topic, F.TRACKED_FEED_TO_RICH_TOPIC_SQL),
    "polarity": (S.polarity, S.POLARITY_SQL),
    "subjectivity": (S.subjectivity, S.SUBJECTIVITY_SQL),
    "label_banded": (S.label_banded, S.LABEL_BANDED_SQL),
    "label_sign": (S.label_sign, S.LABEL_SIGN_SQL),
    "valence_scores": (S.valence_scores, S.VALENCE_SCORES_SQL),
    "analyze_sentiment": (S.analyze_sentiment, S.ANALYZE_SENTIMENT_SQL),
    "tracked_sentiment_end_to_end": (S.tracked_sentiment_end_to_end, S.TRACKED_SENTIMENT_END_TO_END_SQL),
    "tracked_sentiment_distribution": (S.tracked_sentiment_distribution, S.TRACKED_SENTIMENT_DISTRIBUTION_SQL),
    "valence_label_distribution": (S.valence_label_distribution, S.VALENCE_LABEL_DISTRIBUTION_SQL),
    "valence_sentiment_report": (S.valence_sentiment_report, S.VALENCE_SENTIMENT_REPORT_SQL),
    "stream_top_hashtags": (ST.stream_top_hashtags, T.TOP_HASHTAGS_SQL),
    "stream_latest_rows": (ST.stream_latest_rows, T.LATEST_ROWS_SQL),
    "stream_latest_post": (ST.stream_latest_post, T.DASHBOARD_LATEST_POST_SQL),
    "stream_sentiment_distribution": (ST.stream_sentiment_distribution, S.DASHBOARD_SENTIMENT_DISTRIBUTION_SQL),
}

TABLES = ["feed_events", "topic_messages", "processed_messages", "lexicon"]


def duck(data_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(data_dir, t + '.parquet')}')")
    return con


def duck_rows(con, sql):
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return [{c: norm(v) for c, v in zip(cols, row)} for row in cur.fetchall()]


@pytest.fixture(scope="module", params=["sf_mid", "odd_dir"])
def con_and_dir(request):
    data_dir = request.getfixturevalue(request.param)
    return duck(data_dir), data_dir


@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_reference_sql(spark, con_and_dir, name):
    con, data_dir = con_and_dir
    query, sql = CASES[name]
    expected = duck_rows(con, sql)
    got = spark_rows(query(spark, data_dir))
    assert got or not expected
    assert_same_rows(got, expected)
