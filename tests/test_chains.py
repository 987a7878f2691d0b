"""Chained streams against the batch plan of the same result, at once and over a stop and restart."""

import os
import shutil

import pyarrow.parquet as pq
import pytest

from tests.compare import assert_close_rows, assert_same_rows, spark_rows
from tootlens.plans import feed, sentiment, streams, topic
from tootlens.sinks import writers

PUBLISHERS = {
    "tracked_feed_to_rich_topic": feed.tracked_feed_to_rich_topic,
    "public_feed_to_compact_topic": feed.public_feed_to_compact_topic,
    "dashboard_top_hashtags": topic.dashboard_top_hashtags,
    "dashboard_latest_rows": topic.dashboard_latest_rows,
}


@pytest.mark.parametrize("name", PUBLISHERS)
def test_streams_give_the_batch_result(spark, odd_dir, name):
    got, expected = getattr(streams, name)(spark, odd_dir), PUBLISHERS[name](spark, odd_dir)
    assert [(f.name, f.dataType) for f in got.schema] == [(f.name, f.dataType) for f in expected.schema]
    assert_same_rows(spark_rows(got), spark_rows(expected))


def in_two_legs(sf_dir, scratch, run):
    """Run on the first two thirds of the feed, then again when the rest has landed."""
    landed = os.path.join(scratch, "feed_events.parquet")
    os.makedirs(landed)
    shutil.copy(os.path.join(sf_dir, "lexicon.parquet"), scratch)
    rows = pq.read_table(os.path.join(sf_dir, "feed_events.parquet")).sort_by("seq")
    step = -(-rows.num_rows // 3)
    for part in range(3):
        pq.write_table(rows.slice(part * step, step), os.path.join(landed, f"part-{part}.parquet"))
        if part:
            result = run(scratch, os.path.join(scratch, "run"))
    return result


def test_public_chain_restarts(spark, sf_small, scratch):
    got = in_two_legs(sf_small, scratch, lambda d, base: streams.public_top_hashtags_end_to_end(spark, d, max_files_per_trigger=1, base=base))
    assert_same_rows(spark_rows(got), spark_rows(sentiment.public_top_hashtags_end_to_end(spark, sf_small)))


def test_tracked_chain_restarts(spark, sf_small, scratch, monkeypatch):
    log, show = os.path.join(scratch, "log"), writers.print_rows
    monkeypatch.setattr(writers, "print_rows", lambda df: show(df, lambda: open(log, "a")))
    got = in_two_legs(sf_small, scratch, lambda d, base: streams.tracked_sentiment_end_to_end(spark, d, print_lines=True, max_files_per_trigger=1, base=base))
    expected = spark_rows(sentiment.tracked_sentiment_end_to_end(spark, sf_small))
    assert_close_rows(spark_rows(got), expected, ["seq"])
    with open(log) as file:
        assert file.read().count("Sentiment: ") >= len(expected) > 0
