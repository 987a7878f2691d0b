"""Stream jobs: several files one per micro-batch, a stop, a new file and a
restart from the checkpoint must give the batch result over all files."""

import os

import pyarrow.parquet as pq
import pytest

from tests import model as m
from tests.compare import assert_close_rows, assert_same_rows, spark_rows
from tootlens.operators import views as V
from tootlens.plans import sentiment as QS
from tootlens.plans import topic as QT
from tootlens.schemas import FEED_EVENT, TOPIC_MESSAGE
from tootlens.sinks import writers as W
from tootlens.sources.tables import read_table, read_table_stream
from tootlens.streaming import jobs as J

NOW = {"availableNow": True}


def split_table(src_dir, name, dest, order_col, parts=3):
    """Write the table as ``parts`` files in arrival order; return their paths."""
    t = pq.read_table(os.path.join(src_dir, f"{name}.parquet")).sort_by(order_col)
    step = -(-t.num_rows // parts)
    paths = []
    for i in range(parts):
        p = os.path.join(dest, f"part-{i}.parquet")
        pq.write_table(t.slice(i * step, step), p)
        paths.append(p)
    return paths


@pytest.fixture()
def topic_parts(sf_small, scratch):
    staging = os.path.join(scratch, "staging")
    os.makedirs(staging)
    live = os.path.join(scratch, "topic")
    os.makedirs(live)
    return split_table(sf_small, "topic_messages", staging, "offset"), live


def run_in_two_legs(spark, parts, live, start_job):
    """Land two files, run to the end, land the third, restart on the same checkpoint."""
    for p in parts[:2]:
        os.link(p, os.path.join(live, os.path.basename(p)))
    q = start_job(read_table_stream(spark, live, TOPIC_MESSAGE, max_files_per_trigger=1))
    q.awaitTermination()
    assert q.exception() is None
    os.link(parts[2], os.path.join(live, os.path.basename(parts[2])))
    q = start_job(read_table_stream(spark, live, TOPIC_MESSAGE, max_files_per_trigger=1))
    q.awaitTermination()
    assert q.exception() is None


def test_explode_to_processed_restart(spark, sf_small, topic_parts, scratch):
    parts, live = topic_parts
    out, ck = os.path.join(scratch, "out"), os.path.join(scratch, "ck")
    run_in_two_legs(spark, parts, live, lambda s: J.explode_topic_to_processed(s, out, ck, NOW))
    got = spark_rows(spark.read.parquet(out).drop("value"))
    assert_same_rows(got, spark_rows(QT.tagged(spark, sf_small)))


def test_top_hashtags_stream_restart(spark, sf_small, topic_parts, scratch):
    parts, live = topic_parts
    out, ck = os.path.join(scratch, "out"), os.path.join(scratch, "ck")
    run_in_two_legs(spark, parts, live, lambda s: J.top_hashtags_stream(s, out, ck, 10, NOW))
    ids = W.snapshot_ids(spark, out)
    assert len(ids) == 3
    got = spark_rows(spark.read.parquet(W.snapshot_file(spark, out, ids[-1])).select("rank", "Hashtag", "Count"))
    assert_same_rows(got, spark_rows(QT.top_hashtags(spark, sf_small)))


def test_sentiment_distribution_stream_restart(spark, sf_small, topic_parts, scratch):
    parts, live = topic_parts
    out, ck = os.path.join(scratch, "out"), os.path.join(scratch, "ck")
    lexicon = read_table(spark, sf_small, "lexicon")
    run_in_two_legs(spark, parts, live, lambda s: J.sentiment_distribution_stream(s, lexicon, out, ck, NOW))
    got = spark_rows(W.latest_snapshot(spark, out, J.LABEL_COUNTS))
    assert_same_rows(got, spark_rows(QS.dashboard_sentiment_distribution(spark, sf_small)))


def test_latest_rows_and_post_streams(spark, sf_small, topic_parts, scratch):
    parts, live = topic_parts
    out1, ck1 = os.path.join(scratch, "rows"), os.path.join(scratch, "ck1")
    run_in_two_legs(spark, parts, live, lambda s: J.latest_rows_stream(s, out1, ck1, 20, NOW))
    got = spark_rows(spark.read.parquet(W.snapshot_file(spark, out1, W.snapshot_ids(spark, out1)[-1])))
    assert_same_rows(got, spark_rows(QT.latest_rows(spark, sf_small)))
    out2, ck2 = os.path.join(scratch, "post"), os.path.join(scratch, "ck2")
    q = J.latest_post_stream(read_table_stream(spark, live, TOPIC_MESSAGE, max_files_per_trigger=1), out2, ck2, trigger=NOW)
    q.awaitTermination()
    got = spark_rows(W.latest_snapshot(spark, out2, J.LATEST_POST))
    assert_same_rows(got, spark_rows(QT.dashboard_latest_post(spark, sf_small)))


def test_scored_stream_restart(spark, sf_small, topic_parts, scratch):
    parts, live = topic_parts
    out, ck = os.path.join(scratch, "out"), os.path.join(scratch, "ck")
    lexicon = read_table(spark, sf_small, "lexicon")
    run_in_two_legs(spark, parts, live, lambda s: J.score_topic_to_processed(s, lexicon, out, ck, NOW))
    got = spark_rows(W.read_batches(spark, out).drop("value"))
    lex = QS.lexicon(spark, sf_small)
    expected = spark_rows(V.scored_tagged_rows(read_table(spark, sf_small, "topic_messages"), lex))
    assert_close_rows(got, expected, ["offset", "tag_pos"])


def test_hashtag_trend_stream_bounds(spark, sf_small, topic_parts, scratch):
    """Counted rows lie between the surely-on-time rows and the batch count."""
    parts, live = topic_parts
    out, ck = os.path.join(scratch, "out"), os.path.join(scratch, "ck")
    run_in_two_legs(spark, parts, live, lambda s: J.hashtag_trend_stream(s, out, ck, trigger=NOW))
    got = {(r["window_start"], r["hashtag"]): r["count"] for r in spark_rows(
        J.read_trend(spark, out))}
    batch = {(r["window_start"], r["hashtag"]): r["count"] for r in spark_rows(QT.hashtag_trend(spark, sf_small))}
    rows = sorted(
        (r for r in m.tagged_rows(m.load(sf_small, "topic_messages")) if r["hashtag"] is not None),
        key=lambda r: (r["offset"], r["tag_pos"]),
    )
    on_time, latest = {}, None
    from datetime import timedelta

    for r in rows:
        d = m.parse_datetime(r["timestamp"])
        if d is None:
            continue
        k = (m.hour_start(d), r["hashtag"])
        if latest is None or d >= latest - timedelta(minutes=10):
            on_time[k] = on_time.get(k, 0) + 1
        latest = d if latest is None else max(latest, d)
    assert set(got) <= set(batch)
    for k, c in batch.items():
        lo = on_time.get(k, 0)
        assert lo <= got.get(k, 0) <= c, k


def _on_time_posts(sf_dir, names, folder):
    """Posts per hour that no batch can find behind the watermark of the batches before it."""
    from datetime import timedelta

    import pyarrow.parquet as pq

    found, newest = {}, None
    for name in names:
        times = []
        for r in pq.read_table(os.path.join(folder, name)).to_pylist():
            if r["event"] == "update" and r["status"] and (t := m.parse_instant(r["status"]["created_at"])):
                times.append(t)
        for t in times:
            hour = t.replace(minute=0, second=0, microsecond=0)
            if newest is None or hour + timedelta(hours=1) > newest - timedelta(minutes=10):
                found[hour] = found.get(hour, 0) + 1
        newest = max([*times, *([newest] if newest else [])], default=None)
    return found


def test_post_trend_stream_bounds(spark, sf_small, scratch):
    staging = os.path.join(scratch, "staging")
    os.makedirs(staging)
    live = os.path.join(scratch, "feed")
    os.makedirs(live)
    for p in split_table(sf_small, "feed_events", staging, "seq", parts=4):
        os.link(p, os.path.join(live, os.path.basename(p)))
    out, ck = os.path.join(scratch, "out"), os.path.join(scratch, "ck")
    q = J.post_trend_stream(read_table_stream(spark, live, FEED_EVENT, max_files_per_trigger=1), out, ck, trigger=NOW)
    q.awaitTermination()
    assert q.exception() is None
    got = {r["window_start"]: r["posts"] for r in spark_rows(J.read_trend(spark, out))}
    from tootlens.plans import feed as QF

    batch = {r["window_start"]: r["posts"] for r in spark_rows(QF.post_trend(spark, sf_small))}
    assert set(got) <= set(batch)
    on_time = _on_time_posts(sf_small, sorted(os.listdir(live)), live)
    for k, n in batch.items():
        assert on_time.get(k, 0) <= got.get(k, 0) <= n, k
    # Closed windows are written once, and a read takes no other batch of open ones than the newest.
    closed = spark_rows(W.read_batches(spark, os.path.join(out, "closed")))
    assert closed and len({r["window_start"] for r in closed}) == len(closed)
    still_open = spark_rows(W.latest_snapshot(spark, os.path.join(out, "open"), "window_start timestamp, posts long"))
    assert len(closed) + len(still_open) == len(got)


def test_feed_publishers(spark, sf_small, scratch):
    import json

    staging = os.path.join(scratch, "staging")
    os.makedirs(staging)
    live = os.path.join(scratch, "feed")
    os.makedirs(live)
    for p in split_table(sf_small, "feed_events", staging, "seq", parts=2):
        os.link(p, os.path.join(live, os.path.basename(p)))
    feed = m.load(sf_small, "feed_events")

    out, ck = os.path.join(scratch, "rich"), os.path.join(scratch, "ck1")
    q = J.tracked_feed_to_rich_topic(read_table_stream(spark, live, FEED_EVENT, 1), "Science", out, ck, NOW)
    q.awaitTermination()
    assert q.exception() is None
    msgs = W.read_batches(spark, os.path.join(out, "messages")).collect()
    expected = {r["seq"]: r for r in m.tracked(feed)}
    assert {r["seq"] for r in msgs} == set(expected)
    for r in msgs:
        e = expected[r["seq"]]
        assert bytes(r["key"]) == e["id"].encode()
        obj = json.loads(r["value"])
        assert list(obj) == ["id", "created_at", "lang", "account_acct", "account_display_name", "reblog",
                             "sensitive", "tags", "content_text", "hashtag_tracked"]
        assert all(obj[k] == e[k] for k in obj)
    deleted = W.read_batches(spark, os.path.join(out, "deleted")).count()
    assert deleted == sum(1 for r in feed if r["event"] == "delete")

    out2, ck2 = os.path.join(scratch, "compact"), os.path.join(scratch, "ck2")
    q = J.public_feed_to_compact_topic(read_table_stream(spark, live, FEED_EVENT, 1), out2, ck2, NOW)
    q.awaitTermination()
    assert q.exception() is None
    msgs = W.read_batches(spark, os.path.join(out2, "messages")).collect()
    expected = {r["seq"]: r for r in m.compact(feed)}
    assert {r["seq"] for r in msgs} == set(expected)
    for r in msgs:
        assert r["key"] is None
        assert r["value"].isascii()
        obj = json.loads(r["value"])
        assert list(obj) == ["user", "content", "hashtags", "timestamp"]
        assert all(obj[k] == expected[r["seq"]][k] for k in obj)


def test_dashboard_streams(spark, sf_small, scratch):
    from tootlens.schemas import PROCESSED_MESSAGE

    staging = os.path.join(scratch, "staging")
    os.makedirs(staging)
    live = os.path.join(scratch, "processed")
    os.makedirs(live)
    parts = split_table(sf_small, "processed_messages", staging, "offset")
    for p in parts[:2]:
        os.link(p, os.path.join(live, os.path.basename(p)))

    def run(job, out, ck):
        q = job(read_table_stream(spark, live, PROCESSED_MESSAGE, 1), out, ck, trigger=NOW)
        q.awaitTermination()
        assert q.exception() is None

    top_out, top_ck = os.path.join(scratch, "top"), os.path.join(scratch, "ck1")
    rows_out, rows_ck = os.path.join(scratch, "rows"), os.path.join(scratch, "ck2")
    run(J.dashboard_top_hashtags_stream, top_out, top_ck)
    run(J.dashboard_latest_rows_stream, rows_out, rows_ck)
    os.link(parts[2], os.path.join(live, os.path.basename(parts[2])))
    run(J.dashboard_top_hashtags_stream, top_out, top_ck)
    run(J.dashboard_latest_rows_stream, rows_out, rows_ck)
    top = spark_rows(W.latest_snapshot(spark, top_out, J.DASHBOARD_TOP).select("rank", "Hashtag", "Count"))
    assert_same_rows(top, spark_rows(QT.dashboard_top_hashtags(spark, sf_small)))
    ids = W.snapshot_ids(spark, rows_out)
    rows = spark_rows(spark.read.parquet(W.snapshot_file(spark, rows_out, ids[-1])))
    assert_same_rows(rows, spark_rows(QT.dashboard_latest_rows(spark, sf_small)))


def test_console_paths_run(spark, sf_small, scratch, capsys):
    from tootlens.sources.tables import table_path

    lexicon = read_table(spark, sf_small, "lexicon")
    src = read_table_stream(spark, table_path(sf_small, "topic_messages"), TOPIC_MESSAGE)
    out, ck = os.path.join(scratch, "reports"), os.path.join(scratch, "ck1")
    q = J.rich_sentiment_reports(src, lexicon, out, ck, print_lines=True, trigger=NOW)
    q.awaitTermination()
    assert q.exception() is None
    assert capsys.readouterr().out == ""
    q = J.print_lower_tags(read_table_stream(spark, table_path(sf_small, "topic_messages"), TOPIC_MESSAGE),
                           os.path.join(scratch, "ck2"), trigger=NOW)
    q.awaitTermination()
    assert q.exception() is None


def test_rich_reports_stream_restart(spark, sf_small, topic_parts, scratch):
    parts, live = topic_parts
    out, ck = os.path.join(scratch, "out"), os.path.join(scratch, "ck")
    lexicon = read_table(spark, sf_small, "lexicon")
    run_in_two_legs(spark, parts, live, lambda s: J.rich_sentiment_reports(s, lexicon, out, ck, trigger=NOW))
    got = spark_rows(W.read_batches(spark, out).select("offset", "label", "report"))
    expected = spark_rows(QS.rich_sentiment_report_batch(spark, sf_small).select("offset", "label", "report"))
    assert_same_rows(got, expected)


def test_replayed_batch_attempts_keep_the_newest(spark, scratch):
    root = os.path.join(scratch, "snaps")
    schema = "n long"
    W.write_snapshot(spark.createDataFrame([(1,)], schema), root, 0)
    W.write_snapshot(spark.createDataFrame([(2,)], schema), root, 1)
    W.write_snapshot(spark.createDataFrame([(3,)], schema), root, 1)
    assert W.snapshot_ids(spark, root) == [0, 1]
    assert [r["n"] for r in W.read_snapshot(spark, root, 1, schema).collect()] == [3]
    assert sorted(r["n"] for r in W.read_batches(spark, root).collect()) == [1, 3]
    assert len(os.listdir(W.snapshot_path(root, 1))) == 2


def test_stream_query_over_several_micro_batches(spark, sf_small, scratch):
    from tootlens.plans import streams as ST

    data = os.path.join(scratch, "data")
    table = os.path.join(data, "topic_messages.parquet")
    os.makedirs(table)
    split_table(sf_small, "topic_messages", table, "offset", parts=3)
    got = spark_rows(ST.stream_top_hashtags(spark, data, max_files_per_trigger=1))
    assert_same_rows(got, spark_rows(QT.top_hashtags(spark, data)))
    assert_same_rows(got, spark_rows(QT.top_hashtags(spark, sf_small)))


def _first_copies(rows, horizon):
    """Offsets that must be published, and those that must not."""
    first, never = {}, set()
    for r in sorted(rows, key=lambda r: r["offset"]):
        if m.parse_object(r["value"]) is None:
            never.add(r["offset"])
        elif r["value"] not in first:
            first[r["value"]] = r
        elif r["timestamp"] - first[r["value"]]["timestamp"] <= horizon:
            never.add(r["offset"])
    return {r["offset"] for r in first.values()}, never


@pytest.mark.parametrize("files", [None, 1])
def test_posts_are_published_once(spark, sf_small, scratch, files, monkeypatch):
    from datetime import timedelta

    from tootlens.plans import streams as ST

    monkeypatch.setattr(J, "COMPACTED", 2)
    data = os.path.join(scratch, "data")
    table = os.path.join(data, "topic_messages.parquet")
    os.makedirs(table)
    split_table(sf_small, "topic_messages", table, "offset", parts=5)
    rows = m.load(sf_small, "topic_messages")
    base = os.path.join(scratch, "base")
    for _ in range(2):  # the second run finds nothing new
        got = ST.publish_posts_once(spark, data, max_files_per_trigger=files, base=base).collect()
        must, never = _first_copies(rows, timedelta(days=7))
        offsets = [r["offset"] for r in got]
        assert len(offsets) == len(set(offsets)) and must <= set(offsets) and not never & set(offsets)
    by_offset = {r["offset"]: r for r in rows}
    assert all((r["key"], r["value"]) == (by_offset[r["offset"]]["key"], by_offset[r["offset"]]["value"]) for r in got)


def test_rows_are_printed_where_they_are(spark, scratch):
    df = spark.range(20).selectExpr("id", "nullif(id, 3) AS n").repartition(4)
    W.print_rows(df, lambda: open(os.path.join(scratch, "log"), "a"))
    with open(os.path.join(scratch, "log")) as file:
        assert sorted(file.read().splitlines()) == sorted(f'{{"id":{i},"n":{"null" if i == 3 else i}}}' for i in range(20))
