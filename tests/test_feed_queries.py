"""Feed queries against the plain-Python model on the small and odd tables."""

import pytest

from tests import model as m
from tests.compare import assert_same_rows, model_rows, spark_rows
from tootlens.plans import feed as Q

DIRS = ["sf_small", "odd_dir"]


@pytest.fixture(params=DIRS)
def data_dir(request):
    return request.getfixturevalue(request.param)


def per_status(data_dir, fn):
    return [dict(seq=r["seq"], **fn(r["status"])) for r in m.statuses(m.load(data_dir, "feed_events"))]


def test_strip_tags(spark, data_dir):
    expected = per_status(data_dir, lambda s: {"text": m.strip_tags(s["content"])})
    assert_same_rows(spark_rows(Q.strip_tags(spark, data_dir)), model_rows(expected, ["seq", "text"]))


def test_html_to_text(spark, data_dir):
    expected = per_status(data_dir, lambda s: {"text": m.html_to_text(s["content"])})
    assert_same_rows(spark_rows(Q.html_to_text(spark, data_dir)), model_rows(expected, ["seq", "text"]))


def test_tag_names(spark, data_dir):
    expected = per_status(data_dir, lambda s: {"tags": m.tag_names(s["tags"])})
    assert_same_rows(spark_rows(Q.tag_names(spark, data_dir)), model_rows(expected, ["seq", "tags"]))


def test_normalize_language(spark, data_dir):
    expected = per_status(data_dir, lambda s: {"lang": (s["language"] or "").lower()})
    assert_same_rows(spark_rows(Q.normalize_language(spark, data_dir)), model_rows(expected, ["seq", "lang"]))


def test_status_flags(spark, data_dir):
    import re

    expected = per_status(
        data_dir,
        lambda s: {
            "reblog": s["reblog"] is not None and re.sub(r"\s", "", s["reblog"]) != "{}",
            "sensitive": bool(s["sensitive"]),
        },
    )
    assert_same_rows(spark_rows(Q.status_flags(spark, data_dir)), model_rows(expected, ["seq", "reblog", "sensitive"]))


def test_account_fields(spark, data_dir):
    def f(s):
        a = s["account"] or {}
        return {"acct": a.get("acct"), "username": a.get("username"), "display_name": a.get("display_name")}

    expected = per_status(data_dir, f)
    cols = ["seq", "acct", "username", "display_name"]
    assert_same_rows(spark_rows(Q.account_fields(spark, data_dir)), model_rows(expected, cols))


def test_message_key(spark, data_dir):
    expected = per_status(data_dir, lambda s: {"key": None if s["id"] is None else s["id"].encode("utf-8")})
    assert_same_rows(spark_rows(Q.message_key(spark, data_dir)), model_rows(expected, ["seq", "key"]))


def test_render_timestamp(spark, data_dir):
    expected = per_status(
        data_dir,
        lambda s: {"rich_time": m.rich_time(s["created_at"]), "compact_time": m.compact_time(s["created_at"])},
    )
    cols = ["seq", "rich_time", "compact_time"]
    assert_same_rows(spark_rows(Q.render_timestamp(spark, data_dir)), model_rows(expected, cols))


def test_preview(spark, data_dir):
    expected = per_status(data_dir, lambda s: {"preview": m.preview(m.html_to_text(s["content"]), 80)})
    assert_same_rows(spark_rows(Q.preview(spark, data_dir)), model_rows(expected, ["seq", "preview"]))


def test_display_text(spark, data_dir):
    expected = per_status(data_dir, lambda s: {"text": m.display_text(s["content"])})
    assert_same_rows(spark_rows(Q.display_text(spark, data_dir)), model_rows(expected, ["seq", "text"]))


RICH_COLS = [
    "seq", "id", "created_at", "lang", "account_acct", "account_display_name", "reblog", "sensitive", "tags",
    "content_text", "hashtag_tracked",
]


def test_normalize_statuses(spark, data_dir):
    expected = m.normalize_statuses(m.load(data_dir, "feed_events"))
    assert_same_rows(spark_rows(Q.normalize_statuses(spark, data_dir)), model_rows(expected, RICH_COLS))


def test_tracked_feed_to_rich_topic(spark, data_dir):
    expected = m.tracked(m.load(data_dir, "feed_events"))
    assert_same_rows(spark_rows(Q.tracked_feed_to_rich_topic(spark, data_dir)), model_rows(expected, RICH_COLS))


def test_reject_and_normalize_partition_updates(spark, data_dir):
    feed = m.load(data_dir, "feed_events")
    expected = [
        {"seq": r["seq"], "reason": m.reject_reason(r["status"])}
        for r in feed
        if r["event"] == "update" and m.reject_reason(r["status"]) is not None
    ]
    rejected = spark_rows(Q.reject_bad_statuses(spark, data_dir))
    assert_same_rows(rejected, model_rows(expected, ["seq", "reason"]))
    kept = {r["seq"] for r in spark_rows(Q.normalize_statuses(spark, data_dir))}
    updates = {r["seq"] for r in feed if r["event"] == "update"}
    assert kept | {r["seq"] for r in rejected} == updates
    assert not kept & {r["seq"] for r in rejected}


def test_public_feed_to_compact_topic(spark, data_dir):
    expected = m.compact(m.load(data_dir, "feed_events"))
    cols = ["seq", "user", "content", "hashtags", "timestamp"]
    assert_same_rows(spark_rows(Q.public_feed_to_compact_topic(spark, data_dir)), model_rows(expected, cols))


def test_route_feed_events(spark, data_dir):
    feed = m.load(data_dir, "feed_events")
    route = {"update": "downstream", "delete": "deleted"}
    expected = [
        {
            "seq": r["seq"],
            "event": r["event"],
            "route": route.get(r["event"], "ignored"),
            "deleted_id": r["deleted_id"] if r["event"] == "delete" else None,
        }
        for r in feed
    ]
    assert_same_rows(spark_rows(Q.route_feed_events(spark, data_dir)), expected)


def test_with_hashtags(spark, data_dir):
    feed = m.load(data_dir, "feed_events")
    expected = [
        {"seq": r["seq"], "id": (r["status"] or {}).get("id"), "n_tags": len(r["status"]["tags"])}
        for r in feed
        if r["event"] == "update" and r["status"] is not None and r["status"]["tags"]
    ]
    assert_same_rows(spark_rows(Q.with_hashtags(spark, data_dir)), expected)


@pytest.mark.parametrize("tag", ["Science", "science", "SCIENCE"])
def test_track_hashtag_ignores_case(spark, sf_small, tag):
    feed = m.load(sf_small, "feed_events")
    expected = [
        {"seq": r["seq"], "id": r["status"]["id"], "tags": m.tag_names(r["status"]["tags"])}
        for r in feed
        if r["event"] == "update" and m.has_tag(r["status"], tag)
    ]
    assert expected
    assert_same_rows(spark_rows(Q.track_hashtag(spark, sf_small, tag)), model_rows(expected, ["seq", "id", "tags"]))


def test_recent_posts_for_tag(spark, data_dir):
    feed = m.load(data_dir, "feed_events")
    latest = {}
    for r in feed:
        s = r["status"]
        if r["event"] in ("update", "status.update") and s is not None and s["id"] is not None:
            if s["id"] not in latest or r["seq"] > latest[s["id"]]["seq"]:
                latest[s["id"]] = r
    posts = [r for r in latest.values() if m.has_tag(r["status"], "Science")]
    far_past = -1e30

    def key(r):
        d = m.parse_instant(r["status"]["created_at"])
        return (d is None, -(d.timestamp() if d else far_past), -r["seq"])

    posts.sort(key=key)
    expected = [
        {"rank": i + 1, "id": r["status"]["id"], "created_at": r["status"]["created_at"], "content": r["status"]["content"]}
        for i, r in enumerate(posts[:40])
    ]
    assert_same_rows(spark_rows(Q.recent_posts_for_tag(spark, data_dir)), expected)


def test_latest_post(spark, data_dir):
    st = m.statuses(m.load(data_dir, "feed_events"))
    last = max(st, key=lambda r: r["seq"])
    expected = [{"seq": last["seq"], "preview": m.preview(m.display_text(last["status"]["content"]), 200)}]
    assert_same_rows(spark_rows(Q.latest_post(spark, data_dir)), expected)


def test_post_trend(spark, data_dir):
    from datetime import timedelta

    counts = {}
    for r in m.statuses(m.load(data_dir, "feed_events")):
        d = m.parse_instant(r["status"]["created_at"])
        if d is not None:
            h = m.hour_start(d)
            counts[h] = counts.get(h, 0) + 1
    expected = [
        {"window_start": h, "window_end": h + timedelta(hours=1), "posts": c} for h, c in counts.items()
    ]
    assert_same_rows(spark_rows(Q.post_trend(spark, data_dir)), model_rows(expected, ["window_start", "window_end", "posts"]))


def test_deletion_log_and_skips(spark, data_dir):
    feed = m.load(data_dir, "feed_events")
    dels = [{"seq": r["seq"], "received_at": r["received_at"], "deleted_id": r["deleted_id"]} for r in feed if r["event"] == "delete"]
    assert_same_rows(spark_rows(Q.deletion_log(spark, data_dir)), model_rows(dels, ["seq", "received_at", "deleted_id"]))
    kept = {r["seq"] for r in m.compact(feed)}
    skipped = {r["seq"] for r in spark_rows(Q.skipped_compact_statuses(spark, data_dir))}
    assert skipped == {r["seq"] for r in feed if r["event"] == "update"} - kept


def test_account_top_hashtags(spark, sf_small):
    from collections import Counter

    from tootlens.plans import feed
    from tootlens.sources.tables import FEED, read_table

    uses, first = Counter(), {}
    for r in read_table(spark, sf_small, FEED).where("event = 'update' and status is not null").orderBy("seq").collect():
        status = r["status"]
        if status["account"] is None or not status["tags"] or None in status["tags"] or status["account"]["acct"] is None:
            continue
        for pos, tag in enumerate(status["tags"]):
            if tag["name"] is not None:
                key = (status["account"]["acct"], tag["name"])
                uses[key] += 1
                first.setdefault(key, (r["seq"], pos))
    expected = []
    for acct in {a for a, _ in uses}:
        own = sorted((k for k in uses if k[0] == acct), key=lambda k: (-uses[k], first[k]))[:10]
        expected += [(acct, i + 1, k[1], uses[k]) for i, k in enumerate(own)]
    assert sorted(map(tuple, feed.account_top_hashtags(spark, sf_small).collect())) == sorted(expected)
