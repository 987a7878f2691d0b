"""Topic queries against the plain-Python model on the small and odd tables."""

import json
from datetime import timedelta

import pytest

from tests import model as m
from tests.compare import assert_same_rows, model_rows, spark_rows
from tootlens.plans import topic as Q

DIRS = ["sf_small", "odd_dir"]
TAGGED_COLS = ["offset", "tag_pos", "user", "content", "hashtags", "timestamp", "hashtag"]


@pytest.fixture(params=DIRS)
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_decode_messages(spark, data_dir):
    expected = [dict(offset=t["offset"], **m.decode_compact(t["value"])) for t in m.load(data_dir, "topic_messages")]
    cols = ["offset", "user", "content", "hashtags", "timestamp"]
    assert_same_rows(spark_rows(Q.decode_messages(spark, data_dir)), model_rows(expected, cols))


def test_decode_rich_messages(spark, data_dir):
    def dec(t):
        o = m.parse_object(t["value"]) or {}
        tags = o.get("tags")
        out = {
            "offset": t["offset"],
            "message_key": None if t["key"] is None else t["key"].decode("utf-8"),
            "reblog": o.get("reblog") if isinstance(o.get("reblog"), bool) else None,
            "sensitive": o.get("sensitive") if isinstance(o.get("sensitive"), bool) else None,
            "tags": [None if e is None else m._text_field(e) for e in tags] if isinstance(tags, list) else None,
        }
        for f in ["id", "created_at", "lang", "account_acct", "account_display_name", "content_text", "hashtag_tracked"]:
            out[f] = m._text_field(o.get(f))
        return out

    expected = [dec(t) for t in m.load(data_dir, "topic_messages")]
    assert_same_rows(spark_rows(Q.decode_rich_messages(spark, data_dir)), model_rows(expected, list(expected[0])))


def test_undecodable_messages(spark, data_dir):
    expected = [
        {"offset": t["offset"], "reason": m.undecodable_reason(t["value"])}
        for t in m.load(data_dir, "topic_messages")
        if m.undecodable_reason(t["value"]) is not None
    ]
    assert {r["reason"] for r in expected} >= {"null", "empty", "malformed", "not_object"}
    assert_same_rows(spark_rows(Q.undecodable_messages(spark, data_dir)), expected)


def test_message_shape_counts(spark, data_dir):
    shapes = {}
    for t in m.load(data_dir, "topic_messages"):
        o = m.parse_object(t["value"])
        s = "undecodable" if o is None else "rich" if "content_text" in o else "compact" if "hashtags" in o else "other"
        shapes[s] = shapes.get(s, 0) + 1
    expected = [{"shape": k, "count": v} for k, v in shapes.items()]
    assert_same_rows(spark_rows(Q.message_shape_counts(spark, data_dir)), expected)


def test_complete_rows(spark, data_dir):
    expected = []
    for t in m.load(data_dir, "processed_messages"):
        o = m.parse_object(t["value"])
        if o is not None and all(k in o for k in ("user", "content", "hashtag", "timestamp")):
            expected.append({"offset": t["offset"], "n_keys": len(o)})
    assert_same_rows(spark_rows(Q.complete_rows(spark, data_dir)), expected)


def test_encode_messages_round_trip(spark, data_dir):
    rows = {(r["offset"], r["tag_pos"]): r for r in m.tagged_rows(m.load(data_dir, "topic_messages"))}
    got = spark_rows(Q.encode_messages(spark, data_dir))
    assert len(got) == len(rows)
    for g in got:
        r = rows[(g["offset"], g["tag_pos"])]
        obj = json.loads(g["value"])
        keys = [k for k in ["user", "content", "hashtags", "timestamp", "hashtag"] if r[k] is not None]
        assert list(obj) == keys
        for k in keys:
            assert obj[k] == r[k]


def test_hashtag_counts(spark, data_dir):
    rows = [r for r in m.tagged_rows(m.load(data_dir, "topic_messages")) if r["hashtag"] is not None]
    agg = m.counts_first(rows, lambda r: r["hashtag"])
    expected = [
        {"hashtag": k, "count": c, "first_offset": f[0], "first_pos": f[1]} for k, (c, f) in agg.items()
    ]
    assert_same_rows(spark_rows(Q.hashtag_counts(spark, data_dir)), expected)


def test_top_hashtags(spark, data_dir):
    rows = [r for r in m.tagged_rows(m.load(data_dir, "topic_messages")) if r["hashtag"] is not None]
    expected = [{"rank": a, "Hashtag": b, "Count": c} for a, b, c in m.top_k(m.counts_first(rows, lambda r: r["hashtag"]), 10)]
    assert_same_rows(spark_rows(Q.top_hashtags(spark, data_dir)), expected)


def test_top_hashtags_lower(spark, data_dir):
    rows = [r for r in m.tagged_rows(m.load(data_dir, "topic_messages")) if r["hashtag"] is not None]
    agg = m.counts_first(rows, lambda r: r["hashtag"].lower())
    expected = [{"rank": a, "hashtag": b, "count": c} for a, b, c in m.top_k(agg, 10)]
    assert_same_rows(spark_rows(Q.top_hashtags_lower(spark, data_dir)), expected)


def test_distinct_hashtags(spark, data_dir):
    tags = {r["hashtag"] for r in m.tagged_rows(m.load(data_dir, "topic_messages")) if r["hashtag"] is not None}
    expected = [{"n_exact": len(tags), "n_lower": len({t.lower() for t in tags})}]
    assert_same_rows(spark_rows(Q.distinct_hashtags(spark, data_dir)), expected)


def test_approx_distinct_within_five_percent(spark, data_dir):
    tags = {r["hashtag"] for r in m.tagged_rows(m.load(data_dir, "topic_messages")) if r["hashtag"] is not None}
    got = spark_rows(Q.approx_distinct_hashtags(spark, data_dir))[0]["n_distinct"]
    assert abs(got - len(tags)) <= 0.05 * len(tags)


def test_approx_top_hashtags_bounds(spark, data_dir):
    rows = [r for r in m.tagged_rows(m.load(data_dir, "topic_messages")) if r["hashtag"] is not None]
    exact = {k: c for k, (c, _) in m.counts_first(rows, lambda r: r["hashtag"]).items()}
    n = len(rows)
    got = spark_rows(Q.approx_top_hashtags(spark, data_dir))
    assert [g["rank"] for g in got] == list(range(1, len(got) + 1))
    assert len(got) == min(10, len(exact))
    tenth = sorted(exact.values(), reverse=True)[min(10, len(exact)) - 1]
    for g in got:
        assert abs(g["count"] - exact[g["hashtag"]]) <= 0.001 * n
        assert exact[g["hashtag"]] >= tenth - 0.002 * n
    present = {g["hashtag"] for g in got}
    for k, c in exact.items():
        if c > tenth + 0.002 * n:
            assert k in present


def test_latest_rows(spark, data_dir):
    rows = sorted(m.tagged_rows(m.load(data_dir, "topic_messages")), key=lambda r: (r["offset"], r["tag_pos"]))[-20:]
    expected = [dict(rank=i + 1, **{c: r[c] for c in TAGGED_COLS}) for i, r in enumerate(rows)]
    assert_same_rows(spark_rows(Q.latest_rows(spark, data_dir)), model_rows(expected, ["rank"] + TAGGED_COLS))


def _timed(data_dir):
    out = []
    for r in m.tagged_rows(m.load(data_dir, "topic_messages")):
        d = m.parse_datetime(r["timestamp"])
        if r["hashtag"] is not None and d is not None:
            out.append((r, d))
    return out


def test_hashtag_trend(spark, data_dir):
    counts = {}
    for r, d in _timed(data_dir):
        k = (m.hour_start(d), r["hashtag"])
        counts[k] = counts.get(k, 0) + 1
    expected = [
        {"window_start": h, "window_end": h + timedelta(hours=1), "hashtag": t, "count": c}
        for (h, t), c in counts.items()
    ]
    got = spark_rows(Q.hashtag_trend(spark, data_dir))
    assert_same_rows(got, model_rows(expected, ["window_start", "window_end", "hashtag", "count"]))


def test_top_hashtags_per_window(spark, data_dir):
    per_day = {}
    for r, d in _timed(data_dir):
        day = m.day_start(d)
        per_day.setdefault(day, []).append(r)
    expected = []
    for day, rows in per_day.items():
        for rank, name, c in m.top_k(m.counts_first(rows, lambda r: r["hashtag"]), 5):
            expected.append({"window_start": day, "rank": rank, "hashtag": name, "count": c})
    got = spark_rows(Q.top_hashtags_per_window(spark, data_dir))
    assert_same_rows(got, model_rows(expected, ["window_start", "rank", "hashtag", "count"]))


def _dashboard(data_dir):
    out = []
    for t in m.load(data_dir, "processed_messages"):
        o = m.parse_object(t["value"])
        if o is not None and all(k in o for k in ("user", "content", "hashtag", "timestamp")):
            h = o.get("hashtags")
            out.append(
                {
                    "offset": t["offset"],
                    "user": m._text_field(o["user"]),
                    "content": m._text_field(o["content"]),
                    "hashtags": [None if e is None else m._text_field(e) for e in h] if isinstance(h, list) else None,
                    "timestamp": m._text_field(o["timestamp"]),
                    "hashtag": m._text_field(o["hashtag"]),
                }
            )
    return out


def test_dashboard_top_hashtags(spark, data_dir):
    rows = _dashboard(data_dir)
    agg = {}
    for r in rows:
        c, f = agg.get(r["hashtag"], (0, r["offset"]))
        agg[r["hashtag"]] = (c + 1, min(f, r["offset"]))
    top = sorted(agg.items(), key=lambda kv: (-kv[1][0], kv[1][1]))[:10]
    expected = [{"rank": i + 1, "Hashtag": k, "Count": c} for i, (k, (c, _)) in enumerate(top)]
    assert_same_rows(spark_rows(Q.dashboard_top_hashtags(spark, data_dir)), expected)


def test_dashboard_latest_rows(spark, data_dir):
    rows = sorted(_dashboard(data_dir), key=lambda r: r["offset"])[-20:]
    expected = [dict(rank=i + 1, **r) for i, r in enumerate(rows)]
    cols = ["rank", "offset", "user", "content", "hashtags", "timestamp", "hashtag"]
    assert_same_rows(spark_rows(Q.dashboard_latest_rows(spark, data_dir)), model_rows(expected, cols))


def test_dashboard_latest_post(spark, data_dir):
    objs = [(t["offset"], m.parse_object(t["value"])) for t in m.load(data_dir, "topic_messages")]
    off, o = max(((a, b) for a, b in objs if b is not None), key=lambda x: x[0])
    expected = [{"offset": off, "preview": m.preview(m.display_text(m._text_field(o.get("content"))), 200)}]
    assert_same_rows(spark_rows(Q.dashboard_latest_post(spark, data_dir)), expected)
