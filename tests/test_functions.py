"""Worked cases for the column functions and small operators."""

import json

import pytest
from pyspark.sql import functions as F

from tootlens.functions import html as H
from tootlens.functions import messages as M
from tootlens.functions import records as R
from tootlens.operators import feed as FD
from tootlens.operators import hashtags as HT
from tootlens.operators import messages as MS
from tootlens.schemas import FEED_EVENT, PROCESSED_MESSAGE, TOPIC_MESSAGE

HTML_CASES = [
    ("<p>one</p><p>two</p>", "onetwo", "one two"),
    ("a < b and c > d", "a  d", "a < b and c > d"),
    ("&amp;<br/>", "&amp;", "&"),
    ("I <3 u", "I <3 u", "I <3 u"),
    ('<a t="1>2">x</a>', '2">x', "x"),
    ("<p></p>", "", ""),
    ("<p>Very good &amp; clear</p><p>#<span>Science</span></p>", "Very good &amp; clear#Science", "Very good & clear # Science"),
    ("<script>var a='<p>';</script>x<!-- c -->y<STYLE>p{}</STYLE>z", "var a='';xyp{}z", "x y z"),
    ("<p>&nbsp; spaced &#39;out&#39; </p>", "&nbsp; spaced &#39;out&#39; ", "spaced 'out'"),
    ("", "", ""),
]


def one(spark, expr, value, ddl="s string"):
    return spark.createDataFrame([(value,)], ddl).select(expr.alias("r")).first()["r"]


@pytest.mark.parametrize("html,stripped,text", HTML_CASES)
def test_html_cleaners(spark, html, stripped, text):
    assert one(spark, H.strip_tags("s"), html) == stripped
    assert one(spark, H.html_to_text("s"), html) == text


def test_null_content(spark):
    assert one(spark, H.strip_tags("s"), None) is None
    assert one(spark, H.html_to_text("s"), None) == ""
    assert one(spark, H.display_text("s"), None) == "[No text]"
    assert one(spark, H.display_text("s"), "") == "[No text]"
    assert one(spark, H.display_text("s"), "<p></p>") == ""
    assert one(spark, H.display_text("s"), " ") == " "
    assert one(spark, H.preview("s", 80), "hi") == "hi..."
    assert one(spark, H.preview("s", 80), None) == "..."
    assert one(spark, H.preview("s", 2), "😀😀😀") == "😀😀..."


@pytest.mark.parametrize(
    "created,rich,compact",
    [
        ("2024-01-01T09:30:00.250Z", "2024-01-01 09:30:00.250000+00:00", "2024-01-01T09:30:00.250000+00:00"),
        ("2026-03-05T10:22:31Z", "2026-03-05 10:22:31+00:00", "2026-03-05T10:22:31+00:00"),
        ("2026-03-05", "2026-03-05 00:00:00+00:00", "2026-03-05T00:00:00+00:00"),
        ("2026-03-05T10:22:31.5+02:00", "2026-03-05 08:22:31.500000+00:00", "2026-03-05T08:22:31.500000+00:00"),
        ("2026-03-05T01:00:00-0130", "2026-03-05 02:30:00+00:00", "2026-03-05T02:30:00+00:00"),
        ("2026-03-05T10:22:31.123456789Z", "2026-03-05 10:22:31.123456+00:00", "2026-03-05T10:22:31.123456+00:00"),
        ("2026-03-05T10:22:31", "None", None),
        ("yesterday", "None", None),
        (None, "None", None),
    ],
)
def test_render_timestamp(spark, created, rich, compact):
    assert one(spark, R.rich_time("s"), created) == rich
    assert one(spark, R.compact_time("s"), created) == compact


def test_time_parsing_ignores_session_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        assert one(spark, R.rich_time("s"), "2026-03-05T10:22:31Z") == "2026-03-05 10:22:31+00:00"
        assert one(spark, R.compact_time("s"), "2026-03-05") == "2026-03-05T00:00:00+00:00"
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert one(spark, R.parse_datetime("s"), "2026-03-05") is None


def test_record_fields(spark):
    assert one(spark, R.normalize_language("s"), "pt-BR") == "pt-br"
    assert one(spark, R.normalize_language("s"), None) == ""
    assert one(spark, R.reblog_flag("s"), " { } ") is False
    assert one(spark, R.reblog_flag("s"), '{"id":"1"}') is True
    assert one(spark, R.reblog_flag("s"), None) is False
    assert bytes(one(spark, R.message_key("s"), "101")) == b"101"


def topic(spark, values):
    rows = [(i, 0, None, None, None if v is None else v.encode()) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, TOPIC_MESSAGE)


def test_decode_edge_cases(spark):
    values = [
        '{"user":"a","hashtags":["X",null,"X"],"z":1}',
        "{bad",
        "null",
        '[{"user":"a"}]',
        "",
        None,
        '{"user":7,"content":{"k":1},"hashtags":["a"]}',
        '{"user":"a","hashtags":"x","timestamp":"t"}',
        '{"id":"1","tags":["a"]}',
        '{"user":"a","hashtags":["z"]} trailing',
    ]
    t = topic(spark, values)
    decoded = {r["offset"]: r for r in MS.decode_messages(t).collect()}
    assert decoded[0]["hashtags"] == ["X", None, "X"] and decoded[0]["user"] == "a"
    for i in (1, 2, 3, 4, 5, 8, 9):
        assert all(decoded[i][c] is None for c in ("user", "content", "hashtags", "timestamp")), i
    assert decoded[6]["user"] == "7" and decoded[6]["content"] == '{"k":1}'
    assert decoded[7]["hashtags"] is None and decoded[7]["timestamp"] == "t"
    tagged = MS.topic_tagged_rows(t).collect()
    assert sorted((r["offset"], r["tag_pos"]) for r in tagged) == [(0, 0), (0, 1), (0, 2), (6, 0)]
    encoded = {(r["offset"], r["tag_pos"]): json.loads(r["value"]) for r in MS.encode_tagged(MS.topic_tagged_rows(t)).collect()}
    assert "hashtag" not in encoded[(0, 1)] and encoded[(0, 1)]["hashtags"] == ["X", None, "X"]
    reasons = {r["offset"]: r["reason"] for r in MS.undecodable_messages(t).collect()}
    assert reasons == {1: "malformed", 2: "not_object", 3: "not_object", 4: "empty", 5: "null", 9: "malformed"}


def test_ties_go_to_first_seen(spark):
    values = [json.dumps({"hashtags": h}) for h in (["b"], ["a"], ["a"], ["b"], ["A"])]
    top = [(r["Hashtag"], r["Count"]) for r in HT.top_hashtags(MS.topic_tagged_rows(topic(spark, values))).orderBy("rank").collect()]
    assert top == [("b", 2), ("a", 2), ("A", 1)]
    lower = [(r["hashtag"], r["count"]) for r in HT.top_hashtags_lower(MS.topic_tagged_rows(topic(spark, values))).orderBy("rank").collect()]
    assert lower == [("b", 2), ("a", 3)] or lower == [("a", 3), ("b", 2)]
    assert lower[0] == ("a", 3)


def test_latest_rows_fill_slots_per_tag(spark):
    values = [json.dumps({"user": f"u{i}", "hashtags": [f"t{i}a", f"t{i}b", f"t{i}c"]}) for i in range(7)]
    rows = HT.latest_rows(MS.topic_tagged_rows(topic(spark, values))).orderBy("rank").collect()
    assert len(rows) == 20
    assert (rows[0]["offset"], rows[0]["tag_pos"]) == (0, 1)
    assert (rows[-1]["offset"], rows[-1]["tag_pos"]) == (6, 2)


def test_complete_rows_presence(spark):
    vals = [
        '{"user":"a","content":null,"hashtag":"x","timestamp":"t"}',
        '{"user":"a","hashtag":"x","timestamp":"t"}',
        '{"user":"a","content":"","hashtag":null,"timestamp":"t","hashtags":["x"]}',
        "[1]",
    ]
    df = spark.createDataFrame([(i, None, None, v.encode()) for i, v in enumerate(vals)], PROCESSED_MESSAGE)
    assert {(r["offset"], r["n_keys"]) for r in MS.complete_rows(df).collect()} == {(0, 4), (2, 5)}


def status(i, **kw):
    # A made-up post for the test.
    s = {"id": str(i), "created_at": "2026-03-05T10:00:00Z", "language": "en",
         "account": {"acct": "a", "username": "a", "display_name": "A"}, "reblog": None, "sensitive": None,
         "visibility": "public", "tags": [{"name": "Science"}], "content": "<p>x</p>"}
    s.update(kw)
    return s


def test_feed_routing_and_rejects(spark):
    events = [
        (1, None, "update", status(101), None),
        (2, None, "update", status(None, id=None), None),
        (3, None, "update", status(103), None),
        (4, None, "delete", None, "101"),
        (5, None, "update", status(105, tags=[None]), None),
        (6, None, "status.update", status(103), None),
    ]
    feed = spark.createDataFrame(events, FEED_EVENT)
    assert [r["seq"] for r in FD.rich_records(feed, "Science").orderBy("seq").collect()] == [1, 3]
    assert {(r["seq"], r["reason"]) for r in FD.reject_bad_statuses(feed).collect()} == {(2, "null_id"), (5, "null_tag_element")}
    routes = {r["seq"]: r["route"] for r in FD.route_feed_events(feed).collect()}
    assert routes == {1: "downstream", 2: "downstream", 3: "downstream", 4: "deleted", 5: "downstream", 6: "ignored"}


@pytest.mark.parametrize(
    "value,reason",
    [("[1] x", "malformed"), ('"s"', "not_object"), ("123", "not_object"), ("true", "not_object"),
     (" \t\n", "empty"), ('{"a": 1}  ', None), ("\f", "malformed")],
)
def test_undecodable_reasons(spark, value, reason):
    got = MS.undecodable_messages(topic(spark, [value])).collect()
    assert (got[0]["reason"] if got else None) == reason


def computed(spark, value, column):
    from pyspark.sql import functions as F

    return spark.createDataFrame([(value,)], "v " + ("binary" if isinstance(value, bytes) else "string")).select(column(F.col("v"))).first()[0]


def test_entities_as_browsers_read_them(spark):
    import html

    from tootlens.functions.html import html_to_text

    for text in ["&lbrace;&bigstar;", "&#146;&#x80;", "fish &amp chips", "&notin;&notit;&nosuch;", "&#x1F600;&#0;&#99999999999;", "a&b & c&copy2"]:
        assert computed(spark, text, html_to_text) == html.unescape(text).strip()
    assert computed(spark, "<a title=it's>x</a>", html_to_text) == "x"


def test_only_one_complete_value_decodes(spark):
    """Message values made up for the test; most are malformed on purpose."""
    good = b'{"user":"a","hashtags":["x"]}'
    user = lambda v: M.decode_compact(M.value_text(v))["user"]
    assert computed(spark, good, user) == "a" and computed(spark, good, M.undecodable_reason) is None
    for bad in [b"{'user':'a'}", b'{"user":"\xff"}', good + b'{"user":"b"}', good + b" junk }", b'{"user":"a"', b"[1] [2]"]:
        assert computed(spark, bad, user) is None
        assert computed(spark, bad, M.undecodable_reason) == "malformed", bad
    for other in [b"[1]", b"null", b'"text"', b"12"]:
        assert computed(spark, other, M.undecodable_reason) == "not_object"


def test_times_do_not_depend_on_the_session_zcomputed(spark):
    from tootlens.functions.records import rich_time

    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            assert computed(spark, "2026-03-08T02:24:05.25Z", rich_time) == "2026-03-08 02:24:05.250000+00:00"
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


@pytest.mark.parametrize(
    "text",
    ['{"user":"a","hashtags":["x"]},"b":2', '{"user":"a"},"value":{"user":"z"}', '{"user":"a",}', "{'user':'a'}", '{"user":"a\tb"}', '{"user":"a"} x', "[1]"],
)
def test_only_whole_json_objects_are_decoded(spark, text):
    """Values that merely begin like a record (made up for this test) give nulls."""
    df = spark.createDataFrame([(text,)], "t string")
    row = df.select(M.decode_compact("t").alias("m"), M.is_object("t").alias("o"), M.undecodable_reason("t").alias("r")).first()
    assert (row["m"] is None or row["m"]["user"] is None) and row["o"] is False
    assert row["r"] == ("not_object" if text == "[1]" else "malformed")


def test_unclosed_markup_takes_linear_time(spark):
    """Ten times the unclosed comments (made up for this test) take far less than a hundred times as long."""
    import time

    def seconds(n):
        df = spark.createDataFrame([("<!-- a " * n + "b",)], "c string").select(H.html_to_text("c").alias("t"))
        start = time.perf_counter()
        assert df.first()["t"] == ("<!-- a " * n + "b")
        return time.perf_counter() - start

    seconds(10)
    assert seconds(40_000) < 25 * max(seconds(4_000), 0.1)


@pytest.mark.parametrize(
    "html, text",
    [("a<!-- x --> b <!-- c", "a b <!-- c"), ("a<!-- x --> b <!-- c <b>d</b>", "a b d"), ("a <b", "a <b"), ("<i>a</i> <b", "a <b"), ("<!--a--> > b", "> b")],
)
def test_unclosed_markup_is_text(spark, html, text):
    assert spark.createDataFrame([(html,)], "c string").select(H.html_to_text("c")).first()[0] == text
