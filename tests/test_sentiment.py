"""Sentiment scorers: worked cases with a small test lexicon, and every
sentiment query against the plain-Python model."""

import json

import pytest
from pyspark.sql import functions as F

from tests import model as m
from tests.compare import assert_close_rows, assert_same_rows, model_rows, spark_rows
from tootlens.functions import labels as L
from tootlens.operators import sentiment as S
from tootlens.plans import sentiment as Q
from tootlens.plans import streams as ST

# Invented weights, exact in binary so sums do not depend on order.
TEST_LEXICON = [
    ("good", "term", 0.5, 0.5, None, 2.0),
    ("bad", "term", -0.5, 0.75, None, -2.0),
    ("great", "term", 0.75, 0.75, None, 3.0),
    ("awful", "term", -1.0, 1.0, None, -3.0),
    ("fine", "term", 0.0625, 0.5, None, 0.25),
    ("meh", "term", -0.0625, 0.25, None, -0.25),
    ("best", "term", 1.0, 0.25, None, 3.0),
    ("stupid", "term", -0.75, 1.0, None, -2.5),
    ("very", "modifier", None, None, 1.5, None),
    ("barely", "modifier", None, None, 0.5, None),
    ("not", "negator", None, None, None, None),
    ("never", "negator", None, None, None, None),
]

# text, polarity, subjectivity, banded, sign, compound, neu
CASES = [
    (None, 0.0, 0.0, "neutral", "neutral", 0.0, 0.0),
    ("", 0.0, 0.0, "neutral", "neutral", 0.0, 0.0),
    ("plain", 0.0, 0.0, "neutral", "neutral", 0.0, 1.0),
    ("good", 0.5, 0.5, "positive", "positive", 0.4588, 0.0),
    ("very good", 0.75, 0.75, "positive", "positive", 0.5095, 0.2329),
    ("not good", -0.25, 0.5, "negative", "negative", -0.3570, 0.2874),
    ("not very good", -0.375, 0.75, "negative", "negative", -0.4013, 0.4258),
    ("very awful", -1.0, 1.0, "negative", "negative", -0.6478, 0.1889),
    ("good bad", 0.0, 0.625, "neutral", "neutral", 0.0, 0.0),
    ("fine", 0.0625, 0.5, "neutral", "positive", 0.0644, 0.0),
    ("meh", -0.0625, 0.25, "neutral", "negative", -0.0644, 0.0),
]


@pytest.fixture(scope="module")
def lexicon_df(spark):
    return spark.createDataFrame(TEST_LEXICON, "word string, kind string, polarity double, subjectivity double, intensity double, valence double")


@pytest.fixture(scope="module")
def cases_df(spark):
    return spark.createDataFrame([(i, c[0]) for i, c in enumerate(CASES)], "id int, text string")


def test_mean_and_valence_cases(spark, lexicon_df, cases_df):
    lex = S.Lexicon(lexicon_df)
    mean = S.analyze_sentiment(cases_df, "id", "text", lex, "mean")
    val = S.analyze_sentiment(cases_df, "id", "text", lex, "valence")
    got_mean = {r["id"]: r for r in mean.withColumn("sign", L.label_sign("polarity")).collect()}
    got_val = {r["id"]: r for r in val.collect()}
    for i, (text, p, s, banded, sign, compound, neu) in enumerate(CASES):
        r = got_mean[i]
        assert r["polarity"] == pytest.approx(p, abs=1e-12), text
        assert r["subjectivity"] == pytest.approx(s, abs=1e-12), text
        assert r["label"] == banded, text
        assert r["sign"] == sign, text
        v = got_val[i]
        assert v["polarity"] == pytest.approx(compound, abs=5e-5), text
        assert v["subjectivity"] == pytest.approx(neu, abs=5e-5), text


def test_valence_rules(spark, lexicon_df):
    # caps boost, a dampening modifier, 'but', exclamation marks and "n't"
    texts = ["GOOD day", "GOOD", "barely good", "good but bad", "good!!!!!!", "isn't good", "never not good", "Don't!"]
    df = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    rows = {r["id"]: r for r in S.with_valence_scores(df, "id", "text", S.Lexicon(lexicon_df)).collect()}
    lex = {w: dict(word=w, kind=k, polarity=p, subjectivity=s, intensity=i, valence=v) for w, k, p, s, i, v in TEST_LEXICON}
    for i, t in enumerate(texts):
        c, n = m.valence_scores(t, lex)
        assert rows[i]["compound"] == pytest.approx(c, abs=1e-12), t
        assert rows[i]["neu"] == pytest.approx(n, abs=1e-12), t


def test_band_edges(spark):
    df = spark.createDataFrame([(0.1,), (-0.1,), (0.1 + 1e-12,), (float("nan"),), (None,), ((0.1 + 0.2 + 0.0) / 3,)], "p double")
    got = [(r["b"], r["s"]) for r in df.select(L.label_banded("p").alias("b"), L.label_sign("p").alias("s")).collect()]
    assert got == [
        ("neutral", "positive"),
        ("neutral", "negative"),
        ("neutral", "positive"),
        ("neutral", "neutral"),
        ("neutral", "neutral"),
        ("neutral", "positive"),
    ]


@pytest.mark.parametrize(
    "value,text",
    [(0.125, "0.12"), (0.375, "0.38"), (0.165, "0.17"), (0.145, "0.14"), (-0.005, "-0.01"), (-0.0, "-0.00"),
     (-0.001, "-0.00"), (0.0, "0.00"), (1.0, "1.00"), (-1.0, "-1.00"), (0.995, "0.99"), (2.675, "2.67"), (0.015, "0.01")],
)
def test_two_decimals_match_python(spark, value, text):
    assert f"{value:.2f}" == text
    got = spark.createDataFrame([(value,)], "p double").select(L.fixed2("p").alias("t")).first()["t"]
    assert got == text


def test_two_decimals_random(spark):
    import random

    rnd = random.Random(7)
    vals = [rnd.uniform(-1, 1) for _ in range(2000)] + [k / 1000 for k in range(-1000, 1001)] + [k / 800 for k in range(-800, 801)]
    df = spark.createDataFrame([(v,) for v in vals], "p double")
    got = [r["t"] for r in df.select(L.fixed2("p").alias("t")).collect()]
    assert got == [f"{v:.2f}" for v in vals]


DIRS = ["sf_small", "odd_dir"]


@pytest.fixture(params=DIRS)
def data_dir(request):
    return request.getfixturevalue(request.param)


def _statuses(data_dir):
    return m.statuses(m.load(data_dir, "feed_events"))


def test_polarity_subjectivity_valence(spark, data_dir):
    lex = m.lexicon(data_dir)
    exp_p, exp_s, exp_v = [], [], []
    for r in _statuses(data_dir):
        text = m.html_to_text(r["status"]["content"])
        p, s = m.mean_scores(text, lex)
        c, n = m.valence_scores(text, lex)
        exp_p.append({"seq": r["seq"], "polarity": p})
        exp_s.append({"seq": r["seq"], "subjectivity": s})
        exp_v.append({"seq": r["seq"], "compound": c, "neu": n})
    assert_close_rows(spark_rows(Q.polarity(spark, data_dir)), model_rows(exp_p, ["seq", "polarity"]), ["seq"])
    assert_close_rows(spark_rows(Q.subjectivity(spark, data_dir)), model_rows(exp_s, ["seq", "subjectivity"]), ["seq"])
    assert_close_rows(spark_rows(Q.valence_scores(spark, data_dir)), model_rows(exp_v, ["seq", "compound", "neu"]), ["seq"])


def test_labels(spark, data_dir):
    lex = m.lexicon(data_dir)
    banded, sign = [], []
    for r in _statuses(data_dir):
        p, _ = m.mean_scores(m.html_to_text(r["status"]["content"]), lex)
        banded.append({"seq": r["seq"], "polarity": p, "label": m.label(p, 0.1)})
        sign.append({"seq": r["seq"], "polarity": p, "label": m.label(p, 0.0)})
    assert_close_rows(spark_rows(Q.label_banded(spark, data_dir)), model_rows(banded, ["seq", "polarity", "label"]), ["seq"])
    assert_close_rows(spark_rows(Q.label_sign(spark, data_dir)), model_rows(sign, ["seq", "polarity", "label"]), ["seq"])


@pytest.mark.parametrize("scorer", ["mean", "valence"])
def test_analyze_sentiment(spark, data_dir, scorer):
    lex = m.lexicon(data_dir)
    expected = []
    for r in m.normalize_statuses(m.load(data_dir, "feed_events")):
        p, s, lab = m.analyze(r["content_text"], lex, scorer)
        expected.append({"seq": r["seq"], "polarity": p, "subjectivity": s, "label": lab})
    got = spark_rows(Q.analyze_sentiment(spark, data_dir, scorer))
    assert_close_rows(got, model_rows(expected, ["seq", "polarity", "subjectivity", "label"]), ["seq"])


def test_content_polarity_and_distribution(spark, data_dir):
    lex = m.lexicon(data_dir)
    exp = [{"seq": r["seq"], "polarity": m.content_polarity(r["status"]["content"], lex)} for r in _statuses(data_dir)]
    assert_close_rows(spark_rows(Q.content_polarity(spark, data_dir)), model_rows(exp, ["seq", "polarity"]), ["seq"])
    dist = m.group_count(m.label(e["polarity"], 0.0) for e in exp)
    assert_same_rows(spark_rows(Q.sentiment_distribution(spark, data_dir)), [{"label": k, "count": v} for k, v in dist.items()])


def test_sentiment_trend(spark, data_dir):
    from datetime import timedelta

    lex = m.lexicon(data_dir)
    counts = {}
    for r in _statuses(data_dir):
        d = m.parse_instant(r["status"]["created_at"])
        if d is None:
            continue
        k = (m.hour_start(d), m.label(m.content_polarity(r["status"]["content"], lex), 0.0))
        counts[k] = counts.get(k, 0) + 1
    expected = [
        {"window_start": h, "window_end": h + timedelta(hours=1), "label": lab, "count": c}
        for (h, lab), c in counts.items()
    ]
    got = spark_rows(Q.sentiment_trend(spark, data_dir))
    assert_same_rows(got, model_rows(expected, ["window_start", "window_end", "label", "count"]))


def _scored_rows(data_dir):
    lex = m.lexicon(data_dir)
    out = []
    for t in m.load(data_dir, "topic_messages"):
        d = m.decode_compact(t["value"])
        pol = m.content_polarity(d["content"], lex)
        for i, h in enumerate(d["hashtags"] or []):
            out.append({"offset": t["offset"], "tag_pos": i, "user": d["user"], "content": d["content"],
                        "timestamp": d["timestamp"], "hashtag": h, "sentiment_polarity": pol})
    return out


def test_hashtag_polarity(spark, data_dir):
    groups = {}
    for r in _scored_rows(data_dir):
        if r["hashtag"] is not None:
            groups.setdefault(r["hashtag"], []).append(r["sentiment_polarity"])
    expected = [{"hashtag": k, "n_rows": len(v), "mean_polarity": sum(v) / len(v)} for k, v in groups.items()]
    got = spark_rows(Q.hashtag_polarity(spark, data_dir))
    assert_close_rows(got, model_rows(expected, ["hashtag", "n_rows", "mean_polarity"]), ["hashtag"])


def test_score_topic_to_processed_stream(spark, data_dir):
    expected = _scored_rows(data_dir)
    cols = ["offset", "tag_pos", "user", "content", "timestamp", "hashtag", "sentiment_polarity"]
    got = spark_rows(ST.score_topic_to_processed(spark, data_dir))
    assert_close_rows(got, model_rows(expected, cols), ["offset", "tag_pos"])


def _rich_messages(data_dir):
    out = []
    for t in m.load(data_dir, "topic_messages"):
        o = m.parse_object(t["value"])
        if o is not None and "content_text" in o:
            out.append((t["offset"], m._text_field(o.get("account_acct")), m._text_field(o.get("content_text"))))
    return out


def test_rich_sentiment_report_stream(spark, data_dir):
    lex = m.lexicon(data_dir)
    expected = []
    for off, acct, text in _rich_messages(data_dir):
        p, s, lab = m.analyze(text, lex, "mean")
        expected.append({"offset": off, "account_acct": acct, "content_text": text, "polarity": p,
                         "subjectivity": s, "label": lab, "report": m.report(acct, text, lab, p)})
    got = spark_rows(ST.rich_sentiment_report(spark, data_dir))
    assert_close_rows(got, model_rows(expected, list(expected[0])), ["offset"])


def test_valence_label_distribution(spark, data_dir):
    lex = m.lexicon(data_dir)
    dist = m.group_count(m.analyze(text, lex, "valence")[2] for _, _, text in _rich_messages(data_dir))
    assert_same_rows(spark_rows(Q.valence_label_distribution(spark, data_dir)), [{"label": k, "count": v} for k, v in dist.items()])


def test_tracked_sentiment(spark, data_dir):
    lex = m.lexicon(data_dir)
    rows = m.tracked(m.load(data_dir, "feed_events"))
    expected = []
    for r in rows:
        p, s, lab = m.analyze(r["content_text"], lex, "mean")
        expected.append({"seq": r["seq"], "account_acct": r["account_acct"], "content_text": r["content_text"],
                         "polarity": p, "subjectivity": s, "label": lab,
                         "report": m.report(r["account_acct"], r["content_text"], lab, p)})
    got = spark_rows(Q.tracked_sentiment_end_to_end(spark, data_dir))
    assert_close_rows(got, model_rows(expected, list(expected[0])), ["seq"])
    dist = m.group_count(e["label"] for e in expected)
    assert_same_rows(spark_rows(Q.tracked_sentiment_distribution(spark, data_dir)), [{"label": k, "count": v} for k, v in dist.items()])


def test_dashboard_sentiment_distribution(spark, data_dir):
    lex = m.lexicon(data_dir)
    labels = []
    for t in m.load(data_dir, "topic_messages"):
        o = m.parse_object(t["value"])
        if o is None:
            continue
        text = m.display_text(m._text_field(o.get("content")))
        labels.append(m.label(m.mean_scores(text, lex)[0], 0.0))
    expected = [{"label": k, "count": v} for k, v in m.group_count(labels).items()]
    assert_same_rows(spark_rows(Q.dashboard_sentiment_distribution(spark, data_dir)), expected)


def test_public_top_hashtags_end_to_end(spark, data_dir):
    rows = []
    for r in m.compact(m.load(data_dir, "feed_events")):
        for i, h in enumerate(r["hashtags"]):
            if None not in (r["user"], r["content"], r["timestamp"], h):
                rows.append({"seq": r["seq"], "pos": i, "h": h})
    agg = m.counts_first(rows, lambda r: r["h"], order=("seq", "pos"))
    expected = [{"rank": a, "Hashtag": b, "Count": c} for a, b, c in m.top_k(agg, 10)]
    assert_same_rows(spark_rows(Q.public_top_hashtags_end_to_end(spark, data_dir)), expected)


def test_valence_sentiment_report(spark, data_dir):
    lex = m.lexicon(data_dir)
    expected = []
    for off, acct, text in _rich_messages(data_dir):
        p, s, lab = m.analyze(text, lex, "valence")
        expected.append({"offset": off, "label": lab, "report": m.report(acct, text, lab, p)})
    got = spark_rows(Q.valence_sentiment_report(spark, data_dir).select("offset", "label", "report"))
    assert_same_rows(got, expected)


def test_hashtag_sentiment_trend(spark, data_dir):
    from datetime import timedelta

    groups = {}
    for r in _scored_rows(data_dir):
        d = m.parse_datetime(r["timestamp"])
        if r["hashtag"] is None or d is None:
            continue
        groups.setdefault((m.hour_start(d), r["hashtag"]), []).append(r["sentiment_polarity"])
    expected = [
        {"window_start": h, "window_end": h + timedelta(hours=1), "hashtag": t, "n_rows": len(v), "mean_polarity": sum(v) / len(v)}
        for (h, t), v in groups.items()
    ]
    got = spark_rows(Q.hashtag_sentiment_trend(spark, data_dir))
    cols = ["window_start", "window_end", "hashtag", "n_rows", "mean_polarity"]
    assert_close_rows(got, model_rows(expected, cols), ["window_start", "hashtag"])


def test_messages_of_different_partitions_are_scored_apart(spark, lexicon_df):
    from tootlens.operators import views as V
    from tootlens.schemas import TOPIC_MESSAGE

    msgs = [
        (0, 5, None, None, json.dumps({"content": "<p>good</p>", "hashtags": ["x"]}).encode()),
        (1, 5, None, None, json.dumps({"content": "<p>awful</p>", "hashtags": ["y"]}).encode()),
    ]
    topic = spark.createDataFrame([(o, p, t, k, v) for p, o, t, k, v in msgs], TOPIC_MESSAGE)
    rows = {r["hashtag"]: r["sentiment_polarity"] for r in V.scored_tagged_rows(topic, S.Lexicon(lexicon_df)).collect()}
    assert rows == {"x": 0.5, "y": -1.0}


@pytest.mark.parametrize("scorer", [S.with_mean_scores, S.with_valence_scores])
def test_a_large_lexicon_gives_the_same_scores(spark, lexicon_df, cases_df, scorer):
    texts = cases_df.select("id", "text")
    sent, joined = (spark_rows(scorer(texts, "id", "text", S.Lexicon(lexicon_df, limit))) for limit in (10_000, 1))
    assert_close_rows(joined, sent, ["id"])
