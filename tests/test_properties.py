"""Properties over generated messages and posts."""

import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tootlens.functions import labels as L
from tootlens.operators import hashtags as HT
from tootlens.operators import messages as MS
from tootlens.operators import sentiment as S
from tootlens.schemas import TOPIC_MESSAGE

tag = st.one_of(st.none(), st.sampled_from(["a", "A", "b", "Science", "science", " x", "é", "日本"]))
record = st.one_of(
    st.fixed_dictionaries(
        {"user": st.one_of(st.none(), st.text(max_size=5), st.integers()), "content": st.one_of(st.none(), st.text(max_size=20)),
         "hashtags": st.one_of(st.none(), st.lists(tag, max_size=5)), "timestamp": st.one_of(st.none(), st.just("2026-03-05T10:00:00Z"))}
    ),
    st.just(None),
    st.just("{bad"),
    st.just([1, 2]),
)

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def topic_df(spark, records):
    rows = []
    for i, r in enumerate(records):
        if r is None:
            value = None
        elif isinstance(r, str):
            value = r.encode()
        else:
            value = json.dumps(r).encode()
        rows.append((1000 + 7 * i, 0, None, None, value))
    return spark.createDataFrame(rows, TOPIC_MESSAGE)


@SETTINGS
@given(st.lists(record, max_size=12))
def test_tag_rows_equal_array_sizes(spark, records):
    topic = topic_df(spark, records)
    tagged = MS.topic_tagged_rows(topic)
    sizes = MS.decode_messages(topic).select(F.coalesce(F.sum(F.size(F.coalesce("hashtags", F.array())) ), F.lit(0)).alias("n"))
    assert tagged.count() == sizes.first()["n"]


@SETTINGS
@given(st.lists(record, max_size=12))
def test_counts_sum_to_tagged_rows_and_repartition_changes_nothing(spark, records):
    topic = topic_df(spark, records)
    tagged = MS.topic_tagged_rows(topic)
    counts = HT.hashtag_counts(tagged)
    total = counts.agg(F.coalesce(F.sum("count"), F.lit(0)).alias("n")).first()["n"]
    assert total == tagged.where(F.col("hashtag").isNotNull()).count()
    again = HT.hashtag_counts(MS.topic_tagged_rows(topic.repartition(3)))
    assert sorted(map(tuple, counts.collect())) == sorted(map(tuple, again.collect()))


@SETTINGS
@given(st.lists(record, min_size=1, max_size=12))
def test_encode_then_decode_gives_the_row_back(spark, records):
    topic = topic_df(spark, records)
    tagged = MS.topic_tagged_rows(topic)
    encoded = MS.encode_tagged(tagged)
    from tootlens.functions import messages as M

    d = M.decode_processed("value")
    back = encoded.select("offset", "tag_pos", d["user"].alias("user"), d["content"].alias("content"),
                          d["hashtags"].alias("hashtags"), d["timestamp"].alias("timestamp"), d["hashtag"].alias("hashtag"))
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, tagged.collect()))


words = st.sampled_from(["good", "bad", "very", "not", "isn't", "plain", "GOOD", "but", "meh", "!", "awful", "Very"])


@SETTINGS
@given(st.lists(st.lists(words, max_size=8).map(" ".join), min_size=1, max_size=10))
def test_scores_stay_in_range_and_labels_sum(spark, texts):
    lex = spark.createDataFrame(
        [("good", "term", 0.5, 0.5, None, 2.0), ("bad", "term", -0.5, 0.75, None, -2.0), ("awful", "term", -1.0, 1.0, None, -3.0),
         ("meh", "term", -0.0625, 0.25, None, -0.25), ("very", "modifier", None, None, 1.5, None), ("not", "negator", None, None, None, None)],
        "word string, kind string, polarity double, subjectivity double, intensity double, valence double",
    )
    posts = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    lexicon = S.Lexicon(lex)
    mean = S.mean_scores(posts, "id", "text", lexicon).collect()
    val = S.valence_scores(posts, "id", "text", lexicon).collect()
    assert len(mean) == len(val) == len(texts)
    assert all(-1 <= r["polarity"] <= 1 and 0 <= r["subjectivity"] <= 1 for r in mean)
    assert all(-1 <= r["compound"] <= 1 and 0 <= r["neu"] <= 1 for r in val)
    labelled = S.mean_scores(posts, "id", "text", lexicon).select(L.label_sign("polarity").alias("label"))
    assert sum(r["count"] for r in labelled.groupBy("label").count().collect()) == len(texts)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.lists(st.sampled_from("abcdefghij"), min_size=1, max_size=15), min_size=1, max_size=5), st.integers(1, 4))
def test_snapshot_chain_top_k_is_exact(spark, batches, k):
    from tootlens.streaming.jobs import merge_top_k

    order = [F.col("Count").desc(), F.col("first_offset").asc()]
    counts, first, offset, prev = {}, {}, 0, None
    for batch in batches:
        touched = set()
        for h in batch:
            counts[h] = counts.get(h, 0) + 1
            first.setdefault(h, offset)
            offset += 1
            touched.add(h)
        rows = [(h, counts[h], first[h]) for h in sorted(touched)]
        df = spark.createDataFrame(rows, "Hashtag string, Count long, first_offset long")
        snap = merge_top_k(df, prev, "Hashtag", order, k).collect()
        prev = spark.createDataFrame([(r["Hashtag"], r["Count"], r["first_offset"]) for r in snap],
                                     "Hashtag string, Count long, first_offset long")
        exact = sorted(counts, key=lambda h: (-counts[h], first[h]))[:k]
        assert [r["Hashtag"] for r in sorted(snap, key=lambda r: r["rank"])] == exact


FRAGMENTS = [
    "<p>", "</p>", "<br/>", '<a href="x>y">', "<a title='q'>", "</a>", "<", ">", " < ", "&amp;", "&#39;", "&nbsp;",
    "&#x27;", "&bogus;", "&", "<!--", "-->", "<!-- c -->", "<script>", "</script>", "<STYLE>", "</style>",
    "<!DOCTYPE html>", "<?xml ?>", "text", "two words", " ", "\n", "'", '"', "é", "😀", "<3", "a<b", "<span class=\"x\">",
]
