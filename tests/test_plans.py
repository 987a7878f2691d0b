"""Physical plan checks: no Python evaluation but for scores, scoring without an
exchange, hash (not sort) aggregation, top-k without a global sort, and filters at the scan."""

import pytest

from tootlens.plans import feed as F
from tootlens.plans import sentiment as S
from tootlens.plans import topic as T


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


BATCH_QUERIES = [
    F.strip_tags, F.html_to_text, F.normalize_statuses, F.recent_posts_for_tag, F.post_trend,
    T.decode_messages, T.top_hashtags, T.hashtag_counts, T.top_hashtags_per_window, T.approx_top_hashtags,
]


@pytest.mark.parametrize("query", BATCH_QUERIES, ids=lambda q: q.__name__)
def test_no_python_evaluation(spark, sf_small, query):
    p = plan(query(spark, sf_small))
    for node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas"):
        assert node not in p, node


@pytest.mark.parametrize("query", [S.polarity, S.valence_scores, S.analyze_sentiment, S.valence_sentiment_report])
def test_scoring_moves_no_rows(spark, sf_small, query):
    p = plan(query(spark, sf_small))
    assert p.count("ArrowEvalPython") == 1
    assert "Exchange" not in p and "Join" not in p


@pytest.mark.parametrize("query", [S.sentiment_distribution, S.hashtag_polarity])
def test_scores_are_summed_in_one_exchange(spark, sf_small, query):
    p = plan(query(spark, sf_small))
    assert p.count("Exchange ") == 1 and "SortAggregate" not in p


@pytest.mark.parametrize("query", [T.top_hashtags, T.hashtag_counts, T.top_hashtags_lower, S.public_top_hashtags_end_to_end])
def test_counts_use_hash_aggregation(spark, sf_small, query):
    p = plan(query(spark, sf_small))
    assert "SortAggregate" not in p
    assert "ObjectHashAggregate" not in p


def test_top_k_without_global_sort(spark, sf_small):
    df = T.top_hashtags(spark, sf_small)
    df.collect()
    p = df._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in p


def test_filters_and_columns_reach_the_scan(spark, sf_small):
    df = F.strip_tags(spark, sf_small)
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(event), EqualTo(event,update)" in text
    assert "ReadSchema: struct<seq:bigint,event:string,status:struct<content:string>>" in text



def test_per_window_top_k_limits_before_the_shuffle(spark, sf_small):
    p = plan(T.top_hashtags_per_window(spark, sf_small))
    assert "WindowGroupLimit" in p and "Partial" in p


def test_messages_are_parsed_once(spark, sf_small):
    assert plan(T.top_hashtags(spark, sf_small)).count("from_json") == 1
