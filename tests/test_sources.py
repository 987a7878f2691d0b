"""Landed JSON statuses, strict decoding and the Python scorer hook."""

import json
import os
import uuid

import pytest
from pyspark.sql.types import LongType, StructField, StructType

from tests import model as m
from tests.compare import assert_same_rows, spark_rows
from tootlens.functions import messages as M
from tootlens.operators import feed as FD
from tootlens.operators import sentiment as S
from tootlens.schemas import STATUS
from tootlens.sources import feed as SF


def test_statuses_from_json_lines(spark, sf_small, scratch):
    feed = m.load(sf_small, "feed_events")
    updates = [r for r in feed if r["event"] == "update" and r["status"] is not None]
    path = os.path.join(scratch, "statuses.jsonl")
    with open(path, "w") as f:
        for r in updates:
            f.write(json.dumps(dict(r["status"], landing_seq=r["seq"])) + "\n")
    assert SF.read_statuses_json(spark, path).count() == len(updates)
    schema = StructType(STATUS.fields + [StructField("landing_seq", LongType())])
    events = SF.statuses_as_feed(spark.read.schema(schema).json(path), "landing_seq")
    got = spark_rows(FD.rich_records(events, "Science"))
    expected = [r for r in m.normalize_statuses(feed)]
    cols = list(got[0]) if got else []
    assert_same_rows(got, [{c: (tuple(e[c]) if isinstance(e[c], list) else e[c]) for c in cols} for e in expected])


def test_feed_events_from_json_lines(spark, sf_small, scratch):
    feed = m.load(sf_small, "feed_events")
    path = os.path.join(scratch, "events.jsonl")
    with open(path, "w") as f:
        for r in feed:
            f.write(json.dumps({k: (v.isoformat() if hasattr(v, "isoformat") else v) for k, v in r.items()}) + "\n")
    events = SF.read_feed_events_json(spark, path)
    routes = {r["seq"]: r["route"] for r in FD.route_feed_events(events).collect()}
    assert routes == {r["seq"]: {"update": "downstream", "delete": "deleted"}.get(r["event"], "ignored") for r in feed}


def test_strict_decoding_fails_on_bad_json(spark):
    df = spark.createDataFrame([("{bad",)], "v string")
    assert df.select(M.decode("v", "user string")["user"].alias("u")).first()["u"] is None
    with pytest.raises(Exception):
        df.select(M.decode("v", "user string", strict=True)["user"].alias("u")).collect()


def test_own_scorer_is_loaded_once_per_worker(spark, scratch):
    def load():
        """A scorer made up for this test; every load leaves a file named after its process."""
        with open(os.path.join(scratch, f"{os.getpid()}-{uuid.uuid4().hex}"), "w"):
            pass
        return lambda text: len(text) / 10

    df = spark.createDataFrame([(i, "x" * (i % 7) if i % 5 else None) for i in range(200)], "id int, text string").repartition(12)
    scored = S.with_python_scores(df, "text", load)
    for _ in range(2):
        assert {r["id"]: r["polarity"] for r in scored.collect()} == {i: (i % 7) / 10 if i % 5 else 0.0 for i in range(200)}
    loads = [name.split("-")[0] for name in os.listdir(scratch)]
    assert loads and len(loads) == len(set(loads))


def test_broken_lines_are_set_aside(spark, scratch):
    """Lines made up for this test, some of them cut short or not JSON at all."""
    from tootlens.sources.feed import load_feed

    whole = {"seq": 1, "received_at": "2026-03-05T10:22:31.123456Z", "event": "update", "status": {"id": "7", "content": 'a "b"\u2028\r\nc'}}
    broken = ['{"seq": 2, "event": "update"', "", "[1]", '{"seq":3},"seq":4', "plain \u00e9 text"]
    with open(os.path.join(scratch, "feed.jsonl"), "w", newline="") as file:
        file.write("\n".join([json.dumps(whole), *broken, '{"seq": 5}']) + "\n")
    events, bad = load_feed(spark, os.path.join(scratch, "feed.jsonl"), os.path.join(scratch, "out"))
    got = {r["seq"]: r for r in events.collect()}
    assert set(got) == {1, 5} and got[1]["status"]["content"] == whole["status"]["content"]
    assert got[1]["received_at"].microsecond == 123456
    assert {r["line"]: r["reason"] for r in bad.collect()} == dict(zip(broken, ["malformed", "empty", "not_object", "malformed", "malformed"]))
