"""Command-line query resolution and parameters."""

import pytest

from tootlens.__main__ import parse_params, resolve
from tootlens.plans import topic


def test_resolve_and_params():
    fn = resolve("topic.top_hashtags")
    assert fn is topic.top_hashtags
    assert parse_params(fn, ["k=5"]) == {"k": 5}
    with pytest.raises(SystemExit):
        resolve("nowhere.top_hashtags")
    with pytest.raises(SystemExit):
        resolve("topic._topic")
    with pytest.raises(SystemExit):
        parse_params(fn, ["bogus=1"])
