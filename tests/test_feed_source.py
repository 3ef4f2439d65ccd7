"""The feed data source fetches pages on executors; they land in the raw zone and load."""

from pathlib import Path

import pytest

from daybook.operators.quality import GateFailed
from daybook.sources.feed_api import HttpTransport, fetch_pages


def read_pages(spark, start, end):
    spark.sparkContext.addPyFile(str(Path(__file__).with_name("made_up_service.py")))
    return fetch_pages(spark, start, end, ["main", "007"], transport="made_up_service:MadeUpService", run_id="5")


def test_http_transport_follows_continuation_tokens(monkeypatch):
    # made-up responses of a paged service for the test
    answers = {None: {"records": [{"id": "r1"}], "offset": "t1"},
               "t1": {"records": [{"id": "r2"}], "offset": "t2"},
               "t2": {"records": [], "offset": None}}
    t = HttpTransport("https://service.invalid", token_env=None)
    monkeypatch.setattr(t, "get", lambda workspace, feed, day, offset: answers[offset])
    assert [p["records"] for p in t.pages("main", "App events", "2021-05-01")] == [[{"id": "r1"}], [{"id": "r2"}], []]
    answers["t1"] = {"error": {"type": "INVALID"}, "records": []}
    assert len(list(t.pages("main", "App events", "2021-05-01"))) == 2


def test_http_transport_retries_then_gives_up(monkeypatch):
    import daybook.sources.feed_api as api
    calls = {"n": 0}

    class Answer:
        def __init__(self, body):
            self.body = body

        def __enter__(self):
            return self

        def __exit__(self, *exc):
            return False

        def read(self):
            return self.body

    def flaky(req, timeout):
        calls["n"] += 1
        if calls["n"] < 3:
            raise OSError("connection reset")
        return Answer(b'{"records": [], "offset": null}')

    monkeypatch.setattr("urllib.request.urlopen", flaky)
    monkeypatch.setattr(api.time, "sleep", lambda s: None)
    t = HttpTransport("https://service.invalid", token_env=None, retries=3)
    assert list(t.pages("main", "Web events", "2021-05-01")) == [{"records": [], "offset": None}]
    assert calls["n"] == 3
    calls["n"] = -10
    with pytest.raises(OSError):
        list(HttpTransport("https://service.invalid", token_env=None, retries=1).pages("main", "Web events", "2021-05-01"))
