"""Shared copies of the history: pseudonyms against the standard library's HMAC, and equal links."""

import hashlib
import hmac

import pytest

from daybook.operators.chains import event_sequence
from daybook.operators.pseudonyms import IDENTIFIERS, share_safe
from daybook.plans import jobs

SECRET = b"made up for this test"


def pseudonym(column, value):
    if value is None:
        return None
    value = value.strip(" ").lower() if column == "user_email" else value
    return hmac.new(SECRET, f"{column}:{value}".encode(), hashlib.sha256).hexdigest()


def test_pseudonyms_are_keyed_hashes(spark):
    # made-up people, one of them with an empty id and one email written in two ways
    rows = [("1", "Ana", "d1", "10.0.0.1", "x", " Ana@Example.org ", "https://a.example/p?token=1?b", "?token=1"),
            ("2", "", "d1", None, "Ana", "ana@example.org", "https://a.example/é", None),
            ("3", None, None, "::1", None, None, None, "")]
    names = ["id", "user_id", "device_id", "ip_address", "uuid", "user_email", "meta_page_url", "meta_page_search"]
    table = spark.createDataFrame(rows, ", ".join(f"{n} string" for n in names))
    for before, after in zip(rows, share_safe(table, SECRET).orderBy("id").collect()):
        before = dict(zip(names, before))
        assert after["id"] == before["id"] and after["meta_page_search"] is None
        assert after["meta_page_url"] == (before["meta_page_url"] and before["meta_page_url"].split("?")[0])
        assert {c: after[c] for c in IDENTIFIERS} == {c: pseudonym(c, before[c]) for c in IDENTIFIERS}
    with pytest.raises(ValueError):
        share_safe(table, b"short")


def test_shared_copy_keeps_links_and_rows(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    history, copy = jobs.event_history(spark, root), jobs.share_safe_history(spark, root, SECRET)
    assert copy.columns == history.columns
    assert copy.count() == history.count()
    links = ["event_id", "event_previous_id", "event_next_id"]
    assert (sorted(event_sequence(copy).select(links).collect(), key=repr)
            == sorted(event_sequence(history).select(links).collect(), key=repr))
