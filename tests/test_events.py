"""Edge cases of the record-to-event transform and of the chain links, on built rows."""

import datetime as dt
import random

from pyspark.sql import functions as F

from daybook.functions.timestamps import event_time_readable, parse_event_time
from daybook.operators.chains import event_sequence, link_chains
from daybook.operators.transform import process_records
from daybook.schema import FIELD_NAMES

FIELDS = ["workspace", "feed", "dt", "record_id"] + FIELD_NAMES


def records(spark, rows):
    full = []
    for r in rows:
        full.append(tuple([r.get("workspace", "ws"), r["feed"], dt.date(2021, 5, 1), r["record_id"]]
                          + [r.get(f) for f in FIELD_NAMES]))
    schema = "workspace string, feed string, dt date, record_id string, " + ", ".join(f"{f} string" for f in FIELD_NAMES)
    return spark.createDataFrame(full, schema)


# A golden day of two feeds, with odd records added; all values are made up for the test.
GOLDEN = [
    {"feed": "App events", "record_id": "r1", "ID": "a1", "CREATED_AT": "2021-05-01T08:00:00.000Z", "USER_ID": "u1",
     "PLATFORM": "iOS",
     "EVENT_PROPERTIES": '{"questionType":"home","session_id":1619856000000,"from_background":false,"extra":1}'},
    {"feed": "App events", "record_id": "r2", "ID": "a2", "CREATED_AT": "2021-05-01T09:00:00.000Z", "USER_ID": "u1",
     "EVENT_PROPERTIES": "{}"},
    {"feed": "App events", "record_id": "r3", "ID": "a3", "CREATED_AT": "2021-05-01T10:00:00.000Z",
     "EVENT_PROPERTIES": '{"label":"ok"}'},
    {"feed": "Web events", "record_id": "r4", "ID": "w1", "CREATED_AT": "2021-05-01T08:30:00.000Z", "USER_ID": "u1",
     "METADATA": '{"browser":{"user_agent":"agent/1"},"page":{"path":"/quote"}}'},
    {"feed": "Web events", "record_id": "r5", "ID": "w2", "CREATED_AT": "2021-05-01T09:00:00.000Z", "USER_ID": "u1",
     "METADATA": "{}"},
    {"feed": "Web events", "record_id": "r6", "ID": "w3", "CREATED_AT": "2021-05-01T11:00:00.000Z", "USER_ID": "u2",
     "USER_EMAIL": "u2@example.com", "METADATA": '{"page":{"path":"/"}}'},
    # odd records
    {"feed": "App events", "record_id": "r7", "ID": "a4", "CREATED_AT": "2021-05-01T23:30:00.000-02:00",
     "USER_ID": "", "EVENT_PROPERTIES": '{"questiontype":"rooms","label":{"x":1}}'},
    {"feed": "App events", "record_id": "r8", "ID": "a5", "CREATED_AT": "2021-05-01T12:00:00Z",
     "EVENT_PROPERTIES": '{"session_id":"123"}'},
    {"feed": "App events", "record_id": "r9", "ID": "a6", "CREATED_AT": "n/a", "EVENT_PROPERTIES": "{}"},
    {"feed": "Web events", "record_id": "r10", "ID": "w4", "CREATED_AT": "2021-05-01T12:00:00Z",
     "METADATA": "{'page': {'path': '/x'}}"},
    {"feed": "App events", "record_id": "r11", "ID": "a7", "CREATED_AT": None, "EVENT_PROPERTIES": None},
    {"feed": "App events", "record_id": "r12", "ID": "a8", "CREATED_AT": "2021-05-01T12:00:00Z",
     "EVENT_PROPERTIES": '{"from_background":"yes"}'},
    {"feed": "App events", "record_id": "r13", "ID": "a9", "CREATED_AT": "2021-05-01T12:00:00",
     "EVENT_PROPERTIES": '{"session_id":'},
]


def test_golden_day_events_and_quarantine(spark):
    events, bad = process_records(records(spark, GOLDEN))
    got = {r["id"]: r.asDict() for r in events.collect()}
    assert set(got) == {"a1", "a2", "a3", "a4", "w1", "w2", "w3", "a7"}
    a1 = got["a1"]
    assert (a1["platform"], a1["ep_questiontype"], a1["ep_session_id"], a1["ep_from_background"]) == \
        ("iOS", "home", 1619856000000, False)
    assert a1["event_source"] == "APP" and a1["meta_page_path"] is None
    assert got["a3"]["ep_label"] == "ok" and got["a3"]["user_id"] is None
    assert got["w1"]["meta_browser_user_agent"] == "agent/1" and got["w1"]["meta_page_path"] == "/quote"
    assert got["w3"]["user_email"] == "u2@example.com" and got["w3"]["event_source"] == "WEB"
    # wrong-case key is not the allow-listed one; a non-string value keeps its JSON text
    assert got["a4"]["ep_questiontype"] is None and got["a4"]["ep_label"] == '{"x":1}'
    assert got["a4"]["created_at"] == dt.datetime(2021, 5, 2, 1, 30)
    assert got["a4"]["user_id"] == ""
    assert got["a7"]["created_at"] is None and got["a7"]["ep_session_id"] is None
    reasons = {r["ID"]: (r["reason"], r["raw"]) for r in bad.collect()}
    assert reasons == {
        "a5": ("session_id", '{"session_id":"123"}'),
        "a6": ("created_at", "n/a"),
        "w4": ("payload", "{'page': {'path': '/x'}}"),
        "a8": ("from_background", '{"from_background":"yes"}'),
        "a9": ("created_at", "2021-05-01T12:00:00"),
    }


def test_golden_day_sequence(spark):
    events, _ = process_records(records(spark, GOLDEN[:6]))
    links = {r["event_id"]: (r["user_id"], r["event_previous_id"], r["event_next_id"])
             for r in event_sequence(events).collect()}
    assert links == {
        "a1": ("u1", None, "w1"), "w1": ("u1", "a1", "a2"), "a2": ("u1", "w1", "w2"),
        "w2": ("u1", "a2", None), "w3": ("u2", None, None),
    }


def test_event_time_parsing(spark):
    cases = {
        "2021-05-01T23:30:00.000-02:00": dt.datetime(2021, 5, 2, 1, 30),
        "2021-05-01T08:00:00Z": dt.datetime(2021, 5, 1, 8),
        "2021-05-01T08:00:00.5+05:30": dt.datetime(2021, 5, 1, 2, 30, 0, 500000),
        "2021-05-01T08:00:00.123456Z": dt.datetime(2021, 5, 1, 8, 0, 0, 123456),
        "2021-02-30T08:00:00Z": None, "2021-05-01T25:00:00Z": None, "1621183443248": None,
        "2021-05-01T08:00:00": None, "n/a": None, "2021-05-01 08:00:00Z": None,
    }
    df = spark.createDataFrame([(k,) for k in cases] + [(None,)], "t string")
    rows = df.select("t", parse_event_time(F.col("t")).alias("ts"), event_time_readable(F.col("t")).alias("ok"))
    for r in rows.collect():
        if r["t"] is None:
            assert r["ts"] is None and r["ok"] is None
        else:
            assert r["ts"] == cases[r["t"]]
            assert r["ok"] == (cases[r["t"]] is not None)


def brute_chains(rows):
    """Links by sorting each user's rows in Python."""
    by_user = {}
    for r in rows:
        if r[1] is not None:
            by_user.setdefault(r[1], []).append(r)
    out = []
    for user, rs in by_user.items():
        rs.sort(key=lambda r: (r[2] is None, r[2] or dt.datetime.min, r[0] is None, r[0] or "", r[3] is None, r[3] or ""))
        for i, r in enumerate(rs):
            out.append((r[0], user, rs[i - 1][0] if i else None, rs[i + 1][0] if i + 1 < len(rs) else None,
                        rs[i + 1][3] if i + 1 < len(rs) else None, i + 1, len(rs)))
    return sorted(out, key=repr)


def test_chain_links_match_brute_force_with_a_hot_user(spark):
    rnd = random.Random(7)
    base = dt.datetime(2021, 5, 1)
    rows = []
    for i in range(3000):
        user = "hot" if i % 3 == 0 else rnd.choice(["u1", "u2", "U1", " u1", "", None] + [f"x{k}" for k in range(40)])
        ts = None if rnd.random() < 0.05 else base + dt.timedelta(minutes=rnd.randint(0, 300))
        ident = f"e{rnd.randint(0, 2500)}"
        rows.append((ident, user, ts, rnd.choice(["a", "b", None])))
    df = spark.createDataFrame(rows, "id string, user_id string, created_at timestamp_ntz, event_type string")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        linked = link_chains(df, ["event_type"])
        hot_rows = linked.where(F.col("user_id") == "hot").count()
        got = sorted((tuple(r) for r in linked.select(
            "id", "user_id", "prev_id", "next_id", "next_event_type", "position", "chain_length").collect()), key=repr)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert hot_rows == 1000
    assert got == brute_chains(rows)


def test_sequence_laws(spark):
    rnd = random.Random(3)
    rows = [(f"e{i}", rnd.choice(["u1", "u2", "u3"]),
             dt.datetime(2021, 5, 1) + dt.timedelta(seconds=rnd.randint(0, 50))) for i in range(400)]
    df = spark.createDataFrame(rows, "id string, user_id string, created_at timestamp_ntz")
    seq = event_sequence(df).collect()
    nexts = {(r["user_id"], r["event_id"], r["event_next_id"]) for r in seq if r["event_next_id"]}
    prevs = {(r["user_id"], r["event_previous_id"], r["event_id"]) for r in seq if r["event_previous_id"]}
    assert nexts == prevs
    for u in ("u1", "u2", "u3"):
        assert sum(1 for r in seq if r["user_id"] == u and r["event_previous_id"] is None) == 1
        assert sum(1 for r in seq if r["user_id"] == u and r["event_next_id"] is None) == 1
    assert sorted(map(tuple, event_sequence(df.repartition(5)).collect())) == sorted(map(tuple, seq))
