"""Operators without a SQL statement of their result, checked against brute force,
round trips and held-out accuracy."""

import collections
import datetime as dt
import json
import random

from pyspark.sql import functions as F

from daybook.functions.records_json import record_json
from daybook.operators.analytics import approx_daily_active_users, approx_gap_quantiles, daily_active_users, timed_pairs
from daybook.operators.components import device_user_components
from daybook.operators.discovery import discover_payload_keys
from daybook.operators.heavy_hitters import heavy_hitters
from daybook.operators.linked_list import rank_chains
from daybook.operators.transform import process_records
from daybook.plans import jobs


def test_heavy_hitters_bounds(spark):
    rnd = random.Random(1)
    vals = [f"/p{int(rnd.paretovariate(1.1)) % 400}" for _ in range(40000)] + [None] * 50
    df = spark.createDataFrame([(v,) for v in vals], "path string").repartition(6)
    exact = collections.Counter(v for v in vals if v is not None)
    n = sum(exact.values())
    got = {r["path"]: r["estimate"] for r in heavy_hitters(df, "path", 0.01, 0.0005).collect()}
    for item, c in exact.items():
        if c > 0.01 * n:
            assert item in got
        if item in got:
            assert c >= 0.009 * n
            assert abs(got[item] - c) <= 0.001 * n


def test_components_match_union_find(spark):
    rnd = random.Random(5)
    rows = []
    for i in range(600):
        user = None if rnd.random() < 0.2 else f"u{rnd.randint(0, 120)}"
        device = None if rnd.random() < 0.1 else f"d{rnd.randint(0, 150)}"
        rows.append((user, device))
    # a long path u0-d0-u1-d1-... exercises many propagation rounds
    rows += [(f"p{i}", f"q{i}") for i in range(40)] + [(f"p{i + 1}", f"q{i}") for i in range(39)]
    df = spark.createDataFrame(rows, "user_id string, device_id string")
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for u, d in rows:
        if u is not None:
            find(("u", u))
            if d is not None:
                a, b = find(("u", u)), find(("d", d))
                if a != b:
                    parent[a] = b
    comps = collections.defaultdict(list)
    for node in list(parent):
        comps[find(node)].append(node)
    expected = {}
    for nodes in comps.values():
        users = sorted(n[1] for n in nodes if n[0] == "u")
        devices = {n[1] for n in nodes if n[0] == "d"}
        anon = sum(1 for u, d in rows if u is None and d in devices)
        for u in users:
            expected[u] = (users[0], len(users), len(devices), anon)
    got = {r["user_id"]: (r["component"], r["users"], r["devices"], r["anonymous_events"])
           for r in device_user_components(df).collect()}
    assert got == expected


def test_rank_chains_from_links(spark):
    rnd = random.Random(2)
    links = []
    for u in range(30):
        n = 1 if u == 0 else rnd.randint(1, 200)
        ids = [f"{u}-{k}" for k in range(n)]
        for k, i in enumerate(ids):
            links.append((i, f"user{u}", ids[k - 1] if k else None))
    df = spark.createDataFrame(links, "event_id string, user_id string, event_previous_id string")
    got = {r["event_id"]: (r["head_id"], r["position"], r["chain_length"]) for r in rank_chains(df).collect()}
    for i, u, _ in links:
        user, k = i.split("-")
        n = sum(1 for x in links if x[1] == u)
        assert got[i] == (f"{user}-0", int(k) + 1, n)


def test_discover_payload_keys(spark):
    # made-up payloads for the test
    rows = [("App events", '{"a":1,"b":{"c":"x","d":[1,2]},"A":true}'),
            ("App events", '{"a":"one","b":{"c":null}}'), ("App events", "{bad"), ("App events", None),
            ("Web events", '{"page.url":"u","page":{"url":"v"}}'),
            ("Web events", '{"deep":' + '{"k":' * 70 + "5.0" + "}" * 71)]
    df = spark.createDataFrame(rows, "feed string, text string")
    got = {(r["feed"], r["path"]): (r["column_name"], r["value_kind"], r["n_rows"], r["collides"])
           for r in discover_payload_keys(df, {"App events": "ep_", "Web events": "meta_"}).collect()}
    assert got == {
        ("App events", "a"): ("ep_a", "mixed", 2, True),
        ("App events", "A"): ("ep_a", "boolean", 1, True),
        ("App events", "b.c"): ("ep_b_c", "mixed", 2, False),
        ("App events", "b.d"): ("ep_b_d", "array", 1, False),
        ("Web events", "page.url"): ("meta_page_url", "string", 1, False),
        ("Web events", "deep" + ".k" * 70): ("meta_deep" + "_k" * 70, "number", 1, False),
    }


def test_serialized_records_process_back(spark, data_dir):
    hist = jobs.event_history(spark, f"{data_dir}/sf0.001")
    enc = hist.select("id", "created_at", "event_source", record_json().alias("j"))
    fields = ["ID", "CREATED_AT", "DEVICE_ID", "IP_ADDRESS", "USER_ID", "UUID", "EVENT_TYPE", "PLATFORM",
              "DEVICE_TYPE", "USER_EMAIL", "EVENT_PROPERTIES", "METADATA"]
    parsed = enc.select(
        F.lit("ws").alias("workspace"),
        F.when(F.col("event_source") == "APP", "App events").otherwise("Web events").alias("feed"),
        F.lit("2021-05-01").cast("date").alias("dt"), F.col("id").alias("record_id"),
        *[F.get_json_object("j", f"$.{f}").alias(f) for f in fields])
    back, bad = process_records(parsed)
    assert bad.count() == 0
    cols = [c for c in back.columns if c != "dt"]
    original = hist.select(*cols).withColumn("created_at", F.date_trunc("millisecond", "created_at"))
    assert back.select(*cols).exceptAll(original).count() == 0
    assert original.exceptAll(back.select(*cols)).count() == 0
    sample = json.loads(enc.where(F.col("event_source") == "WEB").first()["j"])
    assert "METADATA" in sample and "EVENT_PROPERTIES" not in sample


def test_approx_active_users_within_five_percent(spark, data_dir):
    hist = jobs.event_history(spark, f"{data_dir}/sf0.01")
    exact = {(r["event_date"], r["scope"]): r["users"] for r in daily_active_users(hist).collect()}
    approx = {(r["event_date"], r["scope"]): r["users_estimate"] for r in approx_daily_active_users(hist).collect()}
    assert set(exact) == set(approx)
    for k, n in exact.items():
        assert abs(approx[k] - n) <= 0.05 * n


def test_gap_quantiles_rank_error(spark, data_dir):
    hist = jobs.event_history(spark, f"{data_dir}/sf0.01")
    gaps = collections.defaultdict(list)
    for r in timed_pairs(hist).select("event_source", "event_type", "gap").collect():
        gaps[(r[0], r[1])].append(r[2])
    for r in approx_gap_quantiles(hist).collect():
        g = sorted(gaps[(r["event_source"], r["event_type"])])
        n = len(g)
        assert r["n_pairs"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            tol = max(1, 0.01 * n)
            ranks = [i + 1 for i, v in enumerate(g) if v == r[col]]
            assert ranks and min(abs(k - q * n) for k in ranks) <= tol + 1


def test_next_type_model_beats_majority_baseline(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    pred = jobs.next_event_type_model(spark, root)
    from daybook.operators.model import labelled_pairs
    pairs = labelled_pairs(jobs.event_history(spark, root))
    train = pairs.where(F.col("event_date") < F.lit("2021-04-29").cast("date"))
    test = pairs.where(F.col("event_date") >= F.lit("2021-04-29").cast("date"))
    majority = train.groupBy("label").count().orderBy(F.desc("count"), "label").first()["label"]
    seen = {r["label"] for r in train.select("label").distinct().collect()}
    scored = pred.join(test.select("event_id", "user_id", "label"), ["event_id", "user_id"])
    n = test.count()
    assert pred.count() == n
    assert {r["predicted_type"] for r in pred.select("predicted_type").distinct().collect()} <= seen
    hits = scored.where(F.col("predicted_type") == F.col("label")).count()
    base = test.where(F.col("label") == majority).count()
    assert hits >= base


def test_discovered_web_shape_keeps_every_key(spark, data_dir):
    from daybook.operators.discovery import spec_with_discovered_keys
    from daybook.operators.transform import classify_records, typed_events
    from daybook.schema import WEB_FEED, WEB_SPEC
    from daybook.sources.fetches import landed_records
    recs = landed_records(spark, f"{data_dir}/sf0.01", feeds=[WEB_FEED])
    found = discover_payload_keys(recs.select("feed", F.col("METADATA").alias("text")), {WEB_FEED: "meta_"})
    spec = spec_with_discovered_keys(WEB_SPEC, found)
    events = typed_events(classify_records(recs, spec), spec)
    assert {"meta_page_path", "meta_browser_language", "meta_referrer"} <= set(events.columns)
    declared = typed_events(classify_records(recs, WEB_SPEC), WEB_SPEC)
    assert events.select(*declared.columns).exceptAll(declared).count() == 0
    clash = spark.createDataFrame([(WEB_FEED, '{"a.b":1,"a":{"b":2},"A_b":3}')], "feed string, text string")
    import pytest
    with pytest.raises(ValueError):
        spec_with_discovered_keys(WEB_SPEC, discover_payload_keys(clash, {WEB_FEED: "meta_"}))


def test_components_on_history_match_union_find(spark, data_dir):
    from daybook.plans import jobs as job_mod
    hist = job_mod.event_history(spark, f"{data_dir}/sf0.01").select("user_id", "device_id")
    rows = [tuple(r) for r in hist.collect()]
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for u, d in rows:
        if u is not None:
            find(("u", u))
            if d is not None:
                a, b = find(("u", u)), find(("d", d))
                if a != b:
                    parent[a] = b
    groups = collections.defaultdict(list)
    for node in list(parent):
        groups[find(node)].append(node)
    expected = {}
    for nodes in groups.values():
        users = sorted(n[1] for n in nodes if n[0] == "u")
        devices = {n[1] for n in nodes if n[0] == "d"}
        anon = sum(1 for u, d in rows if u is None and d in devices)
        for u in users:
            expected[u] = (users[0], len(users), len(devices), anon)
    got = {r["user_id"]: (r["component"], r["users"], r["devices"], r["anonymous_events"])
           for r in job_mod.device_user_components(spark, f"{data_dir}/sf0.01").collect()}
    assert got == expected


def test_dedup_keeps_latest_version_per_id(spark, data_dir):
    from daybook.plans import jobs as job_mod
    root = f"{data_dir}/odd"
    import os
    if not os.path.exists(root):
        root = f"{data_dir}/sf0.01"
    hist = job_mod.event_history(spark, root)
    out = job_mod.dedup_event_history(spark, root)
    assert out.count() == hist.select("id").distinct().count() == out.select("id").distinct().count()
    best = hist.groupBy("id").agg(F.max("insert_dtime").alias("m"))
    assert out.join(best, "id").where(F.col("insert_dtime") != F.col("m")).count() == 0
    assert out.exceptAll(hist).count() == 0


def test_long_device_paths_are_one_component(spark):
    from daybook.operators.components import device_user_components
    # user k shares device k with user k + 1; the smallest ids sit at both ends
    rows = [(f"u{(i * 37) % 300:03d}", f"d{d}") for i in range(300) for d in (i, i + 1)]
    got = device_user_components(spark.createDataFrame(rows, "user_id string, device_id string")).collect()
    assert len(got) == 300 and {(r["component"], r["users"], r["devices"]) for r in got} == {("u000", 300, 301)}


def test_circular_links_raise(spark):
    import pytest
    from daybook.operators.linked_list import rank_chains
    ring = spark.createDataFrame([("a", "u", "b"), ("b", "u", "a")], "event_id string, user_id string, event_previous_id string")
    with pytest.raises(ValueError):
        rank_chains(ring)
