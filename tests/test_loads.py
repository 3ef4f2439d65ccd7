"""Loads into the event table: reruns, empty days, rejects, gates and merges."""

import datetime as dt
from pathlib import Path

import pytest

from daybook.operators import quality
from daybook.operators.history import admit_increment, dedup_event_history, replace_day_diff, upsert_increment
from daybook.plans import pipeline
from daybook.plans.store import EVENT_TABLE_SCHEMA, STAGING_SCHEMA, EventStore, read_event, seed_event_table
from daybook.schema import EVENT_NAMES, TABLE_NAMES
from daybook.session import load_time_literal, new_work_dir

D1, D2 = "2021-05-01", "2021-05-02"


def event_rows(spark, rows, with_table_cols=False):
    """rows: (id, created_at, user_id[, insert_dtime, event_date])."""
    full = []
    for r in rows:
        vals = {n: None for n in TABLE_NAMES}
        vals.update(id=r[0], created_at=r[1], user_id=r[2], event_source="APP")
        if with_table_cols:
            vals.update(insert_dtime=r[3], event_date=r[4])
        full.append(tuple(vals[n] for n in (TABLE_NAMES if with_table_cols else EVENT_NAMES)))
    return spark.createDataFrame(full, EVENT_TABLE_SCHEMA if with_table_cols else STAGING_SCHEMA)


def ts(day, h):
    return dt.datetime.fromisoformat(day) + dt.timedelta(hours=h)


def store_with_history(spark):
    store = EventStore(new_work_dir(spark, "test"))
    old = event_rows(spark, [
        ("o1", ts(D1, 1), "u1", dt.datetime(2021, 4, 1), dt.date(2021, 5, 1)),
        ("o2", ts("2021-04-30", 1), "u1", dt.datetime(2021, 4, 1), dt.date(2021, 4, 30)),
        ("o3", None, "u2", dt.datetime(2021, 4, 1), None),
    ], with_table_cols=True)
    seed_event_table(store, old)
    return store


def load(spark, store, rows, day, **options):
    inc = event_rows(spark, rows)
    pipeline.load_increment(spark, store, inc, [day], load_time_literal(), fixed_day=day, **options)


def content(spark, store):
    return sorted((r["id"], str(r["event_date"])) for r in read_event(spark, store).collect())


def test_replace_day_is_idempotent_and_leaves_other_days(spark):
    store = store_with_history(spark)
    inc1 = [("n1", ts(D1, 2), "u1"), ("n1", ts(D1, 3), "u1"), ("late", ts(D2, 1), "u1"),
            (None, ts(D1, 4), "u1"), ("long", ts(D1, 5), "x" * 257), ("mid", ts(D1, 0), "u3")]
    load(spark, store, inc1, D1)
    first = content(spark, store)
    load(spark, store, [("d2", ts(D2, 1), "u1")], D2)
    load(spark, store, inc1, D1)
    assert content(spark, store) == sorted(first + [("d2", D2)])
    assert ("mid", D1) in first and ("late", D1) not in first and ("o1", D1) not in first
    assert [r for r in first if r[0] == "n1"] == [("n1", D1), ("n1", D1)]
    rejected = {r["reason"] for r in spark.read.parquet(store.rejected).collect()}
    assert rejected == {"null_id", "too_long", "out_of_day"}


def test_empty_day_clears_its_partition(spark):
    store = store_with_history(spark)
    load(spark, store, [], D1)
    assert ("o1", D1) not in content(spark, store)
    assert ("o2", "2021-04-30") in content(spark, store)


def test_gates_report_and_raise(spark):
    empty = spark.createDataFrame([], "id string")
    rep = quality.nonempty_report({"staged": empty, "other": spark.range(2)})
    assert {r["subject"]: (r["observed"], r["passed"]) for r in rep.collect()} == \
        {"staged": (0, False), "other": (2, True)}
    with pytest.raises(quality.GateFailed):
        quality.assert_passed(rep, "check_tables_nonempty")
    quality.assert_passed(rep, "check_tables_nonempty", allow_empty=True)
    target = spark.createDataFrame([("a",), ("a",)], "id string")
    inc = spark.createDataFrame([("a",), ("b",), (None,)], "id string")
    rep = {r["mode"]: (r["staged_ids"], r["found_ids"], r["passed"])
           for r in quality.increment_loaded_report(target, inc).collect()}
    assert rep == {"any": (2, 1, True), "all": (2, 1, False)}


def test_query_gate(spark):
    spark.range(3).createOrReplaceTempView("numbers")
    found = quality.query_returns_rows(spark, "SELECT id FROM numbers WHERE id > :low", {"low": 1})
    nothing = quality.query_returns_rows(spark, "SELECT id FROM numbers WHERE id > :low", {"low": 9})
    assert (found.first()["observed"], found.first()["passed"]) == (1, True)
    assert (nothing.first()["observed"], nothing.first()["passed"]) == (0, False)
    quality.assert_passed(found, "check_query_returns_rows")
    with pytest.raises(quality.GateFailed):
        quality.assert_passed(nothing, "check_query_returns_rows")


def test_a_stopped_backfill_loads_only_unfinished_days(spark, data_dir, monkeypatch):
    from daybook.plans import jobs
    root, days = f"{data_dir}/sf0.001", [f"2021-05-0{d}" for d in range(1, 7)]
    store = EventStore(new_work_dir(spark, "stopped"))
    seed_event_table(store, jobs.event_history(spark, root))
    load_increment, loads = pipeline.load_increment, []

    def stops_at_the_third_group(spark, store, increment, some, *args, **options):
        loads.append(list(some))
        if len(loads) == 3:
            raise RuntimeError("stopped")
        return load_increment(spark, store, increment, some, *args, **options)

    monkeypatch.setattr(pipeline, "load_increment", stops_at_the_third_group)
    with pytest.raises(RuntimeError):
        pipeline.backfill(spark, root, store, days[0], days[-1], days_at_once=2)
    assert sorted(pipeline.done_days(spark, store)) == days[:4]
    assert pipeline.resume_backfill(spark, root, store, days[0], days[-1]) == days[4:]
    assert sorted(pipeline.done_days(spark, store)) == days and loads[3:] == [days[4:]]
    whole = EventStore(new_work_dir(spark, "whole"))
    seed_event_table(whole, jobs.event_history(spark, root))
    pipeline.backfill(spark, root, whole, days[0], days[-1], rebuild=False)
    a, b = (read_event(spark, s).drop("insert_dtime") for s in (store, whole))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_failed_gate_leaves_the_table(spark):
    store = store_with_history(spark)
    before = content(spark, store)
    with pytest.raises(quality.GateFailed):
        pipeline.stage_day(spark, store, D1, allow_empty=False)
    assert content(spark, store) == before


def test_upsert_and_dedup(spark):
    old = event_rows(spark, [
        ("a", ts(D1, 1), "u1", dt.datetime(2021, 4, 1), dt.date(2021, 5, 1)),
        ("a", ts(D1, 2), "u1", dt.datetime(2021, 4, 2), dt.date(2021, 5, 1)),
        ("b", ts("2021-04-20", 1), "u1", dt.datetime(2021, 4, 1), dt.date(2021, 4, 20)),
    ], with_table_cols=True)
    dd = {r["id"]: r["created_at"] for r in dedup_event_history(old).collect()}
    assert dd == {"a": ts(D1, 2), "b": ts("2021-04-20", 1)}
    inc, _ = admit_increment(event_rows(spark, [("b", ts(D1, 5), "u9"), ("b", ts(D1, 6), "u9"),
                                                ("c", ts(D1, 1), "u1")]), D1)
    merged = upsert_increment(old, inc, load_time_literal())
    got = sorted((r["id"], r["created_at"], str(r["event_date"])) for r in merged.collect())
    assert got == [("a", ts(D1, 1), D1), ("a", ts(D1, 2), D1), ("b", ts(D1, 6), D1), ("c", ts(D1, 1), D1)]


def test_replace_day_diff(spark):
    old = event_rows(spark, [("s", ts(D1, 1), "u"), ("c", ts(D1, 1), "u"), ("r", ts(D1, 1), "u")])
    new = event_rows(spark, [("s", ts(D1, 1), "u"), ("c", ts(D1, 2), "u"), ("n", ts(D1, 1), "u")])
    got = {r["id"]: (r["status"], r["old_rows"], r["new_rows"]) for r in replace_day_diff(old, new).collect()}
    assert got == {"s": ("same", 1, 1), "c": ("changed", 1, 1), "r": ("removed", 1, 0), "n": ("added", 0, 1)}


def test_contract_report_is_kept(spark):
    store = store_with_history(spark)
    load(spark, store, [("n1", ts(D1, 2), "u1"), ("n1", ts(D1, 3), "u1")], D1)
    rep = {r["check"]: r["observed"] for r in spark.read.parquet(store.path("reports/column_contract")).collect()}
    assert rep == {"null_id": 0, "too_long": 0, "repeated_id": 1}


def test_strict_load_stops_before_writing(spark):
    store = store_with_history(spark)
    before = sorted(map(tuple, read_event(spark, store).select("id", "event_date").collect()), key=str)
    rows = [(None, ts(D1, 2), "u1"), ("x" * 257, ts(D1, 3), "u1"), ("n1", ts(D1, 4), "u1")]
    with pytest.raises(quality.GateFailed) as stop:
        load(spark, store, rows, D1, strict=True)
    assert {(r["check"], r["observed"]) for r in stop.value.rows} == {("null_id", 1), ("too_long", 1)}
    assert sorted(map(tuple, read_event(spark, store).select("id", "event_date").collect()), key=str) == before
    load(spark, store, rows, D1)
    assert [i for i, day in content(spark, store) if day == D1] == ["n1"]
    rep = {r["check"]: r["observed"] for r in spark.read.parquet(store.path("reports/column_contract")).collect()}
    assert rep == {"null_id": 1, "too_long": 1, "repeated_id": 0}


def test_day_order_does_not_matter(spark, data_dir):
    from daybook.plans import jobs
    root = f"{data_dir}/sf0.001"
    days = ["2021-05-03", "2021-05-01", "2021-05-02"]
    one_by_one = EventStore(new_work_dir(spark, "order"))
    seed_event_table(one_by_one, jobs.event_history(spark, root))
    for day in days:
        pipeline.load_increment(spark, one_by_one, jobs.increment_of(spark, root, day), [day],
                                load_time_literal(), fixed_day=day)
    together = EventStore(new_work_dir(spark, "together"))
    seed_event_table(together, jobs.event_history(spark, root))
    pipeline.backfill(spark, root, together, "2021-05-01", "2021-05-03", rebuild=False)
    a = read_event(spark, one_by_one).drop("insert_dtime")
    b = read_event(spark, together).drop("insert_dtime")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
