"""Tables of a store can be declared in the catalog and queried by name."""

from daybook.plans import jobs
from daybook.plans.catalog import create_tables, truncate_staging
from daybook.plans.store import EventStore, read_staging, seed_event_table
from daybook.plans.sql_steps import run_sql_steps
from daybook.session import new_work_dir


def test_tables_are_created_and_queryable(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    store = EventStore(new_work_dir(spark, "catalog"))
    seed_event_table(store, jobs.event_history(spark, root))
    names = create_tables(spark, store, "daybook_test")
    assert names == ["daybook_test.event", "daybook_test.event_inc", "daybook_test.event_sequence"]
    create_tables(spark, store, "daybook_test")  # a second call changes nothing
    n = spark.sql("SELECT count(*) FROM daybook_test.event").first()[0]
    assert n == jobs.event_history(spark, root).count()
    out = run_sql_steps(spark, [
        "SELECT count(*) AS n FROM daybook_test.event WHERE event_date = date_sub(CAST(:ds AS DATE), 1)",
        "SELECT '{}' AS literal, :ds AS ds",
    ], {"ds": "2021-05-01"}).first()
    assert (out["literal"], out["ds"]) == ("{}", "2021-05-01")


def test_truncate_staging(spark):
    store = EventStore(new_work_dir(spark, "truncate"))
    spark.range(3).selectExpr("CAST(id AS STRING) AS id").write.parquet(store.staging)
    truncate_staging(spark, store)
    assert read_staging(spark, store).count() == 0


def test_clustered_tables_join_without_a_shuffle(spark, data_dir):
    from daybook.plans.catalog import cluster_tables
    from daybook.session import load_time_literal
    root = f"{data_dir}/sf0.001"
    store = EventStore(new_work_dir(spark, "clustered"))
    event, sequence = cluster_tables(spark, store, jobs.event_history(spark, root), load_time_literal(), "daybook_join")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = spark.sql(f"SELECT e.created_at, s.event_next_id FROM {event} e JOIN {sequence} s ON e.id = s.event_id")
        plan = joined._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and "Exchange" not in plan
        assert joined.count() >= spark.table(sequence).count()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
