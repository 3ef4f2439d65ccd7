"""Connected components by alternating star contractions, and the user-device grouping.

Each round links every node's larger neighbours to the smallest node it sees (large star),
then every node's smaller neighbours to the smallest of them (small star).  The edge list
never grows, and paths of any length fold up in about logarithmically many rounds.  Every
step is a grouped minimum followed by a plain join, written to the shared folder and read
back: the next plan starts from real file sizes, a lost executor costs no history, and a
hub node's rows can be split by adaptive skew handling.  The loop ends only when every node
points straight at its component's smallest node.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.session import new_work_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (its first two columns, any orderable
    type): component is the smallest node reachable.  Self-links and NULL ends are ignored."""
    spark = edges.sparkSession
    work = new_work_dir(spark, "components")
    steps = iter(range(1, 10**9))

    def stored(df: DataFrame) -> DataFrame:
        path = f"{work}/{next(steps)}"
        df.write.parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    a, b = (F.col(f"`{c}`") for c in edges.columns[:2])
    links = stored(edges.where(a != b).select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo")).distinct())
    while not _all_stars(links):
        both = links.select(F.col("hi").alias("node"), F.col("lo").alias("near")).unionAll(links.select("lo", "hi"))
        root = stored(both.groupBy("node").agg(F.least("node", F.min("near")).alias("root")))
        links = stored(both.where("near > node").join(root, "node")
                       .select(F.col("near").alias("hi"), F.col("root").alias("lo")).distinct())
        root = stored(links.groupBy("hi").agg(F.min("lo").alias("root")))
        lower = links.join(root, "hi").where("lo != root").select(F.col("lo").alias("hi"), F.col("root").alias("lo"))
        links = stored(lower.unionAll(root.select("hi", F.col("root").alias("lo"))).distinct())
    return (links.select(F.col("hi").alias("node"), F.col("lo").alias("component"))
            .unionAll(links.select("lo", F.col("lo").alias("component")).distinct()))


def _all_stars(links: DataFrame) -> bool:
    """Whether each linked node has one link, to a node that is itself unlinked."""
    split = links.groupBy("hi").count().where("count > 1").select("hi")
    chained = links.select("hi").join(links.select(F.col("lo").alias("hi")).distinct(), "hi", "left_semi")
    return split.unionAll(chained).limit(1).count() == 0


def user_labels(edges: DataFrame, users: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(user_id, comp) and (device_id, comp): smallest user id of each component."""
    # Users and devices share one namespace; "0" sorts users first, so roots are users.
    ends = edges.select(F.concat(F.lit("0"), "user_id"), F.concat(F.lit("1"), "device_id"))
    node = connected_components(ends).select(
        F.substring("node", 1, 1).alias("kind"), F.expr("substring(node, 2)").alias("id"),
        F.expr("substring(component, 2)").alias("comp"))
    found = node.where("kind = '0'").select(F.col("id").alias("user_id"), "comp")
    label = users.join(found, "user_id", "left").select("user_id", F.coalesce("comp", "user_id").alias("comp"))
    return label, node.where("kind = '1'").select(F.col("id").alias("device_id"), "comp")


def device_user_components(event: DataFrame) -> DataFrame:
    """Per user: its component, the component's user and device counts, and the number
    of anonymous events whose device belongs to the component."""
    edges = (event.where(F.col("user_id").isNotNull() & F.col("device_id").isNotNull())
             .select("user_id", "device_id").distinct())
    users = event.where(F.col("user_id").isNotNull()).select("user_id").distinct()
    label, dev = user_labels(edges, users)
    n_users = label.groupBy("comp").agg(F.count(F.lit(1)).alias("users"))
    n_devices = dev.groupBy("comp").agg(F.count(F.lit(1)).alias("devices"))
    anon = (event.where(F.col("user_id").isNull() & F.col("device_id").isNotNull())
            .groupBy("device_id").agg(F.count(F.lit(1)).alias("_n")))
    n_anon = anon.join(dev, "device_id").groupBy("comp").agg(F.sum("_n").alias("anonymous_events"))
    return (label.join(n_users, "comp").join(n_devices, "comp", "left").join(n_anon, "comp", "left")
            .select("user_id", F.col("comp").alias("component"), F.col("users").cast("long"),
                    F.coalesce("devices", F.lit(0)).cast("long").alias("devices"),
                    F.coalesce("anonymous_events", F.lit(0)).cast("long").alias("anonymous_events")))
