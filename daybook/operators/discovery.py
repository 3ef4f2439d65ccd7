"""Discover the key paths present in payloads, with value kinds and column-name clashes.

Payloads are parsed once as VARIANT and walked one object level per step.  A record keeps
its paths in one row, so a path that it holds twice counts once and nothing is shuffled
before the final count.  Every step is stored in the checkpoint folder, so no level is
parsed again.  The walk ends when no value left is an object, whatever the depth.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daybook.functions.payloads import INTEGER_KINDS, parse_payload
from daybook.session import shared_dir


def value_kind(v: Column) -> Column:
    """JSON kind of a variant value: string, integer, number, boolean, array, object, null."""
    k = F.schema_of_variant(v)
    # Integers too long for BIGINT are decimals of 19 or more digits; 5.0 is a short decimal.
    return (F.when(k == "STRING", "string")
            .when(k.isin(*INTEGER_KINDS) | k.rlike(r"^DECIMAL\((19|[23]\d),0\)$"), "integer")
            .when(k.startswith("DECIMAL") | k.isin("DOUBLE", "FLOAT"), "number")
            .when(k == "BOOLEAN", "boolean")
            .when(k.startswith("ARRAY"), "array")
            .when(k.startswith("OBJECT"), "object")
            .when(k == "VOID", "null")
            .otherwise(F.lower(k)))


def leaf_paths(payloads: DataFrame) -> DataFrame:
    """(feed, path, kind) per record and leaf path; ``payloads`` holds (feed, text).

    Texts that are NULL or not a JSON object are skipped.  A path that one record holds with
    several kinds of values has the kind 'mixed'.
    """
    shared_dir(payloads.sparkSession)
    none = F.array().cast("array<struct<path:string,kind:string>>")

    def entries(path: Column | None, value: Column) -> Column:
        """Keys of an object as (path, kind, value)."""
        return F.transform(F.map_entries(value.cast("map<string,variant>")), lambda e: F.struct(
            (e["key"] if path is None else F.concat_ws(".", path, e["key"])).alias("path"),
            value_kind(e["value"]).alias("kind"), e["value"].alias("value")))

    found = (payloads.select("feed", parse_payload(F.col("text")).alias("v"))
             .where(F.schema_of_variant("v").startswith("OBJECT"))
             .select("feed", none.alias("leaves"), entries(None, F.col("v")).alias("level")))
    while True:
        is_object = lambda e: e["kind"] == "object"
        new = F.transform(F.filter("level", lambda e: ~is_object(e)), lambda e: F.struct(e["path"], e["kind"]))
        found = found.select("feed", F.concat("leaves", new).alias("leaves"),
                             F.filter("level", is_object).alias("level")).checkpoint()
        if found.where(F.size("level") > 0).limit(1).count() == 0:
            break
        found = found.withColumn("level", F.flatten(F.transform("level", lambda e: entries(e["path"], e["value"]))))
    held_as = lambda p: F.filter(F.array_distinct("leaves"), lambda x: x["path"] == p)
    paths = F.array_distinct(F.transform("leaves", lambda x: x["path"]))
    return found.select("feed", F.explode(F.transform(paths, lambda p: F.struct(
        p.alias("path"), F.when(F.size(held_as(p)) == 1, held_as(p)[0]["kind"]).otherwise("mixed").alias("kind")))).alias("leaf")
    ).select("feed", "leaf.path", "leaf.kind")


def discover_payload_keys(payloads: DataFrame, prefixes: dict[str, str]) -> DataFrame:
    """One row per (feed, leaf path): column name, value kind, rows holding it, clashes."""
    leaves = leaf_paths(payloads)
    per_path = leaves.groupBy("feed", "path").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.collect_set("kind").alias("_kinds"))
    prefix = F.coalesce(*[F.when(F.col("feed") == f, F.lit(p)) for f, p in prefixes.items()], F.lit(""))
    column = F.regexp_replace(F.lower(F.concat(prefix, F.col("path"))), r"\.", "_")
    clash = F.count(F.lit(1)).over(Window.partitionBy("feed", "column_name")) > 1
    return (per_path.select("feed", "path", column.alias("column_name"),
                            F.when(F.size("_kinds") == 1, F.col("_kinds")[0]).otherwise("mixed").alias("value_kind"),
                            "n_rows")
            .withColumn("collides", clash))


def spec_with_discovered_keys(spec, discovered: DataFrame):
    """A copy of ``spec`` that keeps every discovered leaf path of its feed as text.

    Keys declared in ``spec`` keep their types.  Two paths that would become the same
    column raise ``ValueError``.
    """
    from dataclasses import replace

    from pyspark.sql import types as T

    rows = (discovered.where(F.col("feed") == spec.feed).select("path", "column_name", "collides")
            .orderBy("path").collect())
    clashes = sorted({r["column_name"] for r in rows if r["collides"]})
    if clashes:
        raise ValueError(f"payload paths of {spec.feed} collide on columns {clashes}")
    keys = {r["path"]: spec.payload_keys.get(r["path"], T.StringType()) for r in rows}
    return replace(spec, payload_keys=keys, allowlist=None)
