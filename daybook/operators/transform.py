"""Turn landed feed records into typed event rows, setting bad records aside.

Each feed is one ``FeedSpec``; app and web records go through the same projection:
parse the event time, parse the payload once as VARIANT, find the first reason a record
cannot become an event, and read the declared payload keys into prefixed columns.  The
whole transform is a single narrow projection with no shuffle and no Python.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from daybook.functions.payloads import INTEGER_KINDS, is_object, json_path, kind_at, parse_payload, read_key
from daybook.functions.timestamps import parse_event_time
from daybook.schema import (
    APP_PAYLOAD_TYPES, EVENT_NAMES, EVENT_TYPES, FEED_SPECS, PLAIN_FIELDS, FeedSpec, normalize_name,
)

RECORD_KEY = ["workspace", "feed", "dt", "record_id"]
QUARANTINE_NAMES = ["workspace", "feed", "dt", "record_id", "ID", "reason", "raw"]


def feed_specs_from_table(feeds: DataFrame) -> dict[str, FeedSpec]:
    """Feed specs as configured in the (fixed-size) feeds table.

    The allow-list of a feed names the payload keys it keeps; their types come from the
    declared app payload types, defaulting to text.  Feeds without an allow-list keep
    the declared nested keys of their spec.
    """
    specs: dict[str, FeedSpec] = {}
    for row in feeds.collect():
        base = FEED_SPECS.get(row["feed"])
        allow = row["allowlist"]
        if allow is not None:
            keys = {k: APP_PAYLOAD_TYPES.get(k, T.StringType()) for k in allow}
        else:
            keys = dict(base.payload_keys) if base else {}
        specs[row["feed"]] = FeedSpec(
            feed=row["feed"], tag=row["tag"], payload_field=row["payload_field"],
            prefix=row["prefix"], payload_keys=keys,
            own_fields=base.own_fields if base else (),
            allowlist=tuple(allow) if allow is not None else None,
        )
    return specs


def _kind_column(path: str) -> str:
    return "_kind_" + path.replace(".", "_")


def reject_reason(spec: FeedSpec, payload: Column, created_at: Column) -> Column:
    """First reason a record is bad: 'created_at', 'payload', then each mistyped key.

    Expects the ``_kind_<key>`` columns that ``classify_records`` adds for typed keys.
    """
    text = F.col(spec.payload_field)
    reason = (F.when(F.col("CREATED_AT").isNotNull() & created_at.isNull(), F.lit("created_at"))
              .when(text.isNotNull() & ~F.coalesce(is_object(payload, text), F.lit(False)), F.lit("payload")))
    for path, dtype in spec.payload_keys.items():
        if isinstance(dtype, (T.LongType, T.BooleanType)):
            kind = F.col(_kind_column(path))
            ok = kind.isin(*INTEGER_KINDS) if isinstance(dtype, T.LongType) else (kind == "BOOLEAN")
            reason = reason.when(kind.isNotNull() & (kind != "VOID") & ~ok, F.lit(path))
    return reason


def classify_records(records: DataFrame, spec: FeedSpec) -> DataFrame:
    """Records of one feed with ``_created_at``, ``_payload`` and ``_reason`` added.

    The payload is parsed once, and the JSON kind of each typed key is computed once in
    its own projection, then shared by the reason and the typed read.
    """
    parsed = records.select(
        "*",
        parse_event_time(F.col("CREATED_AT")).alias("_created_at"),
        parse_payload(F.col(spec.payload_field)).alias("_payload"),
    )
    typed = [p for p, t in spec.payload_keys.items() if isinstance(t, (T.LongType, T.BooleanType))]
    kinds = parsed.select("*", *[kind_at(F.col("_payload"), p).alias(_kind_column(p)) for p in typed])
    return kinds.withColumn("_reason", reject_reason(spec, F.col("_payload"), F.col("_created_at")))


def event_columns(spec: FeedSpec) -> list[str]:
    """The event columns a feed fills, in table order, then any further payload columns."""
    own = {normalize_name(f) for f in PLAIN_FIELDS if f not in ("PLATFORM", "DEVICE_TYPE", "USER_EMAIL")}
    own |= {normalize_name(f) for f in spec.own_fields}
    own |= {"created_at", "event_source"}
    payload = [spec.column_for(p) for p in spec.payload_keys]
    own |= set(payload)
    extra = sorted(c for c in set(payload) if c not in EVENT_TYPES)
    return [n for n in EVENT_NAMES if n in own] + extra


def typed_exprs(spec: FeedSpec) -> dict[str, Column]:
    """Expressions from a classified record to the feed's event columns, by name."""
    exprs: dict[str, Column] = {}
    types = dict(EVENT_TYPES)
    types.update({spec.column_for(p): t for p, t in spec.payload_keys.items() if spec.column_for(p) not in types})
    for f in PLAIN_FIELDS:
        exprs[normalize_name(f)] = F.col(f)
    exprs["created_at"] = F.col("_created_at")
    exprs["event_source"] = F.lit(spec.tag)
    for path, dtype in spec.payload_keys.items():
        if isinstance(dtype, T.LongType):
            value = F.when(F.col(_kind_column(path)).isin(*INTEGER_KINDS),
                           F.try_variant_get(F.col("_payload"), json_path(path), "bigint"))
        elif isinstance(dtype, T.BooleanType):
            value = F.when(F.col(_kind_column(path)) == "BOOLEAN",
                           F.try_variant_get(F.col("_payload"), json_path(path), "boolean"))
        else:
            value = read_key(F.col("_payload"), path, dtype, F.col(spec.payload_field))
        exprs[spec.column_for(path)] = value
    return {n: exprs[n].cast(types[n]) for n in event_columns(spec)}


def typed_projection(spec: FeedSpec) -> list[Column]:
    return [e.alias(n) for n, e in typed_exprs(spec).items()]


def typed_events(classified: DataFrame, spec: FeedSpec, keep: Iterable[str] = ("dt",)) -> DataFrame:
    """Good records of one feed as event rows (the feed's columns plus ``keep``)."""
    return classified.where(F.col("_reason").isNull()).select(*typed_projection(spec), *keep)


def quarantined(classified: DataFrame, spec: FeedSpec) -> DataFrame:
    """Bad records of one feed with their first reason and the offending text."""
    raw = F.when(F.col("_reason") == "created_at", F.col("CREATED_AT")).otherwise(F.col(spec.payload_field))
    return (classified.where(F.col("_reason").isNotNull())
            .select("workspace", "feed", "dt", "record_id", "ID",
                    F.col("_reason").alias("reason"), raw.alias("raw")))


def to_event_frame(df: DataFrame, extra: Iterable[str] = ("dt",)) -> DataFrame:
    """All 22 event columns in table order (NULL where absent), plus ``extra``."""
    present = set(df.columns)
    cols = [(F.col(n) if n in present else F.lit(None)).cast(t).alias(n) for n, t in EVENT_TYPES.items()]
    return df.select(*cols, *extra)


def union_feeds(frames: Iterable[DataFrame], extra: Iterable[str] = ("dt",)) -> DataFrame:
    """Stack feeds by column name into the 22-column table, NULL-filling missing columns."""
    frames = list(frames)
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return to_event_frame(out, extra)


def split_feeds(records: DataFrame, specs: dict[str, FeedSpec] | None = None) -> dict[str, DataFrame]:
    """Classified records per feed (records of feeds without a spec are ignored)."""
    specs = specs or FEED_SPECS
    return {feed: classify_records(records.where(F.col("feed") == feed), spec)
            for feed, spec in specs.items()}


def process_records(records: DataFrame, specs: dict[str, FeedSpec] | None = None) -> tuple[DataFrame, DataFrame]:
    """(events, quarantine) for landed records of any feeds: 22 columns + dt, and bad rows."""
    specs = specs or FEED_SPECS
    classified = split_feeds(records, specs)
    events = union_feeds([typed_events(c, specs[f]) for f, c in classified.items()])
    bad = [quarantined(c, specs[f]) for f, c in classified.items()]
    quarantine = bad[0]
    for b in bad[1:]:
        quarantine = quarantine.unionByName(b)
    return events, quarantine


def classify_all(records: DataFrame, specs: dict[str, FeedSpec] | None = None, keep: Iterable[str] = ()) -> DataFrame:
    """One frame of every record with its event columns, reason and ``keep`` columns, for a single pass.

    Writers split this frame into the processed zone (reason NULL) and the quarantine;
    the source ``ID`` travels as ``source_id`` because column names are case-insensitive.
    """
    specs = specs or FEED_SPECS
    parts = []
    for feed, spec in specs.items():
        c = classify_records(records.where(F.col("feed") == feed), spec)
        raw = F.when(F.col("_reason") == "created_at", F.col("CREATED_AT")).otherwise(F.col(spec.payload_field))
        good_cols = [F.when(F.col("_reason").isNull(), e).alias(n) for n, e in typed_exprs(spec).items()]
        parts.append(c.select(*good_cols, *keep, "dt", "workspace", "feed", "record_id",
                              F.col("ID").alias("source_id"), F.col("_reason").alias("reason"), raw.alias("raw")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p, allowMissingColumns=True)
    return out


def quarantine_of(classified_all: DataFrame) -> DataFrame:
    """The quarantine rows of a ``classify_all`` frame, in quarantine column order."""
    return (classified_all.where(F.col("reason").isNotNull())
            .select("workspace", "feed", "dt", "record_id", F.col("source_id").alias("ID"), "reason", "raw"))
