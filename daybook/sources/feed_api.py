"""Read a feed service as a Spark data source: one input partition per (workspace, feed, day).

Executors fetch the pages, not the driver: each partition asks its transport for the first
page of its day, follows the continuation token until the last page, and returns one row per
page ``(workspace, feed, dt, page, body)`` with the response as JSON text.  Error pages are
returned like any other page, so the error guard can inspect them before anything lands::

    pages = fetch_pages(spark, "2021-05-01", "2021-05-31", workspaces=["main"], run_id="2021060101",
                        url="https://service.example/v0", token_env="FEED_TOKEN")

The default transport, ``http``, GETs ``<url>/<workspace>/<feed>?from=<day>&to=<day+1>
[&offset=<token>]`` with a bearer token read from the environment variable named by
``token_env`` (never from options), a timeout and bounded retries.  ``transport`` may also name
another subclass of ``Transport`` as ``module:class``; it is made from the reader's options.
"""

from __future__ import annotations

import datetime as _dt
import importlib
import json
import os
import time
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.types import DateType, IntegerType, StringType, StructField, StructType

PAGES_SCHEMA = StructType([
    StructField("workspace", StringType()),
    StructField("feed", StringType()),
    StructField("dt", DateType()),
    StructField("page", IntegerType()),
    StructField("body", StringType()),
])


class FeedDay(InputPartition):
    def __init__(self, workspace: str, feed: str, day: str):
        self.workspace = workspace
        self.feed = feed
        self.day = day


class Transport:
    """Asks a feed service for the pages of one day."""

    def get(self, workspace: str, feed: str, day: str, offset: str | None) -> dict:
        """The page that ``offset`` continues, or the first one."""
        raise NotImplementedError

    def pages(self, workspace: str, feed: str, day: str) -> Iterator[dict]:
        """All pages up to the last one or the first error."""
        offset, followed = None, set()
        while offset not in followed:
            followed.add(offset)
            page = self.get(workspace, feed, day, offset)
            yield page
            offset = page.get("offset")
            if page.get("error") is not None or not offset:
                return
        raise RuntimeError(f"fetch of {feed} {day} repeats the continuation token {offset!r}")


class HttpTransport(Transport):
    """GETs pages over HTTPS."""

    def __init__(self, url: str, token_env: str | None, timeout: float = 30.0, retries: int = 3):
        self.url = url.rstrip("/")
        self.token_env = token_env
        self.timeout = timeout
        self.retries = retries

    def get(self, workspace: str, feed: str, day: str, offset: str | None) -> dict:
        import urllib.error
        import urllib.parse
        import urllib.request
        end = str(_dt.date.fromisoformat(day) + _dt.timedelta(days=1))
        query = {"from": day, "to": end}
        if offset:
            query["offset"] = offset
        req = urllib.request.Request(f"{self.url}/{urllib.parse.quote(workspace, safe='')}/{urllib.parse.quote(feed, safe='')}?{urllib.parse.urlencode(query)}")
        if self.token_env and os.environ.get(self.token_env):
            req.add_header("Authorization", f"Bearer {os.environ[self.token_env]}")
        for attempt in range(self.retries + 1):
            try:
                with urllib.request.urlopen(req, timeout=self.timeout) as resp:
                    return json.loads(resp.read().decode("utf-8"))
            except urllib.error.HTTPError as answer:
                # Other client errors are the service's answer and reach the guard as a page.
                if answer.code < 500 and answer.code != 429:
                    return {"records": [], "error": answer.read().decode("utf-8", "replace") or str(answer.code), "offset": None}
                if attempt == self.retries:
                    raise
                time.sleep(2 ** attempt)
            except OSError:
                if attempt == self.retries:
                    raise
                time.sleep(2 ** attempt)
        raise RuntimeError("unreachable")


def make_transport(options: dict) -> Transport:
    kind = options.get("transport", "http")
    if kind == "http":
        return HttpTransport(options["url"], options.get("token_env"),
                             float(options.get("timeout", 30)), int(options.get("retries", 3)))
    module, _, name = kind.partition(":")
    return getattr(importlib.import_module(module), name)(options)


class FeedPagesReader(DataSourceReader):
    def __init__(self, options: dict):
        self.options = dict(options)

    def partitions(self):
        feeds = [f.strip() for f in self.options["feeds"].split(",") if f.strip()]
        start = _dt.date.fromisoformat(self.options["start"])
        end = _dt.date.fromisoformat(self.options.get("end", self.options["start"]))
        days = [str(start + _dt.timedelta(days=i)) for i in range((end - start).days + 1)]
        workspaces = json.loads(self.options["workspaces"])
        return [FeedDay(w, f, d) for w in workspaces for f in feeds for d in days]

    def read(self, partition: FeedDay):
        transport = make_transport(self.options)
        day = _dt.date.fromisoformat(partition.day)
        run_id = self.options.get("run_id")
        for i, page in enumerate(transport.pages(partition.workspace, partition.feed, partition.day)):
            body = {**page, "page": i, "run_id": None if run_id is None else int(run_id)}
            yield (partition.workspace, partition.feed, day, i, json.dumps(body, ensure_ascii=False, default=str))


def register(spark) -> None:
    """Register the ``feed_pages`` format and ship this package to the workers."""
    from daybook.session import ship_package
    ship_package(spark)
    spark.dataSource.register(FeedPagesSource)


class FeedPagesSource(DataSource):
    """``spark.read.format("feed_pages")``: pages of feed days, fetched on executors."""

    @classmethod
    def name(cls) -> str:
        return "feed_pages"

    def schema(self):
        return PAGES_SCHEMA

    def reader(self, schema: StructType) -> DataSourceReader:
        return FeedPagesReader(self.options)


def fetch_pages(spark: SparkSession, start: str, end: str, workspaces: list[str],
                feeds: str = "App events,Web events", **options: str) -> DataFrame:
    """Pages of every workspace, feed and day of [start, end]; ``options`` as in the module text."""
    register(spark)
    return (spark.read.format("feed_pages").options(start=start, end=end, feeds=feeds, workspaces=json.dumps(workspaces), **options)
            .load())
