"""Session helpers: time zone, a shared work folder and load-time stamps."""

from __future__ import annotations

import datetime as _dt
import os
import tempfile
import uuid

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F


def ensure_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC; event times are UTC wall-clock values."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_dir(spark: SparkSession) -> str:
    """Folder shared by all executors, taken from ``spark.checkpoint.dir``.

    On a cluster that setting names shared storage, and RDD checkpoints go there too.
    Only when neither it nor a checkpoint directory is set and the master is local is a
    fresh local folder made and registered as the checkpoint directory; on a cluster that
    raises, since executors would not see each other's files.
    """
    base = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not base:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        master = spark.sparkContext.master
        if not jdir.isDefined() and not (master == "local" or master.startswith("local[")):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        base = jdir.get() if jdir.isDefined() else tempfile.mkdtemp(prefix="daybook-")
    jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
    if not jdir.isDefined():
        spark.sparkContext.setCheckpointDir(base)
    return base


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A new, empty folder under the shared folder for one job run's tables."""
    base = shared_dir(spark)
    path = f"{base.rstrip('/')}/daybook-work/{label}-{uuid.uuid4().hex[:12]}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.replace("file:", ""), exist_ok=True)
    return path


def load_time_literal(when: _dt.datetime | None = None) -> Column:
    """The load time as a UTC ``timestamp_ntz`` literal, one value for a whole job."""
    when = when or _dt.datetime.now(_dt.timezone.utc)
    text = when.astimezone(_dt.timezone.utc).strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.lit(text).cast("timestamp_ntz")


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make ``daybook`` importable in Python workers (for pandas functions and the
    feed data source), by zipping the installed package once and adding it with
    ``addPyFile``.  Does nothing when the package is already shipped in this session."""
    import zipfile
    from pathlib import Path

    key = spark.sparkContext.applicationId
    if key in _SHIPPED:
        return
    pkg = Path(__file__).resolve().parent
    target = Path(tempfile.mkdtemp(prefix="daybook-py-")) / "daybook.zip"
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as zf:
        for f in pkg.rglob("*"):
            if f.is_file() and "__pycache__" not in f.parts:
                zf.write(f, f.relative_to(pkg.parent))
    spark.sparkContext.addPyFile(str(target))
    _SHIPPED.add(key)
