"""Event-time parsing agrees with Python's ISO-8601 parser on generated text."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from daybook.functions.timestamps import parse_event_time

digits = st.integers(min_value=0, max_value=9)


@st.composite
def event_times(draw):
    year = draw(st.integers(1990, 2030))
    month = draw(st.integers(0, 13))
    day = draw(st.integers(0, 32))
    hour = draw(st.integers(0, 25))
    minute = draw(st.integers(0, 60))
    second = draw(st.integers(0, 60))
    frac = draw(st.one_of(st.just(""), st.text("0123456789", min_size=1, max_size=7).map(lambda t: "." + t)))
    zone = draw(st.one_of(st.just("Z"), st.just(""),
                          st.builds(lambda s, h, m: f"{s}{h:02d}:{m:02d}", st.sampled_from("+-"),
                                    st.integers(0, 25), st.integers(0, 60))))
    return f"{year:04d}-{month:02d}-{day:02d}T{hour:02d}:{minute:02d}:{second:02d}{frac}{zone}"


def python_parse(text):
    """Readable text: 1-6 fraction digits and an explicit zone; UTC wall clock."""
    body, zone = (text[:-1], "+00:00") if text.endswith("Z") else (text[:-6], text[-6:])
    if text.endswith("Z") is False and (len(text) < 6 or text[-6] not in "+-" or text[-3] != ":"):
        return None
    if "." in body and not 1 <= len(body.split(".")[1]) <= 6:
        return None
    try:
        value = dt.datetime.fromisoformat(body + zone)
    except ValueError:
        return None
    if value.utcoffset() is None or abs(value.utcoffset()) >= dt.timedelta(hours=24):
        return None
    return value.astimezone(dt.timezone.utc).replace(tzinfo=None)


@settings(max_examples=1, deadline=None)
@given(st.lists(event_times(), min_size=300, max_size=300))
def test_parse_matches_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = {r["t"]: r["ts"] for r in df.select("t", parse_event_time(F.col("t")).alias("ts")).collect()}
    for t in texts:
        assert got[t] == python_parse(t), t
