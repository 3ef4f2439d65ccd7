"""Parse the service's ISO-8601 event times into UTC wall-clock ``timestamp_ntz``.

Readable text is ``yyyy-MM-ddTHH:mm:ss``, an optional 1-6 digit fraction and a zone of
``Z`` or ``+hh:mm``/``-hh:mm`` naming a real date and time.  Parsing is independent of
the session time zone: the local part is cast to ``timestamp_ntz`` and the offset is
subtracted as minutes, all inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Shape of readable event-time text: local date-time, optional fraction, zone.
ISO_INSTANT = (r"^(\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(?:\.\d{1,6})?)"
               r"(Z|([+-])([01]\d|2[0-3]):([0-5]\d))$")


def parse_event_time(text: Column) -> Column:
    """UTC ``timestamp_ntz`` of readable text, NULL for NULL or unreadable text.

    One regular-expression match validates the shape; the zone is then read by
    position (``Z`` or the last six characters), so each value is scanned once.
    """
    valid = text.rlike(ISO_INSTANT)
    zulu = text.endswith("Z")
    n = F.length(text)
    local = F.when(zulu, text.substr(F.lit(1), n - 1)).otherwise(text.substr(F.lit(1), n - 6))
    sign = F.when(text.substr(n - 5, F.lit(1)) == "-", F.lit(-1)).otherwise(F.lit(1))
    offset_min = F.when(zulu, F.lit(0)).when(valid, (
        text.substr(n - 4, F.lit(2)).try_cast("int") * 60 + text.substr(n - 1, F.lit(2)).try_cast("int")) * sign)
    local_ts = F.when(valid, local).try_cast("timestamp_ntz")
    return F.timestamp_add("MINUTE", -offset_min, local_ts)


def event_time_readable(text: Column) -> Column:
    """NULL for NULL text, else whether the text is a readable instant."""
    return F.when(text.isNotNull(), parse_event_time(text).isNotNull())
