"""Encode typed events back into the service's record format (JSON text)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Source field names of the plain event columns, in record order.
PLAIN_RECORD_FIELDS = {
    "ID": "id", "DEVICE_ID": "device_id", "IP_ADDRESS": "ip_address", "USER_ID": "user_id",
    "UUID": "uuid", "EVENT_TYPE": "event_type", "PLATFORM": "platform", "DEVICE_TYPE": "device_type",
    "USER_EMAIL": "user_email",
}

# Service time format: UTC with milliseconds and a literal Z.
RECORD_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"


def _object_or_null(*fields: Column) -> Column:
    """A struct that is NULL when all its fields are NULL, so JSON leaves it out."""
    s = F.struct(*fields)
    return F.when(F.coalesce(*[f for f in fields]).isNotNull(), s)


def app_payload_json() -> Column:
    return F.to_json(F.struct(
        F.col("ep_questiontype").alias("questionType"), F.col("ep_session_id").alias("session_id"),
        F.col("ep_screen").alias("screen"), F.col("ep_from_background").alias("from_background"),
        F.col("ep_label").alias("label")))


def web_payload_json() -> Column:
    page = [F.col(f"meta_page_{k}").alias(k) for k in ("origin", "path", "title", "url", "search")]
    return F.to_json(F.struct(
        _object_or_null(F.col("meta_browser_user_agent").alias("user_agent")).alias("browser"),
        _object_or_null(*page).alias("page")))


def record_json() -> Column:
    """JSON text of one event as a service record; NULL values are omitted."""
    fields = [F.col(c).alias(k) for k, c in PLAIN_RECORD_FIELDS.items()]
    fields.insert(1, F.date_format("created_at", RECORD_TIME_FORMAT).alias("CREATED_AT"))
    fields.append(F.when(F.col("event_source") == "APP", app_payload_json()).alias("EVENT_PROPERTIES"))
    fields.append(F.when(F.col("event_source") == "WEB", web_payload_json()).alias("METADATA"))
    return F.to_json(F.struct(*fields))
