"""Column contracts of the event tables and the declared shapes of the two feeds."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

# The 22 business columns of the event table, in table order, with their Spark types.
EVENT_COLUMNS: list[tuple[str, T.DataType]] = [
    ("id", T.StringType()),
    ("created_at", T.TimestampNTZType()),
    ("device_id", T.StringType()),
    ("ip_address", T.StringType()),
    ("user_id", T.StringType()),
    ("uuid", T.StringType()),
    ("event_type", T.StringType()),
    ("platform", T.StringType()),
    ("device_type", T.StringType()),
    ("event_source", T.StringType()),
    ("ep_questiontype", T.StringType()),
    ("ep_session_id", T.LongType()),
    ("ep_screen", T.StringType()),
    ("ep_from_background", T.BooleanType()),
    ("ep_label", T.StringType()),
    ("user_email", T.StringType()),
    ("meta_browser_user_agent", T.StringType()),
    ("meta_page_origin", T.StringType()),
    ("meta_page_path", T.StringType()),
    ("meta_page_title", T.StringType()),
    ("meta_page_url", T.StringType()),
    ("meta_page_search", T.StringType()),
]
EVENT_NAMES: list[str] = [n for n, _ in EVENT_COLUMNS]
EVENT_TYPES: dict[str, T.DataType] = dict(EVENT_COLUMNS)
STRING_EVENT_COLUMNS: list[str] = [n for n, t in EVENT_COLUMNS if isinstance(t, T.StringType)]

# The stored event table adds the load time and the partition column.
TABLE_NAMES: list[str] = EVENT_NAMES + ["insert_dtime", "event_date"]

# Declared length limit of every string column of the event table, in characters.
MAX_STRING_LENGTH = 256

# event_sequence columns, as stored (insert_dtime is added on write).
SEQUENCE_NAMES: list[str] = ["event_id", "user_id", "event_previous_id", "event_next_id"]

# Text fields of a source record, as the service names them.
FIELD_NAMES: list[str] = [
    "ID", "CREATED_AT", "DEVICE_ID", "IP_ADDRESS", "USER_ID", "UUID", "EVENT_TYPE",
    "PLATFORM", "DEVICE_TYPE", "USER_EMAIL", "EVENT_PROPERTIES", "METADATA",
]

# Top-level fields copied straight into same-named lower-case event columns.
PLAIN_FIELDS: list[str] = [
    "ID", "DEVICE_ID", "IP_ADDRESS", "USER_ID", "UUID", "EVENT_TYPE",
    "PLATFORM", "DEVICE_TYPE", "USER_EMAIL",
]

APP_FEED = "App events"
WEB_FEED = "Web events"


@dataclass(frozen=True)
class FeedSpec:
    """How one feed's records become event rows.

    ``payload_keys`` maps each kept payload key path (dotted for nested objects) to its
    Spark type; with an ``allowlist`` only those top-level keys are read, exactly as cased.
    """

    feed: str
    tag: str
    payload_field: str
    prefix: str
    payload_keys: dict[str, T.DataType] = field(default_factory=dict)
    own_fields: tuple[str, ...] = ()
    allowlist: tuple[str, ...] | None = None

    def column_for(self, path: str) -> str:
        return normalize_name(self.prefix + path)


def normalize_name(name: str) -> str:
    """Event-table column name of a source field or prefixed payload key path."""
    return name.lower().replace(".", "_")


# Declared payload types of the app feed's allow-listed keys.
APP_PAYLOAD_TYPES: dict[str, T.DataType] = {
    "questionType": T.StringType(),
    "session_id": T.LongType(),
    "screen": T.StringType(),
    "from_background": T.BooleanType(),
    "label": T.StringType(),
}

# Declared web metadata leaves that the event table keeps.
WEB_PAYLOAD_TYPES: dict[str, T.DataType] = {
    "browser.user_agent": T.StringType(),
    "page.origin": T.StringType(),
    "page.path": T.StringType(),
    "page.title": T.StringType(),
    "page.url": T.StringType(),
    "page.search": T.StringType(),
}

APP_SPEC = FeedSpec(
    feed=APP_FEED, tag="APP", payload_field="EVENT_PROPERTIES", prefix="ep_",
    payload_keys=APP_PAYLOAD_TYPES, own_fields=("PLATFORM", "DEVICE_TYPE"),
    allowlist=tuple(APP_PAYLOAD_TYPES),
)
WEB_SPEC = FeedSpec(
    feed=WEB_FEED, tag="WEB", payload_field="METADATA", prefix="meta_",
    payload_keys=WEB_PAYLOAD_TYPES, own_fields=("USER_EMAIL",),
)
FEED_SPECS: dict[str, FeedSpec] = {APP_FEED: APP_SPEC, WEB_FEED: WEB_SPEC}
