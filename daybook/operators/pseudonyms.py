"""Replace personal identifiers by keyed pseudonyms, so that tables can be shared.

A pseudonym is the HMAC-SHA256 of a column's name and value: equal values of a column stay
equal, and nobody without the secret can compute or check one.  Only SQL expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK = 64
MIN_SECRET = 16
IDENTIFIERS = ("user_id", "device_id", "ip_address", "uuid", "user_email")


def keyed_hash(secret: bytes, message: Column) -> Column:
    """HMAC-SHA256 of a binary column as 64 hex digits."""
    if not MIN_SECRET <= len(secret) <= BLOCK:
        raise ValueError(f"the secret must have {MIN_SECRET} to {BLOCK} bytes")
    key = secret.ljust(BLOCK, b"\0")
    inner, outer = (F.lit(bytes(b ^ pad for b in key)) for pad in (0x36, 0x5C))
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, message), 256))), 256)


def share_safe(event: DataFrame, secret: bytes) -> DataFrame:
    """The event table with pseudonyms for users, devices, addresses and emails.

    Emails that differ only in case or in blanks at either end share one.  NULL stays NULL.  Page
    queries, which may carry personal tokens, are removed from ``meta_page_url`` and
    ``meta_page_search``.  All other columns stay.
    """
    def pseudonym(name: str) -> Column:
        value = F.lower(F.btrim(name)) if name == "user_email" else F.col(name)
        return keyed_hash(secret, F.encode(F.concat(F.lit(f"{name}:"), value), "utf-8")).alias(name)

    changed = {name: pseudonym(name) for name in IDENTIFIERS}
    changed["meta_page_url"] = F.substring_index("meta_page_url", "?", 1).alias("meta_page_url")
    changed["meta_page_search"] = F.lit(None).cast("string").alias("meta_page_search")
    return event.select(*[changed.get(c, F.col(c)) for c in event.columns])
