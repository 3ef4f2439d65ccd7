"""Parse embedded JSON payload text as VARIANT and read typed keys from it.

Payload text is parsed once per row with ``try_parse_json``; text that is not JSON gives
NULL instead of failing the job, so each row can be classified as absent, malformed
(not a JSON object), mistyped (a typed key holding another kind of value) or ok.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

INTEGER_KINDS = ("BIGINT", "INT", "SMALLINT", "TINYINT")
#: A whole JSON string (group 1) or a number outside strings (group 2).
STRING_OR_NUMBER = r'("[^"\\]*+(?:\\.[^"\\]*+)*+")|(-?[0-9][0-9.eE+-]*+)'


def json_path(path: str) -> str:
    """Variant path of a dotted key path, quoting each key so any key text works."""
    parts = "".join("['" + p.replace("\\", "\\\\").replace("'", "\\'") + "']" for p in path.split("."))
    return "$" + parts


def parse_payload(text: Column) -> Column:
    """The text as VARIANT; NULL unless all of it is one JSON value.

    An object may repeat a key, in which case the last value counts.
    """
    SparkSession.active().conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    # The parser stops after the first value.  Text behind it changes the length of one of
    # these arrays, even when that text closes the array itself.
    alone = ((F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1)
             & (F.json_array_length(F.concat(F.lit("["), text, F.lit(",0]"))) == 2))
    return F.when(alone, F.try_parse_json(text))


def value_text(text: Column, path: str) -> Column:
    """JSON text of the value at ``path``: numbers as written, keys in their order.

    Spark's readers rewrite numbers (``1.50`` becomes ``1.5``), so numbers are read as marked
    strings.  The marks are control characters, which JSON text cannot hold.
    """
    marked = F.regexp_replace(text, STRING_OR_NUMBER, "$1\u0001$2\u0002")
    marked = F.replace(marked, F.lit("\u0001\u0002"), F.lit(""))
    quoted = F.regexp_replace(marked, "\u0001([^\u0002]*)\u0002", r'"\\u0001$1"')
    return F.regexp_replace(F.get_json_object(quoted, json_path(path)), r'"\\u0001([^"]*)"|\x01', "$1")


def is_object(v: Column, text: Column | None = None) -> Column:
    """Whether a parsed payload is a JSON object.

    With the source ``text`` this is a cheap test: parsed JSON whose first non-blank
    character is ``{`` can only be an object.
    """
    if text is not None:
        return v.isNotNull() & text.rlike(r"^\s*\{")
    return F.schema_of_variant(v).startswith("OBJECT")


def kind_at(v: Column, path: str) -> Column:
    """Variant type name at ``path`` ('BIGINT', 'STRING', 'VOID' for JSON null, ...)."""
    return F.schema_of_variant(F.variant_get(v, json_path(path), "variant"))


def present_at(v: Column, path: str) -> Column:
    """The key exists and is not JSON null."""
    k = kind_at(v, path)
    return k.isNotNull() & (k != "VOID")


def has_kind(v: Column, path: str, dtype: T.DataType) -> Column:
    """Whether a present value at ``path`` has the declared type (strings take any value)."""
    k = kind_at(v, path)
    if isinstance(dtype, T.LongType):
        return k.isin(*INTEGER_KINDS)
    if isinstance(dtype, T.BooleanType):
        return k == "BOOLEAN"
    return F.lit(True)


def read_key(v: Column, path: str, dtype: T.DataType, text: Column) -> Column:
    """Typed value at ``path`` of the payload ``v`` parsed from ``text``; strings holding other
    JSON values give their JSON text."""
    if isinstance(dtype, T.StringType):
        return (F.when(~kind_at(v, path).isin("STRING", "VOID"), value_text(text, path))
                .otherwise(F.try_variant_get(v, json_path(path), "string")))
    return F.when(has_kind(v, path, dtype), F.try_variant_get(v, json_path(path), dtype.simpleString()))
