"""Run a caller's SQL statements in order with named parameters bound, not formatted.

Values such as the run date are passed as ``:name`` parameters, so literals in the
statements (``'{}'`` included) and secrets never go through string formatting.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

_MARKER = re.compile(r":([A-Za-z_][A-Za-z0-9_]*)")


def run_sql_steps(spark: SparkSession, statements: Sequence[str], args: Mapping | None = None) -> DataFrame:
    """Execute each statement in order; the first error stops the rest.  Returns the last
    statement's result.  Each statement gets only the parameters it names."""
    result = None
    for stmt in statements:
        named = {k: v for k, v in (args or {}).items() if f":{k}" in stmt and _MARKER.search(stmt)}
        result = spark.sql(stmt, args=named or None)
    if result is None:
        raise ValueError("no SQL statements given")
    return result
