"""Words and other text pieces shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SPACES = " \t\n\x0b\f\r"
GAP = r"[\x20\x09-\x0D]+"


def split_words(text: Column) -> Column:
    """The runs of non-space characters of a text; NULL and blank texts give no words."""
    body = F.btrim(F.coalesce(text, F.lit("")), F.lit(SPACES))
    return F.when(body == "", F.array().cast("array<string>")).otherwise(F.split(body, GAP))


def count_of(text: Column, characters: str) -> Column:
    """How many of the given characters a text holds; meant for rare ones."""
    return F.regexp_count(text, F.lit("[" + "".join(f"\\{c}" for c in characters) + "]"))


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with the value computed once, also where the optimizer merges
    projections and would otherwise repeat it for every element of a nested lambda."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def combine_windows(items: Column, doublings: int, join: Callable[[Column, Column], Column]) -> Column:
    """One value for every window of 2 ** ``doublings`` items, joined from those of its halves."""
    values, step = items, 1

    def halves_joined(v: Column) -> Column:
        return F.zip_with(v, F.slice(v, step + 1, 2**30), join)

    for _ in range(doublings):
        values = bind(values, halves_joined)
        step *= 2
    return F.slice(values, 1, F.greatest(F.size(items) - step + 1, F.lit(0)))


def window_hashes(words: Column, doublings: int) -> Column:
    """A hash for every window of 2 ** ``doublings`` words."""
    return combine_windows(words, doublings, lambda a, b: F.xxhash64(a, b))
