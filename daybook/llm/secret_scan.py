"""Find secrets in texts: fixed patterns, plus strings that look random.

Three patterns find assigned passwords and tokens, access keys and long hex strings.  Other
long runs of key characters are scored by two character Markov models, one of random strings
and one of ordinary identifiers.  A run counts as a secret when random is the likelier
source by ``min_ratio`` (log10) or more per character.  Everything is SQL expressions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSIGN = (r"""(?:(?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?"""
          r"([A-Za-z0-9+/_.=-]+)")
#: Kind, pattern of a match, and least length of the match (of its value for assignments).
#: Runs are matched whole, so a length in the pattern equals dropping short runs.
PATTERNS = {"assign": ASSIGN, "access": r"AKIA[A-Z0-9]{12,}", "hex": r"[0-9a-f]{32,}"}
ALPHABET = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789+/_=-"
RUN = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}"
IDENTIFIER = r"(?<![A-Za-z0-9+/_=-])[A-Za-z][A-Za-z0-9_-]{5,}"
SPAN = "array<struct<start:int,rank:int,kind:string,end:int,found:string>>"


def find_all(text: Column, pattern: str, kind: str, rank: int) -> Column:
    """Every leftmost match of a pattern, in code points, as an array of spans."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    steps = F.zip_with(F.split(text, pattern, -1), found, lambda gap, x: F.struct(F.length(gap).alias("gap"), x.alias("x")))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(SPAN).alias("spans"))

    def add(done: Column, step: Column) -> Column:
        begin = done["at"] + step["gap"]
        end = begin + F.coalesce(F.length(step["x"]), F.lit(0))
        span = F.struct(begin.alias("start"), F.lit(rank).alias("rank"), F.lit(kind).alias("kind"),
                        end.alias("end"), step["x"].alias("found"))
        return F.struct(end.alias("at"), F.when(step["x"].isNull(), done["spans"])
                        .otherwise(F.concat(done["spans"], F.array(span))).cast(SPAN).alias("spans"))

    return F.when(text.rlike(pattern), F.aggregate(steps, start, add, lambda d: d["spans"])).otherwise(F.array().cast(SPAN))


def base_spans(text: Column) -> Column:
    """Matches of the fixed patterns by start, then kind."""
    each = [find_all(text, p, kind, rank) for rank, (kind, p) in enumerate(PATTERNS.items())]
    each[0] = F.filter(each[0], lambda s: F.length(F.regexp_extract(s["found"], ASSIGN, 1)) >= 8)
    return F.sort_array(F.concat(*each))


def pair_counts(strings: DataFrame) -> dict[tuple[str, str], int]:
    """How often each pair of characters follows one another in the column ``s``."""
    pair = F.explode(F.transform(F.sequence(F.lit(1), F.length("s") - 1), lambda i: F.substring(F.col("s"), i, F.lit(2))))
    return {tuple(r["pair"]): r["count"] for r in strings.where(F.length("s") > 1).select(pair.alias("pair"))
            .groupBy("pair").count().collect() if set(r["pair"]) <= set(ALPHABET)}


def train_ratios(docs: DataFrame, sample_docs: int = 20_000) -> list[float]:
    """log10 of (random / identifier) probability for every pair of ``ALPHABET`` characters.

    Labelled samples come from about ``sample_docs`` documents chosen by a hash of their
    text: values that the fixed patterns match are random, words that begin with a letter
    and lie outside such values are identifiers.  One count is added to every pair, so an
    unseen corpus starts from uniformly random strings.
    """
    share = min(1.0, sample_docs / max(1, docs.count()))
    body = F.coalesce("text", F.lit(""))
    sample = docs.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share * 1_000_000).select(body.alias("text"))
    spans = sample.select("text", base_spans(F.col("text")).alias("spans"))
    value = F.regexp_extract("span.found", r"([A-Za-z0-9+/_.=-]+)$", 1)
    random = pair_counts(spans.select(F.explode("spans").alias("span")).select(value.alias("s")))
    rest = F.regexp_replace("text", "|".join(PATTERNS.values()), " ")
    plain = pair_counts(spans.select(F.explode(F.regexp_extract_all(rest, F.lit(IDENTIFIER), F.lit(0))).alias("s")))

    def model(counts: dict[tuple[str, str], int]) -> dict[tuple[str, str], float]:
        total = {a: sum(counts.get((a, b), 0) for b in ALPHABET) for a in ALPHABET}
        return {(a, b): math.log10((counts.get((a, b), 0) + 1) / (total[a] + len(ALPHABET))) for a in ALPHABET for b in ALPHABET}

    # Few random samples must not outweigh what random strings are: all pairs alike.
    weight = 2_000
    seen = sum(random.values()) or 1
    random = {k: v * min(1.0, weight / seen) for k, v in random.items()}
    odds, base = model({(a, b): random.get((a, b), 0) + 1 for a in ALPHABET for b in ALPHABET}), model(plain)
    return [odds[a, b] - base[a, b] for a in ALPHABET for b in ALPHABET]


def likelihood_ratio(run: Column, ratios: Column) -> Column:
    """Mean log10 likelihood ratio per character pair of a run of ``ALPHABET`` characters."""
    place = lambda i: F.instr(F.lit(ALPHABET), F.substring(run, i, F.lit(1))) - 1
    total = F.aggregate(F.sequence(F.lit(1), F.length(run) - 1), F.lit(0.0),
                        lambda s, i: s + F.get(ratios, place(i) * len(ALPHABET) + place(i + 1)))
    return total / (F.length(run) - 1)


def scan(docs: DataFrame, min_ratio: float = 0.35, sample_docs: int = 20_000) -> DataFrame:
    """Every row of ``docs`` (any columns, among them ``text``) as the struct ``row``, with
    ``base`` (spans of the fixed patterns) and ``spans`` (those and random-looking strings).

    A span holds start, end (code points, end exclusive), kind and the text found.  NULL and
    empty texts have none.
    """
    ratios = F.from_json(F.lit(str(train_ratios(docs, sample_docs))), "array<double>")
    found = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
                        F.coalesce("text", F.lit("")).alias("body"))
    found = found.select("row", base_spans(F.col("body")).alias("base"),
                         find_all(F.col("body"), RUN, "random", len(PATTERNS)).alias("runs"))
    apart = lambda r: ~F.exists("base", lambda b: (b["start"] < r["end"]) & (r["start"] < b["end"]))
    more = F.filter("runs", lambda r: apart(r) & (likelihood_ratio(r["found"], ratios) >= min_ratio))
    return found.select("row", "base", F.sort_array(F.concat("base", more)).alias("spans"))


def redact(text: Column, spans: Column, mark: str = "[SECRET]") -> Column:
    """The text with every span replaced by ``mark``; overlapping spans become one."""
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def add(done: Column, s: Column) -> Column:
        fresh = F.concat(done["out"], F.substring(text, done["at"] + 1, s["start"] - done["at"]), F.lit(mark))
        return F.struct(F.greatest(done["at"], s["end"]).alias("at"),
                        F.when(s["start"] >= done["at"], fresh).otherwise(done["out"]).alias("out"))

    whole = F.aggregate(spans, start, add, lambda d: F.concat(d["out"], F.substring(text, d["at"] + 1, F.length(text))))
    return F.when(F.size(spans) == 0, text).otherwise(whole)


def span_digest(spans: Column) -> Column:
    """Spans as kind:start:end, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
