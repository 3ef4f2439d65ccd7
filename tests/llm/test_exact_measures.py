"""Measures of the corpus operators, recomputed plainly in Python over odd texts made up for this test."""

import math
import random
import re
import zlib
from collections import Counter

import pytest
import xxhash
from pyspark.sql import functions as F

from daybook.llm import ngram_quality, quality_rules, sharding, simhash, substring_dedup

TEXTS = [None, "", " \t\n", "Ein Wort", "ÀB c d e  f", "a b c a b c a b", "#tag $5 & <b>|x|</b> 100% *",
         "same line\nsame line\n\n\nother\nsame line", "x\r\nx\r\ny", "z " * 3000, "Zeile eins\n Zeile eins\nZeile eins", "a b c a b c a b"]


@pytest.fixture(scope="module")
def odd_docs(spark):
    return spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_line_and_word_measures(odd_docs):
    for row in quality_rules.apply_rules(odd_docs).collect():
        text = TEXTS[row["row"]["doc_id"]] or ""
        words, lines = words_of(text), text.split("\n")
        repeated = sum(1 for k, line in enumerate(lines) if words_of(line) and line in lines[:k])
        assert (row["n_words"], row["word_chars"], row["n_symbols"], row["n_dup_lines"]) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), repeated), text[:40]


def test_sizes_and_checksums(odd_docs):
    for row in sharding.assign_shards(odd_docs, 3).collect():
        data = (TEXTS[row["doc_id"]] or "").encode()
        assert (row["size"], row["text_crc32"]) == (len(data) + 8, zlib.crc32(data))


def fingerprint(text):
    words = words_of(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[k:k + 3]) for k in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_fingerprints_and_groups(odd_docs):
    prints = [fingerprint(t) for t in TEXTS]
    group = list(range(len(TEXTS)))
    for _ in TEXTS:  # smallest id spreads along links
        group = [min(group[j] for j, q in enumerate(prints) if (p ^ q).bit_count() <= 2) for p in prints]
    rows = simhash.near_duplicate_groups(odd_docs).select("doc_id", simhash.hex_digits(F.col("print")).alias("digits"), "component_id")
    assert sorted(map(tuple, rows.collect())) == [(i, f"{p:016x}", group[i]) for i, p in enumerate(prints)]


def discount(counts):
    """Modified Kneser-Ney discounts of all counts given, as a function of a count."""
    n1, n2, n3, n4 = (sum(1 for c in counts if c == k) for k in (1, 2, 3, 4))
    y = n1 / (n1 + 2 * n2)
    by = [0, 1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3]
    return lambda c: min(max(by[min(c, 3)], 0.05), (1, 0.95, 1.9, 2.9)[min(c, 3)]) if c else 0


def plain_perplexities(texts, trusted):
    pairs = Counter(p for i in trusted for p in zip(words_of(texts[i]), words_of(texts[i])[1:]))
    total, kinds, spare = Counter(), Counter(b for _, b in pairs), Counter()
    given, lower = discount(pairs.values()), discount(kinds.values())
    for (a, _), n in pairs.items():
        total[a] += n
        spare[a] += given(n)
    uniform = max(sum(map(lower, kinds.values())) / len(pairs), 0.01) / (len(total.keys() | kinds.keys()) + 1)
    single = lambda w: (kinds[w] - lower(kinds[w])) / len(pairs) + uniform
    places = lambda found, w: sum(n * ((a == w) + (b == w)) for (a, b), n in found.items())
    for i, text in enumerate(texts):
        log, before = 0.0, None
        own = Counter(zip(words_of(text), words_of(text)[1:])) if i in trusted else Counter()
        new = {w for w in words_of(text) if places(pairs, w) == places(own, w)}  # no other trusted text has them
        for w in words_of(text):
            left = spare[before] / total[before] if total[before] and before not in new else 1
            n = pairs[before, w] if pairs[before, w] > own[before, w] else 0
            log += math.log10(((n - given(n)) / total[before] if n else 0) + left * (uniform if w in new else single(w)))
            before = w
        yield 10 ** (-log / len(words_of(text))) if words_of(text) else None


@pytest.mark.parametrize("broadcast_rows", [10**6, 50, 0])
def test_perplexity_counts_every_trusted_text(spark, broadcast_rows):
    rng = random.Random(5)
    texts = TEXTS[:5] + [" ".join(f"w{int(rng.paretovariate(0.6)) % 300}" for _ in range(rng.randrange(1, 12))) for _ in range(600)]
    trusted = [i for i in range(len(texts)) if i % 3]
    docs = spark.createDataFrame([(i, t, "en") for i, t in enumerate(texts)], "doc_id long, text string, lang string").repartition(3)
    rows = ngram_quality.judge(docs, docs.where("doc_id % 3 > 0").select("doc_id"), broadcast_rows=broadcast_rows).collect()
    got = {r["doc_id"]: (r["n_words"], r["perplexity"]) for r in rows}
    assert len(rows) == len(texts)
    for i, expected in enumerate(plain_perplexities(texts, trusted)):
        assert got[i] == (len(words_of(texts[i])), expected and pytest.approx(expected, rel=1e-9)), texts[i]


def test_repeats_shuffle_each_path_once_and_few_edges(spark):
    paths = spark.range(2000).selectExpr("id AS doc_id", "0 AS at", "id AS anchor", "id % 10 AS h1", "id % 10 AS h2", "array(id) AS edges")
    wanted = paths.where("doc_id % 50 = 0")
    left = {r["doc_id"] for r in substring_dedup._probable(paths, wanted).collect()}
    assert left >= set(range(0, 2000, 50)) and len(left) < 200
    later = substring_dedup._later(paths.selectExpr("doc_id", "at", "h1", "h2", "size(edges) AS n"), ["h1", "h2", "n"], F.col("n"))
    assert later.count() == 1990
    later.collect()
    assert "ReusedExchange" in later._jdf.queryExecution().executedPlan().toString()
