"""Corpus operators against brute force on small rows, with NULL, empty, repeated and long texts.

All texts, credentials included, are made up for these tests.
"""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from daybook.llm import (
    compression_model, decontamination, language_id, ngram_quality, packing, quality_rules, secret_scan, sharding,
    simhash, substring_dedup,
)

rng = random.Random(5)
VOCABULARY = ["".join(rng.choices("abcdefghij", k=rng.randint(2, 7))) for _ in range(400)]
PASSAGE = " ".join(rng.choices(VOCABULARY, k=40))


def prose(n: int) -> str:
    return " ".join(rng.choices(VOCABULARY, k=n)) + "."


TEXTS = [None, "", " \n\t ", "one", prose(120), prose(60) + "\n" + PASSAGE + " " + prose(30), PASSAGE + " " + prose(80),
         prose(5000), "same words here " * 40, "| Home | News | About |\n" * 30,
         'token = "0123456789abcdef0123456789abcdef" and ' + prose(60)]
TEXTS += [TEXTS[4], TEXTS[4] + " extra"]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, words string").repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], "doc_id long, text string, lang string, train boolean")


def test_quality_rules(docs, empty):
    got = {r["row"]["doc_id"]: r for r in quality_rules.apply_rules(docs).collect()}
    for i, text in enumerate(TEXTS):
        words = (text or "").split()
        seen = Counter(zip(words, words[1:], words[2:]))
        covered = {k + j for k in range(len(words) - 2) if seen[tuple(words[k:k + 3])] > 1 for j in range(3)}
        assert (got[i]["n_words"], got[i]["n_repeat_words"]) == (len(words), len(covered))
    assert got[4]["kept"] and not got[0]["kept"] and not got[8]["kept"] and not got[9]["kept"]
    assert quality_rules.apply_rules(empty).count() == 0


def test_near_matrix_equals_bit_counts():
    prints = np.array([0, 1, 3, 7, 2**63, 2**63 + 5, *np.random.default_rng(1).integers(0, 2**63, 70)], dtype="<u8")
    near = np.unpackbits(simhash.near_matrix(prints, 2).view(np.uint8), axis=1, bitorder="little")[:, :len(prints)]
    assert (near == (np.bitwise_count(prints[:, None] ^ prints) <= 2)).all()


def test_near_duplicate_groups(docs, empty):
    rows = simhash.near_duplicate_groups(docs).collect()
    prints = {r["doc_id"]: simhash.simhash((TEXTS[r["doc_id"]] or "").encode(), 3) for r in rows}
    group = {i: i for i in prints}
    for _ in prints:
        for a in prints:
            for b in prints:
                if ((prints[a] ^ prints[b]) & (2**64 - 1)).bit_count() <= 2:
                    group[a] = group[b] = min(group[a], group[b])
    assert {r["doc_id"]: r["component_id"] for r in rows} == group
    assert simhash.near_duplicate_groups(empty).count() == 0


def test_cut_points_are_minimal():
    sizes = [rng.randint(1, 50) for _ in range(12)]
    cuts = [0, *sharding.cut_points(sizes, 3), len(sizes)]
    best = min(max(sum(sizes[:a]), sum(sizes[a:b]), sum(sizes[b:])) for a in range(13) for b in range(a, 13))
    assert max(sum(sizes[a:b]) for a, b in zip(cuts, cuts[1:])) == best
    assert sharding.cut_points([], 3) == [0, 0]


def test_shards(docs, empty):
    rows, slots, home = sharding.assign_shards(docs, 4).collect(), defaultdict(list), defaultdict(set)
    for r in rows:
        slots[r["shard"]].append(r["slot"])
        home[TEXTS[r["doc_id"]]].add(r["shard"])
    assert len(rows) == len(TEXTS) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(s) == 1 for s in home.values())
    assert sharding.assign_shards(empty, 4).count() == 0


def test_secrets(docs, empty):
    found = {r["row"]["doc_id"]: r["spans"] for r in secret_scan.scan(docs).collect()}
    assert [(s["kind"], s["end"] - s["start"]) for s in found[10]] == [("assign", 41), ("hex", 32)]
    assert not any(v for k, v in found.items() if k != 10)
    assert secret_scan.scan(empty).count() == 0


def test_changed_benchmark_questions(spark, empty):
    # made-up questions; the second document changes the numbers, the third mixes them up
    ask = "a farmer sells {} apples and keeps {} pears then the farmer gives {} apples to a friend and walks home"
    items = spark.createDataFrame([(1, ask.format(12, 7, 12)), (2, None)], "item_id long, text string")
    texts = [ask.format(12, 7, 12), prose(30) + " " + ask.format(30, 5, 30), ask.format(30, 5, 31), prose(90), None]
    found = decontamination.find_leaks(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), items).collect()
    assert {(r["doc_id"], r["item_id"], r["n_changed"]) for r in found} == {(0, 1, 0), (1, 1, 2)}
    assert decontamination.find_leaks(empty, items).count() == 0


def leaks(spark, item, texts):
    items = spark.createDataFrame([(1, item)], "item_id long, text string")
    found = decontamination.find_leaks(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), items)
    return sorted((r["doc_id"], r["start"], r["n_tokens"], r["n_changed"]) for r in found.collect())


def test_renamed_questions_with_short_sentences(spark):
    # a made-up question; copies with another name and numbers, in lower case and wrapped anew
    ask = "{0} has {1} apples. {0} eats {2} of them. {0} buys {3} more at noon. How many apples does {0} have now?"
    item = ask.format("Tom", 6, 8, 10)
    copies = [ask.format("Eva", 7, 9, 11), item.lower(), item.replace(" ", "\n"), prose(40)]
    assert leaks(spark, item, copies) == [(0, 0, 22, 4), (1, 0, 22, 0), (2, 0, 22, 0)]


def test_parts_of_a_benchmark_item(spark):
    # made-up texts: one of two equal numbers is altered; the middle is rewritten at equal length
    a, b, c = (" ".join(rng.choices(VOCABULARY, k=20)) for _ in range(3))
    item = f"{a} 12 {b} 12 {c}"
    other = " ".join("new" for _ in b.split())
    found = leaks(spark, item, [f"{a} 12 {b} 13 {c}", f"{a} 12 {other} 12 {c}"])
    assert found == [(0, 0, 41, 0), (0, 42, 20, 0), (1, 0, 21, 0), (1, 41, 21, 0)]


def test_tables_and_headlines_are_no_leaks(spark):
    # made-up lists: other numbers and names match no item, the item's own ones do
    numbers = " ".join(str(n * n + 3) for n in range(14))
    names = "Anna Boris Carla Dmitri Elena Felix Greta Hugo Irene Jonas Karin Lukas Maria Nils"
    headline = "City Council Approves New Budget After Long Debate Over School Repairs And Road Tolls Today"
    table = "Rainfall 12 30 41 7 " + " ".join(str(n) for n in range(40))
    assert leaks(spark, numbers, [" ".join(["0"] * 40), table, headline, f"as listed {numbers}"]) == [(3, 2, 14, 0)]
    assert leaks(spark, names, [headline, table, f"guests were {names}", names.lower()]) == [(2, 2, 14, 0), (3, 0, 14, 0)]
    long_table = " ".join(str(n % 97) for n in range(100_000))
    assert leaks(spark, numbers, [long_table, f"{long_table} {numbers}"]) == [(1, 100_000, 14, 0)]


def test_repeated_passages(docs, empty):
    seen, expected = set(), {}
    for i, text in enumerate(TEXTS):
        words = (text or "").split()
        keep = [True] * len(words)
        for k in range(len(words) - 19):
            window = tuple(words[k:k + 20])
            if window in seen:
                keep[k:k + 20] = [False] * 20
            seen.add(window)
        expected[i] = " ".join(w for w, k in zip(words, keep) if k)
    assert {r["doc_id"]: r["kept_text"] for r in substring_dedup.remove_repeats(docs).collect()} == expected
    assert substring_dedup.remove_repeats(empty).count() == 0


def test_short_passage_twice_in_one_document(spark):
    # made-up texts: 24 shared words stand once in the first document and twice, apart, in others
    def apart(n: int) -> str:
        return " ".join(f"u{rng.random()}" for _ in range(n))

    shared = [" ".join(rng.choices(VOCABULARY, k=24)) for _ in range(40)]
    texts = [apart(5) + " " + s + " " + apart(5) for s in shared]
    for s in shared:
        words = s.split()
        edited = " ".join(words[:12] + ["edited"] + words[13:])
        texts += [f"{apart(3)} {s} {apart(k)} {s} {apart(3)}" for k in (1, 2, 30)] + [f"{s} {edited} {s}"]
    seen, expected = set(), {}
    for i, text in enumerate(texts):
        words = text.split()
        keep = [True] * len(words)
        for k in range(len(words) - 19):
            window = tuple(words[k:k + 20])
            if window in seen:
                keep[k:k + 20] = [False] * 20
            seen.add(window)
        expected[i] = " ".join(w for w, k in zip(words, keep) if k)
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r["doc_id"]: r["kept_text"] for r in substring_dedup.remove_repeats(table).collect()} == expected


def test_packing_fills_sequences():
    lengths = np.random.default_rng(3).integers(1, 1024, 5000)
    fills = np.bincount(packing.pack(lengths, 1024), lengths)
    assert fills.max() <= 1024 and len(fills) <= 1.02 * lengths.sum() / 1024
    assert packing.cut(np.zeros(2500), 1024) == [(0, 452), (452, 1476), (1476, 2500)]


def test_probabilities_sum_to_one():
    words = [b"banana", b"band", b"an"]
    grams, _ = compression_model.byte_grams(words)
    import pandas as pd
    rows = Counter((k, int(g) & ((1 << 8 * (k + 1)) - 1)) for g in grams for k in range(compression_model.ORDER + 1))
    levels = compression_model.build_levels(pd.DataFrame([(k, g, n) for (k, g), n in rows.items()], columns=["level", "gram", "n"]))
    for context in {int(g) >> 8 for g in grams}:
        every = compression_model.code_lengths(levels, (context << 8) + np.arange(256))
        assert abs((10 ** every).sum() - 1) < 1e-9


def test_scores(docs, empty):
    from pyspark.sql import functions as F
    rows = compression_model.score_documents(docs.withColumn("train", F.col("doc_id") != 4)).collect()
    assert {r["doc_id"]: r["n_tokens"] for r in rows} == {i: len((t or "").split()) + 1 for i, t in enumerate(TEXTS)}
    assert all(r["score"] < 0 for r in rows)
    assert compression_model.score_documents(empty).count() == 0


def test_rare_contexts_are_kept(spark):
    # made-up counts: beside a word seen ten million times, rare words keep their long contexts
    words = [b"common", b"zebra", b"zebu", b"quartz", b"unseen"]
    counts = [10**7, 3, 2, 1, 0]
    table = spark.createDataFrame([(i, w, n, n) for i, (w, n) in enumerate(zip(words, counts))], "id long, word binary, c long, c0 long")
    codes, end = compression_model.code_words(table, compression_model.count_grams(table, [5]), 1)
    grams, owner = compression_model.byte_grams(words)
    seen = np.append(grams, compression_model.END_GRAM), np.append(np.array(counts)[owner], 5)
    keep = seen[1] > 0
    levels = compression_model.build_levels(compression_model.rows_by_level(
        seen[0][keep], seen[1][keep], range(compression_model.ORDER + 1)))
    expected = np.bincount(owner, compression_model.code_lengths(levels, grams))
    got = {r["id"]: r["p0"] for r in codes.collect()}
    assert np.allclose([got[i] for i in range(len(words))], expected, atol=1e-4)
    assert np.isclose(end[0], compression_model.code_lengths(levels, np.array([compression_model.END_GRAM]))[0])


def test_tries_by_kind_fit_better(spark):
    make = lambda letters: " ".join("".join(rng.choices(letters, k=3)) for _ in range(200))
    rows = [(i, make("abcd" if i % 2 else "wxyz"), i < 40, "ab" if i % 2 else "wx") for i in range(60)]
    table = spark.createDataFrame(rows, "doc_id long, text string, train boolean, kind string")
    one, two = (sum(r["score"] for r in compression_model.score_documents(t).collect() if r["doc_id"] >= 40)
                for t in (table.drop("kind"), table))
    # Knowing the kind saves one of two equally common choices for every word.
    assert two - one > 0.8 * 20 * 200 * np.log10(2)


def test_languages_of_unseen_texts(spark, empty):
    make = lambda letters: " ".join("".join(rng.choices(letters, k=5)) for _ in range(60))
    rows = [(i, make("abcde" if i % 2 else "vwxyz"), "ab" if i % 2 else "vw") for i in range(60)]
    table = spark.createDataFrame(rows + [(60, None, "ab"), (61, "12 34", None)], "doc_id long, text string, lang string")
    network = language_id.train_network(table.where("doc_id < 40"))
    got = {r["doc_id"]: r["lang_pred"] for r in language_id.identify(table, network).collect()}
    assert all(got[i] == rows[i][2] for i in range(60)) and got[60] == got[61] == "und"
    assert language_id.train_network(empty) is None


def test_perplexity_tells_noise_from_prose(spark, empty):
    rows = [(i, prose(100), "en") for i in range(60)] + [(60, " ".join(f"q{k}!!" for k in range(100)), "en"), (61, None, None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = {r["doc_id"]: r["kept"] for r in ngram_quality.judge(table, table.where("doc_id < 50").select("doc_id")).collect()}
    assert all(got[i] for i in range(50)) and not got[60] and not got[61]
    assert ngram_quality.judge(empty, empty.select("doc_id")).count() == 0
