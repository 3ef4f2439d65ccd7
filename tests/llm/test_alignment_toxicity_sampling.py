"""Token alignment, toxicity and target sampling against plain computations on small rows.

All texts and labels are made up for these tests.
"""

import hashlib
import math
import os
import random
import zlib
from collections import Counter

import pytest

from daybook.llm import target_sampling, token_alignment, toxicity
from daybook.llm.encoders import ByteEncoder
from daybook.llm.queries import rank_file, tokenizer_file

rng = random.Random(11)
VOCABULARY = ["".join(rng.choices("abcdefghijé", k=rng.randint(2, 7))) for _ in range(300)]


def prose(n: int) -> str:
    return " ".join(rng.choices(VOCABULARY, k=n)) + "."


TEXTS = [None, "", " \n\t ", "one", "Naïve café — 東京 <|endoftext|> <0x41>", "block ▁ mark", prose(200), prose(25), prose(4000), "a" + " " * 30_000 + "b", " two  spaces\tand a tab \n x", "東京 は　日本 の"]
TEXTS += [TEXTS[6], TEXTS[7]]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "x") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, row string").repartition(3).cache()


def plain_alignment(text):
    """Groups and links of one text by comparing all byte ranges."""
    from tokenizers import Tokenizer
    import sentencepiece
    folder = os.environ["TOKENIZER_DIR"]
    if not text:
        return [], []
    byte_side = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    byte_side.encode_special_tokens = True
    piece_side = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    raw = ByteEncoder(rank_file()).tokens
    a = [(i, raw[i]) for i in byte_side.encode(" " + text, add_special_tokens=False).ids]
    b = []
    for i in piece_side.encode(text):
        piece = piece_side.id_to_piece(i)
        b.append((i, bytes([int(piece[3:5], 16)]) if piece_side.is_byte(i) else piece.replace("▁", " ").encode()))
    if any(b"".join(t for _, t in side) != (" " + text).encode() for side in (a, b)):
        return [], []
    spans = []
    for side in (a, b):
        at, out = 0, []
        for i, token in side:
            out.append((at, at + len(token), i))
            at += len(token)
        spans.append(out)
    groups, x, y = [], [], []
    cuts = {e for _, e, _ in spans[0]} & {e for _, e, _ in spans[1]}
    start = 0
    for cut in sorted(cuts):
        groups.append(tuple(",".join(str(i) for s, e, i in side if start <= s < cut) for side in spans))
        start = cut
    links = [(i, j) for s, e, i in spans[0] for t, f, j in spans[1] if s < f and t < e]
    return groups, links


def test_alignment(spark, docs, tmp_path):
    short = docs.where("length(text) < 3000 OR text IS NULL")
    token_alignment.align_documents(short, rank_file(), tokenizer_file("piece_bpe_32k.model")).write.parquet(f"{tmp_path}/aligned")
    stored = spark.read.parquet(f"{tmp_path}/aligned")
    strength = {r["row"]: r for r in token_alignment.link_strength(stored).collect()}
    got = {r["doc_id"]: r for r in stored.collect()}
    expected = {i: plain_alignment(TEXTS[i]) for i in got}
    assert len(got) == len([t for t in TEXTS if len(t or "") < 3000]) and not expected[5][0]
    counts = Counter(pair for _, links in expected.values() for pair in links)
    most = {b: max(n for (_, d), n in counts.items() if d == b) for _, b in counts}
    for i, (groups, links) in expected.items():
        r = got[i]
        assert (r["n_groups"], r["n_links"]) == (len(groups), len(links))
        assert r["groups"] == ";".join(f"{a}|{b}" for a, b in groups)
        if links:
            best = sum(counts[p] == most[p[1]] for p in links)
            assert (strength[r["row"]]["n_best"], strength[r["row"]]["count_sum"]) == (best, sum(counts[p] for p in links))


def test_texts_of_new_words_are_encoded_whole():
    aligner = token_alignment.Aligner(rank_file(), tokenizer_file("piece_bpe_32k.model"))
    texts = [" ".join(f"{w}{i}" for i, w in enumerate(VOCABULARY)), "", "block ▁ mark", "two  spaces "]
    calls = []
    for side in (aligner.a, aligner.b):
        encode = side.encode
        side.encode = lambda text, encode=encode: calls.append(text) or encode(text)
    found = aligner.align(texts)
    assert len(calls) == 2 * 3
    for text, groups, n_links in zip(texts, found["groups"].to_pylist(), found["n_links"]):
        expected, links = plain_alignment(text)
        assert groups == ";".join(f"{a}|{b}" for a, b in expected) and n_links == len(links)


def test_frequent_and_rare_pairs_agree(spark, docs, tmp_path, monkeypatch):
    token_alignment.align_documents(docs, rank_file(), tokenizer_file("piece_bpe_32k.model")).write.parquet(f"{tmp_path}/aligned")
    stored = spark.read.parquet(f"{tmp_path}/aligned")
    one = sorted(map(tuple, token_alignment.link_strength(stored).collect()))
    monkeypatch.setattr(token_alignment, "FREQUENT", 5)
    assert sorted(map(tuple, token_alignment.link_strength(stored).collect())) == one and len(one) > 5
    empty = docs.where("doc_id < 0")
    assert token_alignment.align_documents(empty, rank_file(), tokenizer_file("piece_bpe_32k.model")).count() == 0


def plain_draw(texts, target, percent, least):
    """(doc_id, features, weight, score, rank) by the definition, with runs put together as text."""
    def runs(text):
        words = "".join(c.lower() if c.isascii() and c.isalnum() else " " if c.isascii() else c for c in text or "").split(" ")
        words = [w for w in words if w]
        return len(words), [zlib.crc32(" ".join(words[i:i + k]).encode()) % 10_000 for k in (1, 2, 3) for i in range(len(words) - k + 1)]

    source = Counter(b for t in texts.values() for b in runs(t)[1])
    wanted = Counter(b for t in target for b in runs(t)[1])
    s, t = sum(source.values()), sum(wanted.values())
    rows = []
    for i, text in texts.items():
        n, features = runs(text)
        weight = sum(math.floor(1000 * math.log((wanted[b] + 1) * (s + 10_000) / ((source[b] + 1) * (t + 10_000)))) for b in features)
        h = int(hashlib.sha256(f"42:{i}".encode()).hexdigest()[:8], 16)
        rows.append((i, n, len(features), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))))
    able = sorted((r for r in rows if r[1] >= least), key=lambda r: (-r[4], r[0]))
    rank = {r[0]: k for k, r in enumerate(able[:len(able) * percent // 100], 1)}
    return sorted((i, f, w, score, rank.get(i)) for i, _, f, w, score in rows)


def test_draw(spark, docs):
    target = [prose(40), None, TEXTS[7]]
    aim = spark.createDataFrame([(t,) for t in target], "text string")
    many = dict(enumerate(TEXTS + [prose(rng.randint(5, 60)) for _ in range(200)]))
    table = spark.createDataFrame(list(many.items()), "doc_id long, text string").repartition(5)
    for percent in (5, 50, 100):
        got = sorted(map(tuple, target_sampling.draw_like_target(table, aim, percent).collect()), key=lambda r: r[0])
        assert got == plain_draw(many, target, percent, 20)
    assert target_sampling.draw_like_target(docs.where("doc_id < 0"), aim).count() == 0


def test_draw_with_repeated_rows(spark):
    aim = spark.createDataFrame([(prose(40),)], "text string")
    text = prose(30)
    rows = [(5, text)] * 6 + [(None, text)] * 4
    got = target_sampling.draw_like_target(spark.createDataFrame(rows, "doc_id long, text string"), aim, 80).collect()
    assert sorted(r["rank"] for r in got if r["rank"]) == list(range(1, 9)) and len(got) == 10


def test_toxicity_of_unseen_texts(spark):
    def sample(i):
        words = prose(60).split()
        if i % 4 == 0:
            for _ in range(3):
                words.insert(rng.randrange(50), rng.choice(["zukkab", "zukkaf", "zukkam", "wexxor"]))
        return i, " ".join(words), "xy"[i % 2], int(i % 4 == 0)

    table = spark.createDataFrame([sample(i) for i in range(600)], "doc_id long, text string, lang string, toxic int")
    network = toxicity.train_network(table, table.where("doc_id < 400"))
    odd = spark.createDataFrame([(900, None, None, 0), (901, "", "x", 0)], table.schema)
    got = {r["doc_id"]: r for r in toxicity.score_texts(table.where("doc_id >= 400").unionByName(odd), network).collect()}
    assert len(got) == 202 and not got[900]["predicted"] and not got[901]["predicted"]
    wrong = [i for i in range(400, 600) if got[i]["predicted"] != (i % 4 == 0)]
    assert len(wrong) <= 4 and all(0 <= r["score"] <= 1 for r in got.values())
    assert toxicity.train_network(table, table.where("toxic = 0")) is None
    assert [r["score"] for r in toxicity.score_texts(odd, None).collect()] == [0, 0]


def test_toxicity_is_learned_from_whole_texts(spark, monkeypatch):
    learned = []

    def record(network, texts, labels):
        learned.extend(map(len, texts))
        network.prepare()

    monkeypatch.setattr(toxicity.WordNetwork, "train", record)
    table = spark.createDataFrame([(i, "word " * (5000 + i) + "end" * 20_000, "x", i % 2) for i in range(10)],
                                  "doc_id long, text string, lang string, toxic int")
    toxicity.train_network(table, table)
    assert learned == [5001 + i for i in range(10) if i % 5]


def test_packed_ids_equal_the_tokenizer(spark):
    # made-up texts with a special token's text and a very long run of blanks
    from tokenizers import Tokenizer
    from daybook.llm.packing import pack_documents
    from daybook.llm.queries import SPECIAL_TOKENS
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = [None, "one<|endoftext|>two <|endoftext|> ", " " * 1_000_000, prose(900), "x" + "\n" * 30_000 + "y"]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    pieces = sorted(map(tuple, pack_documents(table, rank_file(), special=SPECIAL_TOKENS)
                        .select("doc_id", "start", "length", "ids_crc32").collect()))
    for i, text in enumerate(texts):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        mine = [p for p in pieces if p[0] == i]
        assert sum(p[2] for p in mine) == len(ids)
        assert all(zlib.crc32(b"".join(t.to_bytes(4, "little") for t in ids[a:a + n])) == crc for _, a, n, crc in mine)
