"""Toxicity scores from a small convolutional network over hashed words.

A word's embedding is the sum of two hashed rows: one for the word, one for its first letters,
so that unseen forms of a known stem are recognised.  Filters of several widths slide over the
words of a text, each keeps its strongest response, and a logistic layer turns those into a
probability.  Every language gets its own threshold, chosen on labelled texts that the network
did not learn from; the language of a text is judged from its words alone.  Training runs in
numpy on a bounded sample of labelled texts; scoring is one pass over whole texts, without a shuffle.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.session import ship_package

BUCKETS = 1 << 15
STEM = 5
DIMENSIONS = 8
WIDTHS = (1, 2, 3)
FILTERS = 6
GAP = max(WIDTHS) - 1
BATCH_WORDS = 400_000

# Upper case to lower case; everything but letters, digits and non-ASCII bytes separates words.
_LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


class WordCodes(dict):
    """Word -> hash of the word and of its stem in one number; forgets all words when too many."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > 500_000:
            self.clear()
        stem = word.decode("utf-8", "ignore")[:STEM].encode()
        self[word] = code = (zlib.crc32(word) % BUCKETS + 1) * (BUCKETS + 1) + zlib.crc32(stem, 1) % BUCKETS + 1
        return code


def encode(texts: list[str | None], codes: WordCodes) -> tuple[np.ndarray, np.ndarray]:
    """Codes of all words, every text followed by ``GAP`` empty places, and where texts start."""
    parts = [list(map(codes.__getitem__, (t or "").lower().encode("utf-8", "replace").translate(_LETTERS).split())) for t in texts]
    starts = np.cumsum([0] + [len(p) + GAP for p in parts])
    places = np.zeros(int(starts[-1]), dtype=np.int64)
    for start, part in zip(starts.tolist(), parts):
        places[start:start + len(part)] = part
    return places, starts[:-1]


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class WordNetwork:
    """Word and stem embeddings, filters of all widths, a logistic layer, and the languages'
    word frequencies and thresholds.  Row 0 of each table belongs to empty places."""

    def __init__(self, seed: int = 7):
        rng = np.random.default_rng(seed)
        self.words = rng.normal(0, 0.05, (BUCKETS + 1, DIMENSIONS)).astype(np.float32)
        self.stems = rng.normal(0, 0.05, (BUCKETS + 1, DIMENSIONS)).astype(np.float32)
        self.words[0] = self.stems[0] = 0
        self.filters = [rng.normal(0, 0.5, (w, DIMENSIONS, FILTERS)).astype(np.float32) for w in WIDTHS]
        self.weights = rng.uniform(0, 0.5, len(WIDTHS) * FILTERS).astype(np.float32)
        self.bias = np.float32(-1.0)
        self.language_odds = np.zeros((BUCKETS + 1, 1), dtype=np.float32)
        self.shifts = np.zeros(1)

    def prepare(self) -> None:
        """Each table row's response at every place of every filter, so that scoring only adds rows."""
        flat = np.concatenate([f[k] for f in self.filters for k in range(len(f))], axis=1)
        self.word_rows, self.stem_rows = self.words @ flat, self.stems @ flat

    def logits(self, places: np.ndarray, starts: np.ndarray) -> np.ndarray:
        word, stem = np.divmod(places, BUCKETS + 1)
        rows = self.word_rows[word] + self.stem_rows[stem]
        rows = np.concatenate([rows, np.zeros((GAP, rows.shape[1]), dtype=np.float32)])
        out, column = np.full(len(starts), self.bias, dtype=np.float64), 0
        for j, width in enumerate(WIDTHS):
            response = np.zeros((len(places), FILTERS), dtype=np.float32)
            for k in range(width):
                response += rows[k:k + len(places), column:column + FILTERS]
                column += FILTERS
            pooled = np.maximum(np.maximum.reduceat(response, starts, axis=0), 0)
            out += pooled @ self.weights[j * FILTERS:(j + 1) * FILTERS]
        return out

    def language_of(self, places: np.ndarray, starts: np.ndarray) -> np.ndarray:
        return np.add.reduceat(self.language_odds[places // (BUCKETS + 1)], starts, axis=0).argmax(axis=1)

    def score(self, places: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Probabilities moved so that each language's threshold lies at one half."""
        return sigmoid(self.logits(places, starts) - self.shifts[self.language_of(places, starts)])

    def train(self, texts: list[np.ndarray], labels: np.ndarray, steps: int = 1500, batch: int = 32, rate: float = 0.02) -> None:
        """Adam steps on cross entropy; half of every batch is toxic."""
        rng = np.random.default_rng(len(labels))
        pools = [np.flatnonzero(labels == k) for k in (0, 1)]
        params = [self.words, self.stems, *self.filters, self.weights]
        first, second = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params]
        cells, ends = np.arange(FILTERS), np.zeros(GAP, dtype=np.int64)
        for step in range(1, steps + 1):
            pick = np.concatenate([rng.choice(p, batch // 2) for p in pools])
            parts = [x for i in pick for x in (texts[i], ends)]
            places = np.concatenate([*parts, ends])
            starts = np.cumsum([0] + [len(texts[i]) + GAP for i in pick])
            word, stem = np.divmod(places, BUCKETS + 1)
            x = self.words[word] + self.stems[stem]
            best, pooled = [], []
            for f in self.filters:
                response = sum(x[k:k + starts[-1]] @ f[k] for k in range(len(f)))
                at = np.array([a + response[a:b].argmax(axis=0) for a, b in zip(starts, starts[1:])])
                best.append(at)
                pooled.append(response[at, cells])
            hidden = np.maximum(np.concatenate(pooled, axis=1), 0)
            error = ((sigmoid(hidden @ self.weights + self.bias) - labels[pick]) / batch).astype(np.float32)
            back = error[:, None] * self.weights * (hidden > 0)
            seen, slopes = [], []
            filter_grads = []
            for j, f in enumerate(self.filters):
                part, g = back[:, j * FILTERS:(j + 1) * FILTERS], np.zeros_like(f)
                for k in range(len(f)):  # only the place that won the pooling learns
                    at = best[j] + k
                    g[k] = np.einsum("bf,bfd->df", part, x[at])
                    seen.append(at.ravel())
                    slopes.append((part[:, :, None] * f[k].T[None]).reshape(-1, DIMENSIONS))
                filter_grads.append(g)
            at, slope = np.concatenate(seen), np.concatenate(slopes)
            self.bias -= np.float32(rate * error.sum())
            for p, index, m, v in zip(params[:2], (word[at], stem[at]), first, second):
                rows, owner = np.unique(index, return_inverse=True)
                g = np.zeros((len(rows), DIMENSIONS), dtype=np.float32)
                np.add.at(g, owner, slope)
                m[rows] += 0.1 * (g - m[rows])
                v[rows] += 0.01 * (g * g - v[rows])
                p[rows] -= rate * m[rows] / (np.sqrt(v[rows]) + 1e-6)
                p[0] = 0
            for p, g, m, v in zip(params[2:], [*filter_grads, hidden.T @ error], first[2:], second[2:]):
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                p -= 0.2 * rate * m / (np.sqrt(v) + 1e-6)
        self.prepare()

    def learn_languages(self, texts: list[np.ndarray], languages: np.ndarray) -> None:
        """Log frequencies of the hashed words in each language."""
        counts = np.full((languages.max(initial=0) + 1, BUCKETS + 1), 0.1)
        for text, language in zip(texts, languages):
            np.add.at(counts[language], text // (BUCKETS + 1), 1)
        self.language_odds = np.log(counts / counts.sum(axis=1, keepdims=True)).T.astype(np.float32)
        self.language_odds[0] = 0

    def calibrate(self, texts: list[np.ndarray], labels: np.ndarray) -> None:
        """For each language, the logit that separates the labels with the fewest errors.

        Between equally good places the middle of the widest gap is taken; a language without
        both labels keeps the threshold that is best for all texts together.
        """
        logits, language = np.zeros(len(texts)), np.zeros(len(texts), dtype=np.int64)
        step = np.cumsum([len(t) for t in texts]) // BATCH_WORDS
        for k in np.unique(step):
            some = np.flatnonzero(step == k)
            places = np.concatenate([x for i in some for x in (texts[i], np.zeros(GAP, dtype=np.int64))])
            starts = np.cumsum([0] + [len(texts[i]) + GAP for i in some])[:-1]
            logits[some], language[some] = self.logits(places, starts), self.language_of(places, starts)
        everywhere = best_cut(logits, labels)
        self.shifts = np.full(self.language_odds.shape[1], everywhere)
        for k in range(len(self.shifts)):
            mine = language == k
            if len(set(labels[mine].tolist())) == 2:
                self.shifts[k] = best_cut(logits[mine], labels[mine])


def best_cut(logits: np.ndarray, labels: np.ndarray) -> float:
    order = np.argsort(logits)
    x, y = logits[order], labels[order]
    errors = np.concatenate([[0], np.cumsum(y)]) + np.concatenate([np.cumsum((1 - y)[::-1])[::-1], [0]])
    edges = np.concatenate([[x[0] - 1], x, [x[-1] + 1]])
    best = np.flatnonzero(errors == errors.min())
    k = best[np.argmax(edges[best + 1] - edges[best])]
    return float((edges[k] + edges[k + 1]) / 2)


def train_network(docs: DataFrame, labels: DataFrame, per_label: int = 3000) -> WordNetwork | None:
    """Fit a network on the texts of ``docs`` (doc_id, text, lang) that ``labels`` (doc_id, toxic)
    marks 0 or 1; None unless both occur.

    At most ``per_label`` texts of each label are used, each from its first word to its last: a hash
    deals doc_ids into that many slots per label and the smallest doc_id of each slot is taken,
    so the sample is spread over the table and the same on every run.  It is drawn from the labels
    alone, so that texts are read in place.  A fifth of it only sets the thresholds.
    """
    chosen = (labels.where("toxic IN (0, 1)").groupBy("toxic", F.pmod(F.xxhash64("doc_id"), F.lit(per_label)).alias("slot"))
              .agg(F.min("doc_id").alias("doc_id")).select("toxic", "doc_id"))
    rows = (docs.select("doc_id", "text", "lang").where("text IS NOT NULL").join(F.broadcast(chosen), "doc_id")
            .select("doc_id", "toxic", F.coalesce("lang", F.lit("")).alias("lang"), "text").collect())
    rows = sorted(rows, key=lambda r: (r["doc_id"], r["text"]))
    labels = np.array([r["toxic"] for r in rows], dtype=np.int64)
    fit = np.arange(len(rows)) % 5 != 0
    if len(set(labels[fit].tolist())) < 2:
        return None
    codes = WordCodes()
    texts = [encode([r["text"]], codes)[0][:-GAP] for r in rows]
    names = sorted({r["lang"] for r in rows})
    network = WordNetwork()
    network.learn_languages(texts, np.array([names.index(r["lang"]) for r in rows]))
    network.train([t for t, f in zip(texts, fit) if f], labels[fit])
    held = ~fit if len(set(labels[~fit].tolist())) == 2 else fit
    network.calibrate([t for t, f in zip(texts, held) if f], labels[held])
    return network


def score_texts(docs: DataFrame, network: WordNetwork | None) -> DataFrame:
    """(doc_id, score, predicted) per row of ``docs`` (doc_id and text; other columns are ignored).

    The score is at least one half where the text counts as toxic in its language.  NULL and
    empty texts are scored like a text without words.  Without a network every score is 0.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(network)

    def predict(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        net, codes = shared.value, WordCodes()
        for batch in batches:
            scores, texts = np.zeros(len(batch)), batch["text"].tolist()
            # Long texts share a step with few others, so that memory stays bounded.
            step = np.cumsum([len(t or "") for t in texts]) // (6 * BATCH_WORDS)
            for k in np.unique(step) if net is not None else []:
                some = np.flatnonzero(step == k)
                scores[some] = net.score(*encode([texts[i] for i in some], codes))
            yield pd.DataFrame({"doc_id": batch["doc_id"], "score": scores, "predicted": (scores >= 0.5).astype("int32")})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(predict, "doc_id bigint, score double, predicted int")
