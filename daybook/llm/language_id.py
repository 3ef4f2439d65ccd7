"""Language identification with a small byte-level convolutional network.

Texts are cut into windows of ``WINDOW`` bytes.  Filters of several widths slide over a
window's bytes, each keeps its strongest response, and a softmax layer turns those into
language probabilities; a text gets the mean over its windows.  A filter is a sum of one
weight per position and byte class, so a convolution is a few table look-ups.  Training runs
in numpy on a bounded sample of labelled texts; prediction is one pass without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.session import ship_package

WINDOW = 256
WIDTHS = (2, 4)
FILTERS = 8
CLASSES = 64
UNKNOWN = "und"


def _byte_classes() -> np.ndarray:
    """Class of every byte: letters without case, one class for digits, one for spaces, one
    for other ASCII, the rest spread over bytes of multi-byte characters."""
    table = np.full(256, 1, dtype=np.uint8)
    table[[9, 10, 11, 12, 13, 32]] = 0
    table[48:58] = 2
    for i in range(26):
        table[65 + i] = table[97 + i] = 3 + i
    table[128:192] = 29 + np.arange(64) % 32  # second bytes; upper and lower case share a class
    table[192:] = 61 + np.arange(64) % 3
    return table


BYTE_CLASS = _byte_classes()


def cut_windows(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Byte classes of all windows (padded with spaces) and the text each belongs to."""
    sizes = np.array([max(1, -(-len(t) // WINDOW)) for t in texts])
    data = b"".join(t.ljust(n * WINDOW) for t, n in zip(texts, sizes.tolist()))
    return BYTE_CLASS[np.frombuffer(data, dtype=np.uint8)].reshape(-1, WINDOW), np.repeat(np.arange(len(texts)), sizes)


class ByteNetwork:
    """Filters of all widths, then a softmax layer over ``languages``."""

    def __init__(self, languages: list[str], seed: int = 7):
        rng = np.random.default_rng(seed)
        self.languages = languages
        self.filters = [rng.normal(0, 0.3, (w, CLASSES, FILTERS)).astype(np.float32) for w in WIDTHS]
        self.weights = rng.normal(0, 0.1, (len(WIDTHS) * FILTERS, len(languages))).astype(np.float32)
        self.bias = np.zeros(len(languages), dtype=np.float32)

    def responses(self, windows: np.ndarray, f: np.ndarray) -> np.ndarray:
        """Response of one width's filters at every place: (windows, places, filters)."""
        places = WINDOW - len(f) + 1
        out = f[0][windows[:, :places]]
        for k in range(1, len(f)):
            out += f[k][windows[:, k:k + places]]
        return out

    def predict(self, windows: np.ndarray) -> np.ndarray:
        """Language probabilities of every window."""
        # Two neighbouring classes make one look-up in a joint table.
        pairs = windows[:, :-1].astype(np.int64) * CLASSES + windows[:, 1:]
        pooled = np.empty((len(windows), len(WIDTHS) * FILTERS), dtype=np.float32)
        tables = [[(f[k][:, None] + f[k + 1][None]).reshape(-1, FILTERS) if k + 1 < len(f) else f[k]
                   for k in range(0, len(f), 2)] for f in self.filters]
        for at in range(0, len(windows), 64):
            some, joint = windows[at:at + 64], pairs[at:at + 64]
            for j, (f, table) in enumerate(zip(self.filters, tables)):
                places = WINDOW - len(f) + 1
                out = table[0].take(joint[:, :places], axis=0)
                for k in range(2, len(f), 2):
                    source = joint if k + 1 < len(f) else some
                    out += table[k // 2].take(source[:, k:k + places], axis=0)
                pooled[at:at + 64, j * FILTERS:(j + 1) * FILTERS] = out.max(axis=1)
        return softmax(np.maximum(pooled, 0) @ self.weights + self.bias)

    def train(self, windows: np.ndarray, labels: np.ndarray, steps: int = 500, batch: int = 64, rate: float = 0.01) -> None:
        """Adam steps on cross entropy over random batches."""
        rng = np.random.default_rng(len(labels))
        params = [*self.filters, self.weights, self.bias]
        first, second = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params]
        for step in range(1, steps + 1):
            pick = rng.integers(0, len(labels), batch)
            x, rows = windows[pick], np.arange(batch)
            maps = [self.responses(x, f) for f in self.filters]
            best = [m.argmax(axis=1) for m in maps]
            pooled = np.concatenate([m.max(axis=1) for m in maps], axis=1)
            hidden = np.maximum(pooled, 0)
            error = softmax(hidden @ self.weights + self.bias)
            error[rows, labels[pick]] -= 1
            error /= batch
            back = (error @ self.weights.T) * (pooled > 0)
            grads = []
            for j, f in enumerate(self.filters):
                g, part = np.zeros_like(f), back[:, j * FILTERS:(j + 1) * FILTERS]
                for k in range(len(f)):  # only the place that won the pooling learns
                    np.add.at(g[k], (x[rows[:, None], best[j] + k], np.arange(FILTERS)[None]), part)
                grads.append(g)
            grads += [hidden.T @ error, error.sum(axis=0)]
            for p, g, m, v in zip(params, grads, first, second):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                p -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def train_network(labelled: DataFrame, per_language: int = 400) -> ByteNetwork | None:
    """Fit a network on at most ``per_language`` texts of each ``lang``, up to 16 windows of
    each; None when nothing is labelled.

    A hash deals doc_ids into that many slots per language and the smallest doc_id of each
    slot is taken, so the sample is spread over the table and the same on every run.
    """
    known = labelled.where("lang IS NOT NULL AND text IS NOT NULL")
    chosen = (known.groupBy("lang", F.pmod(F.xxhash64("doc_id"), F.lit(per_language)).alias("slot"))
              .agg(F.min("doc_id").alias("doc_id")).select("lang", "doc_id"))
    size = 16 * WINDOW
    start = F.pmod(F.xxhash64("text"), F.greatest(F.length("text") - size, F.lit(1))) + 1
    rows = (known.join(F.broadcast(chosen), ["lang", "doc_id"])
            .select("lang", F.substring("text", start, F.lit(size)).cast("binary").alias("part")).collect())
    rows = sorted((r["lang"], bytes(r["part"])) for r in rows)
    if not rows:
        return None
    network = ByteNetwork(sorted({lang for lang, _ in rows}))
    windows, owner = cut_windows([part for _, part in rows])
    labels = np.array([network.languages.index(lang) for lang, _ in rows])[owner]
    # Every language gets the same share of the batches.
    even = np.concatenate([np.resize(np.flatnonzero(labels == k), np.bincount(labels).max()) for k in range(len(network.languages))])
    network.train(windows[even], labels[even])
    return network


def identify(docs: DataFrame, network: ByteNetwork | None) -> DataFrame:
    """(doc_id, lang_pred, score) per row of ``docs`` (doc_id and text).

    The score is the mean probability of the predicted language.  NULL texts and texts
    without a letter are ``und`` with score 0; so is everything without a trained network.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(network)

    def predict(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        net = shared.value
        for batch in batches:
            readable = batch["lettered"].to_numpy() & (net is not None)
            names, scores = np.full(len(batch), UNKNOWN, dtype=object), np.zeros(len(batch))
            rows, texts = np.flatnonzero(readable), batch["text"].to_numpy()
            for some in np.array_split(rows, max(1, int(batch["text"].str.len().fillna(0).sum()) // 2_000_000)):
                if len(some):
                    windows, owner = cut_windows([texts[i] for i in some])
                    sums = np.zeros((len(some), len(net.languages)))
                    np.add.at(sums, owner, net.predict(windows))
                    mean = sums / np.bincount(owner)[:, None]
                    names[some] = np.array(net.languages, dtype=object)[mean.argmax(axis=1)]
                    scores[some] = mean.max(axis=1).clip(0, 1)
            yield pd.DataFrame({"doc_id": batch["doc_id"], "lang_pred": names, "score": scores})

    return (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"),
                        F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("lettered"))
            .mapInPandas(predict, "doc_id bigint, lang_pred string, score double"))
