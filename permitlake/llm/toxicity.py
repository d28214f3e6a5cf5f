"""Toxicity of texts from averaged embeddings of character n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from permitlake.llm.words import LOWER, SPACE, mix, row_of, text_slices, word_bounds

SIZES = (3, 4, 5, 6)
BUCKETS = 1 << 18
WINDOW = 8
#: Labelled rows that a model is fitted on: so many of each class, none longer than this.
ROWS_PER_CLASS = 900
LONGEST_ROW = 30_000
_VALUES = np.random.default_rng(11).integers(1, 2**63, 256, dtype=np.uint64)


@dataclass
class ToxicityModel:
    """What the embeddings and the softmax come to for one n-gram: its part in a window's logit."""
    weights: np.ndarray
    bias: float
    slope: float = 1.0
    shift: float = 0.0

    def windows(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Logit of every window of words, and each row's range in them."""
        padded, starts, ends, rows = _spaced(data, offsets)
        sums, counts = np.zeros(len(padded) + 1), np.zeros(len(padded) + 1, dtype=np.int64)
        for at, buckets in _ngrams(padded):
            sums[at + 1] += self.weights[buckets]
            counts[at + 1] += 1
        np.cumsum(sums, out=sums)
        np.cumsum(counts, out=counts)
        words = (sums[ends] - sums[starts - 1]) / np.maximum(counts[ends] - counts[starts - 1], 1)
        firsts, windows = _windows(rows)
        if not len(words):
            return np.zeros(0), windows
        return np.add.reduceat(words, firsts) / np.diff(firsts, append=len(words)) * WINDOW + self.bias, windows

    def scores(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Probability that each row is toxic: that of its most toxic window."""
        return 1 / (1 + np.exp(-np.clip(self.slope * self.worst(data, offsets) + self.shift, -30, 30)))

    def worst(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        logits, rows = self.windows(data, offsets)
        worst, filled = np.full(len(rows) - 1, self.bias), np.diff(rows) > 0
        if filled.any():
            worst[filled] = np.maximum.reduceat(logits, rows[:-1][filled])
        return worst


def _spaced(data, offsets):
    """The rows in lower case with a space before each and at the end, and the bounds of their words."""
    padded = np.full(len(data) + len(offsets), 32, dtype=np.uint8)
    place = np.arange(len(data)) + row_of(offsets) + 1
    padded[place] = np.where(SPACE[data], 32, LOWER[data])
    starts, ends, rows = word_bounds(data, offsets)
    shift = row_of(rows) + 1
    return padded, starts + shift, ends + shift, rows


def _ngrams(padded):
    """Start and bucket of the n-grams that lie in one word and the spaces around it, size by size."""
    values, solid = _VALUES[padded], padded != 32
    hashes, whole = values[:-1] * np.uint64(0x9E3779B97F4A7C15) + values[1:], np.ones(len(padded) - 1, dtype=bool)
    for size in range(3, max(SIZES) + 1):
        hashes = hashes[:-1] * np.uint64(0x9E3779B97F4A7C15) + values[size - 1:]
        whole = whole[:-1] & solid[size - 2:len(padded) - 1]
        if size in SIZES:
            at = np.flatnonzero(whole)
            yield at, (mix(hashes[at]) & np.uint64(BUCKETS - 1)).astype(np.int64)


def _windows(rows):
    """First word of every window, and each row's range in the windows."""
    counts = -(-np.diff(rows) // WINDOW)
    ranges = np.concatenate([[0], np.cumsum(counts)])
    row = row_of(ranges)
    return rows[row] + (np.arange(ranges[-1]) - ranges[row]) * WINDOW, ranges


def fit_toxicity(texts: list[str], toxic: list[int], dims: int = 4, steps: int = 300, seed: int = 5) -> ToxicityModel:
    """Fits n-gram embeddings and a two-class softmax over their averages together.

    At first every window of a row carries the row's label, later only its most toxic window, which
    also decides its score. Two thirds of the rows fit the model, in about ``steps`` small batches;
    the others turn the logit of a row's most toxic window into a probability. N-grams that few rows
    have get no embedding. Without rows of both classes the model knows
    nothing and returns the share of toxic rows (0 without rows) for every text.
    """
    labels = np.array(toxic, dtype=np.int64)
    if len(set(toxic)) < 2 or min(np.bincount(labels)) < 3:
        share = min(max(float(labels.mean()) if len(labels) else 0.0, 1e-9), 1 - 1e-9)
        return ToxicityModel(np.zeros(BUCKETS), 0.0, 0.0, float(np.log(share / (1 - share))))
    rng = np.random.default_rng(seed)
    order = np.concatenate([np.flatnonzero(labels == k)[rng.permutation((labels == k).sum())] for k in (0, 1)])
    held = np.zeros(len(labels), dtype=bool)
    held[order[::3]] = True
    table, output = np.zeros((BUCKETS, dims)), rng.normal(0, 1, (dims, 2))
    squares, output_squares, bias = np.zeros((BUCKETS, 1)), np.full((dims, 2), 1e-4), np.zeros(2)
    train = np.flatnonzero(~held)
    weight = len(train) / (2 * np.bincount(labels[train]))
    common = np.zeros(BUCKETS, dtype=np.int64)
    for i in train:
        common[np.unique(np.concatenate([b for _, b in _ngrams(_spaced(*joined([texts[i]]))[0])]))] += 1
    common = common >= max(3, len(train) // 80)
    epochs = -(-steps * 24 // len(train))
    for epoch in range(epochs):
        for rows in np.array_split(rng.permutation(train), -(-len(train) // 24)):
            data, offsets = joined([texts[i] for i in rows])
            padded, starts, ends, words = _spaced(data, offsets)
            firsts, windows = _windows(words)
            if not len(starts):
                continue
            at, buckets = map(np.concatenate, zip(*_ngrams(padded)))
            word = np.searchsorted(starts, at + 1, "right") - 1
            grams = np.bincount(word, minlength=len(starts))
            window = np.searchsorted(firsts, word, "right") - 1
            kept = common[buckets]
            word, window, buckets = word[kept], window[kept], buckets[kept]
            share = WINDOW / grams[word] / np.diff(firsts, append=len(starts))[window]
            used, buckets = np.unique(buckets, return_inverse=True)
            vectors = table[used]
            mean = np.stack([np.bincount(window, share * vectors[buckets, d], len(firsts)) for d in range(dims)], 1)
            logits = mean @ output + bias
            logits -= logits.max(1, keepdims=True)
            error = np.exp(logits) / np.exp(logits).sum(1, keepdims=True)
            row = row_of(windows)
            label = labels[rows][row]
            error[np.arange(len(label)), label] -= 1
            error *= weight[label][:, None]
            if epoch >= 0.3 * epochs:
                order = np.lexsort((logits[:, 0] - logits[:, 1], row))
                decides = order[np.unique(row[order], return_index=True)[1]]
                error[np.setdiff1d(np.arange(len(label)), decides)] = 0
            error /= max(1, np.count_nonzero(error[:, 0]))
            back = error @ output.T
            step = np.stack([np.bincount(buckets, share * back[window, d], len(used)) for d in range(dims)], 1)
            squares[used] += (step**2).mean(1, keepdims=True)
            table[used] -= 0.1 * step / np.sqrt(squares[used] + 1e-6)
            step = mean.T @ error
            output_squares += step**2
            output -= 0.05 * step / np.sqrt(output_squares)
            bias -= 0.2 * error.sum(0)
    model = ToxicityModel(table @ (output[:, 1] - output[:, 0]), float(bias[1] - bias[0]))
    worst = np.concatenate([model.worst(*joined([texts[i]])) for i in np.flatnonzero(held)])
    model.slope, model.shift = _calibrated(worst, labels[held])
    return model


def _calibrated(logits: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and shift of the logistic curve through the labels, by Newton steps with a weak prior."""
    center, spread = logits.mean(), logits.std() + 1e-9
    x, w = np.stack([(logits - center) / spread, np.ones(len(logits))], 1), np.zeros(2)
    for _ in range(30):
        p = 1 / (1 + np.exp(-x @ w))
        w += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.05 * np.eye(2), x.T @ (labels - p) - 0.05 * w)
    return float(w[0] / spread), float(w[1] - w[0] * center / spread)


def joined(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The texts as UTF-8 bytes and the offset of each."""
    parts = [text.encode("utf-8", "replace") for text in texts]
    return np.frombuffer(b"".join(parts), dtype=np.uint8), np.concatenate([[0], np.cumsum([*map(len, parts)])]).astype(np.int64)


def train_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fits a model on labelled documents: at most ROWS_PER_CLASS of each class, chosen by a hash of
    doc_id, and of these only texts of up to LONGEST_ROW bytes. ``labels`` has doc_id and toxic."""
    order = F.xxhash64("doc_id")
    known = labels.where("doc_id is not null and toxic in (0, 1)").select("doc_id", "toxic").distinct()
    chosen = [known.where(F.col("toxic") == k).orderBy(order, "doc_id").limit(ROWS_PER_CLASS) for k in (0, 1)]
    rows = (docs.where(F.octet_length("text") <= LONGEST_ROW).select("doc_id", "text")
            .join(F.broadcast(chosen[0].union(chosen[1])), "doc_id")
            .orderBy(order, "doc_id", "text").limit(2 * ROWS_PER_CLASS).collect())
    return fit_toxicity([row.text for row in rows], [int(row.toxic) for row in rows])


def with_toxicity(docs: DataFrame, model: ToxicityModel, name: str = "toxicity") -> DataFrame:
    """``docs`` with the probability that each whole text is toxic. NULL and empty texts get the
    score of a text without words. A column that is already called ``name`` is replaced."""
    docs = docs.drop(name)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, offsets in text_slices(batch):
                rows = batch.slice(first, last - first)
                yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(model.scores(data, offsets))],
                                                 [*rows.schema.names, name])

    return docs.mapInArrow(score, T.StructType([*docs.schema.fields, T.StructField(name, T.DoubleType())]))
