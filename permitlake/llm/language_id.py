"""The language of a text, from a small recurrent network that reads its bytes in both directions."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from permitlake.llm.words import row_of, text_slices

#: What a text without letters is in.
UNDETERMINED = "und"
#: Bytes that the network reads at a time, and numbers that it remembers in each direction.
WINDOW, UNITS = 64, 8
#: Windows that a task works on together.
BLOCK = 4096
#: Texts that a model is fitted on: so many of each language, so many in all, and so much of each,
#: from a place drawn by a hash.
ROWS_PER_LANGUAGE, MOST_ROWS, PASSAGE = 300, 12_000, 1500
_LETTER = np.array([b >= 128 or chr(b).isalpha() for b in range(256)])


def _sigmoid(x: np.ndarray) -> np.ndarray:
    x *= 0.5
    np.tanh(x, out=x)
    x *= 0.5
    x += 0.5
    return x


@dataclass
class LanguageModel:
    """Gates for each byte and each direction (forward, backward), and the labels read off the states.

    ``reads`` (2, 3 x UNITS, 256) is what a byte adds to the reset gate, the update gate and the new
    state, ``recalls`` (2, 3 x UNITS, UNITS) what the last state adds, ``labels`` (2, languages, UNITS)
    and ``bias`` turn both states at a byte into its languages' log odds.
    """
    languages: list[str]
    reads: np.ndarray
    recalls: np.ndarray
    labels: np.ndarray
    bias: np.ndarray

    def step(self, data: np.ndarray, at: int, state: np.ndarray) -> tuple[np.ndarray, ...]:
        """Gates, the part of the last state in the new one, and the new state, at byte ``at`` from
        either end of the windows ``data`` (WINDOW, windows)."""
        seen = np.empty((2, 3 * UNITS, data.shape[1]), dtype=self.reads.dtype)
        for way, place in enumerate((at, -1 - at)):
            np.take(self.reads[way], data[place], axis=1, out=seen[way], mode="clip")
        past = self.recalls @ state
        gates = seen[:, :2 * UNITS]
        gates += past[:, :2 * UNITS]
        _sigmoid(gates)
        new = seen[:, 2 * UNITS:]
        new += gates[:, :UNITS] * past[:, 2 * UNITS:]
        np.tanh(new, out=new)
        state = state - new
        state *= gates[:, UNITS:]
        state += new
        return gates, past[:, 2 * UNITS:], new, state

    def odds(self, states: np.ndarray) -> np.ndarray:
        """Probability of each language at every byte, from the states in reading order."""
        logits = self.labels[0] @ states[:, 0] + self.labels[1] @ states[::-1, 1] + self.bias[:, None]
        logits -= logits.max(1, keepdims=True)
        np.exp(logits, out=logits)
        logits /= logits.sum(1, keepdims=True)
        return logits

    def read(self, data: np.ndarray) -> np.ndarray:
        """Labels every byte of the windows: (WINDOW, languages, windows)."""
        states = np.zeros((WINDOW + 1, 2, UNITS, data.shape[1]), dtype=np.float32)
        for at in range(WINDOW):
            states[at + 1] = self.step(data, at, states[at])[-1]
        return self.odds(states[1:])

    def pooled(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Mean probability of each language over the letters of each text: (texts, languages)."""
        firsts, rows = windows_of(offsets)
        sums, letters = np.zeros((len(offsets) - 1, len(self.languages))), np.zeros(len(offsets) - 1)
        for start in range(0, len(firsts), BLOCK):
            row = row_of(rows)[start:start + BLOCK]
            block = _windows(data, firsts[start:start + BLOCK], offsets[row + 1])
            solid = _LETTER[block]
            found = np.einsum("tkb,tb->kb", self.read(block), solid.astype(np.float32))
            for k, share in enumerate(found):
                sums[:, k] += np.bincount(row, share, len(sums))
            letters += np.bincount(row, solid.sum(0), len(sums))
        return sums / np.maximum(letters, 1)[:, None]

    def gradients(self, data: np.ndarray, language: np.ndarray) -> list[np.ndarray]:
        """Slopes of the mean error over all letters, by back-propagation through time."""
        count = data.shape[1]
        states = np.zeros((WINDOW + 1, 2, UNITS, count), dtype=np.float32)
        kept = []
        for at in range(WINDOW):
            *parts, states[at + 1] = self.step(data, at, states[at])
            kept.append(parts)
        error = self.odds(states[1:])
        error[:, language, np.arange(count)] -= 1
        solid = _LETTER[data]
        error *= (solid / max(1, solid.sum()))[:, None]
        both = np.stack([error, error[::-1]], 1)
        labels = np.einsum("tdkb,tdhb->dkh", both, states[1:], optimize=True)
        back, recalls = np.zeros_like(states[0]), np.zeros_like(self.recalls)
        slopes = np.zeros((WINDOW, 2, 3 * UNITS, count), dtype=np.float32)
        turned = self.recalls.swapaxes(1, 2)
        for at in range(WINDOW - 1, -1, -1):
            (gates, past, new), last = kept[at], states[at]
            back += self.labels.swapaxes(1, 2) @ both[at]
            reset, update = gates[:, :UNITS], gates[:, UNITS:]
            slope = slopes[at]
            slope[:, 2 * UNITS:] = back * (1 - update) * (1 - new**2)
            slope[:, UNITS:2 * UNITS] = back * (last - new) * update * (1 - update)
            slope[:, :UNITS] = slope[:, 2 * UNITS:] * past * reset * (1 - reset)
            recall = slope.copy()
            recall[:, 2 * UNITS:] *= reset
            recalls += recall @ last.swapaxes(1, 2)
            back = back * update + turned @ recall
        reads = np.stack([np.stack([np.bincount(seen.ravel(), unit.ravel(), 256) for unit in slopes[:, way].swapaxes(0, 1)])
                          for way, seen in enumerate((data, data[::-1]))])
        return [reads, recalls, labels, error.sum((0, 2))]


def windows_of(offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First byte of every window, and each text's range in the windows."""
    rows = np.concatenate([[0], np.cumsum(-(-np.diff(offsets) // WINDOW))])
    row = row_of(rows)
    return offsets[row] + (np.arange(rows[-1]) - rows[row]) * WINDOW, rows


def _windows(data: np.ndarray, firsts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The bytes from ``firsts`` on, one window a column; spaces stand beyond the ends of the texts."""
    place = firsts + np.arange(WINDOW)[:, None]
    return np.where(place < ends, np.take(data, place, mode="clip"), 32).astype(np.intp)


def fit_languages(texts: list[str], languages: list[str], steps: int = 450, batch: int = 256, seed: int = 2) -> LanguageModel:
    """Fits the network to label every letter of every text with the text's language.

    Each step takes windows of all languages alike, some of them cut short, so that single words are
    known as well, and follows the slopes with a step size for each number (Adam) that fades out.
    """
    names = sorted(set(languages))
    rng = np.random.default_rng(seed)
    shapes = (2, 3 * UNITS, 256), (2, 3 * UNITS, UNITS), (2, len(names), UNITS)
    model = LanguageModel(names, *[rng.normal(0, 0.3, shape).astype(np.float32) for shape in shapes],
                          np.zeros(len(names), dtype=np.float32))
    parts = [text.encode("utf-8", "replace") for text in texts]
    data, offsets = np.frombuffer(b"".join(parts), dtype=np.uint8), np.cumsum([0, *map(len, parts)])
    firsts, rows = windows_of(offsets)
    ends = offsets[row_of(rows) + 1]
    language = np.searchsorted(names, languages)[row_of(rows)]
    of_each = [np.flatnonzero(language == k) for k in range(len(names))]
    of_each = [windows for windows in of_each if len(windows)]
    if len(names) < 2 or not of_each:
        return model
    weights = [model.reads, model.recalls, model.labels, model.bias]
    means, squares = [[np.zeros_like(w) for w in weights] for _ in range(2)]
    for step in range(1, steps + 1):
        drawn = np.array([rng.choice(of_each[k]) for k in rng.integers(0, len(of_each), batch)])
        last = np.where(rng.random(batch) < 0.15, firsts[drawn] + rng.integers(3, WINDOW, batch), ends[drawn])
        block = _windows(data, firsts[drawn], np.minimum(last, ends[drawn]))
        pace = 0.02 * min(1, step / 20) * (1 + np.cos(np.pi * step / steps)) / 2
        for weight, slope, mean, square in zip(weights, model.gradients(block, language[drawn]), means, squares):
            mean += 0.1 * (slope - mean)
            square += 0.01 * (slope**2 - square)
            weight -= pace * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return model


def train_languages(docs: DataFrame, text: str = "text", language: str = "lang") -> LanguageModel | None:
    """A model of all languages in ``docs``, fitted on a sample of their texts (see ROWS_PER_LANGUAGE);
    None if no text with letters has a language."""
    known = docs.select(F.col(language).cast("string").alias("language"), F.col(text).cast("string").alias("text")).where(
        "language is not null and text is not null").withColumn("draw", F.xxhash64("language", "text"))
    place = F.row_number().over(Window.partitionBy("language").orderBy("draw"))
    chosen = (known.where(F.col("text").rlike(r"\p{L}")).select("language", "draw").withColumn("place", place)
              .where(F.col("place") <= ROWS_PER_LANGUAGE).orderBy("place", "language").limit(MOST_ROWS).select("draw").distinct())
    start = F.pmod("draw", F.greatest(F.length("text") - PASSAGE, F.lit(0)) + 1).cast("int") + 1
    rows = (known.join(F.broadcast(chosen), "draw").select("draw", "language", F.substring("text", start, F.lit(PASSAGE)).alias("text"))
            .dropDuplicates(["draw"]).orderBy("draw").collect())  # at most MOST_ROWS passages
    return fit_languages([row.text for row in rows], [row.language for row in rows]) if rows else None


def with_language(docs: DataFrame, model: LanguageModel | None, text: str = "text",
                  language: str = "language", score: str = "language_score") -> DataFrame:
    """``docs`` with the likeliest language of each whole text and its probability, the mean over all
    letters. Columns that already have these names are replaced.

    NULL, empty and other texts without a letter get UNDETERMINED and 0, as all do without a model.
    Every row is labelled by itself, so repeated texts get the same language.
    """
    docs = docs.drop(language, score)
    fields = [*docs.schema.fields, T.StructField(language, T.StringType()), T.StructField(score, T.DoubleType())]
    lettered = F.coalesce(F.col(text).cast("string").rlike(r"\p{L}"), F.lit(False))
    if model is None:
        return docs.withColumns({language: F.lit(UNDETERMINED), score: F.lit(0.0)})

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = pa.array(model.languages)
        for batch in batches:
            for first, last, data, offsets in text_slices(batch, text):
                rows, found = batch.slice(first, last - first), model.pooled(data, offsets)
                yield pa.RecordBatch.from_arrays([*rows.columns, names.take(pa.array(found.argmax(1))), pa.array(np.clip(found.max(1), 0, 1))],
                                                 [*rows.schema.names, language, score])

    return docs.mapInArrow(label, T.StructType(fields)).withColumns({
        language: F.when(lettered, F.col(language)).otherwise(UNDETERMINED), score: F.when(lettered, F.col(score)).otherwise(0.0)})
