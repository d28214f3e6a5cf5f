"""Passages that occur more than once, anywhere in a corpus, and texts without them."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from permitlake.llm.rows import row_no
from permitlake.llm.words import mix, row_of, run_hashes, text_slices, word_hashes

WINDOW, GRAM = 35, 8
RUN = np.dtype([("row", "<u2"), ("start", "<u4"), ("size", "<u4")])


def windows(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Row, first word, hash and key of every run of WINDOW words. The key is the smallest hash of
    GRAM words in it: equal windows have equal keys, and neighbours mostly do."""
    words, rows = word_hashes(data, offsets, lower=False)
    ranges = np.concatenate([[0], np.cumsum(np.maximum(np.diff(rows) - WINDOW + 1, 0))])
    row = row_of(ranges)
    start = np.arange(len(row)) - ranges[row]
    at = rows[row] + start
    if not len(at):
        return row, start, np.zeros(0, np.uint64), np.zeros(0, np.uint64)
    grams = np.arange(len(words) - GRAM + 1)
    least, width = run_hashes(words, grams, grams + GRAM), 1
    while 2 * width <= WINDOW - GRAM + 1:
        least, width = np.minimum(least[:-width], least[width:]), 2 * width
    return row, start, run_hashes(words, at, at + WINDOW), np.minimum(least[at], least[at + WINDOW - GRAM + 1 - width])


def _packed(buckets: int):
    """Window hashes of many rows in one binary value for each bucket, with the runs they come from."""
    def pack(batches):
        for batch in batches:
            for first, _, data, offsets in text_slices(batch):
                row, start, value, key = windows(data, offsets)
                if not len(row):
                    continue
                new = np.flatnonzero(np.concatenate([[True], (row[1:] != row[:-1]) | (key[1:] != key[:-1])]))
                sizes = np.diff(new, append=len(row))
                runs = np.empty(len(new), dtype=RUN)
                runs["row"], runs["start"], runs["size"] = row[new], start[new], sizes
                bucket = (mix(key[new]) % np.uint64(buckets)).astype(np.int64)
                order = np.argsort(bucket, kind="stable")
                values = value[np.argsort(np.repeat(bucket, sizes), kind="stable")]
                cuts = np.searchsorted(bucket[order], np.arange(buckets + 1))
                ends = np.concatenate([[0], np.cumsum(sizes[order])])[cuts]
                at = np.flatnonzero(np.diff(cuts))
                yield pa.RecordBatch.from_arrays([
                    pa.array(at, pa.int32()), pa.array([batch.column(0)[first].as_py()] * len(at), pa.int64()),
                    pa.array([values[ends[i]:ends[i + 1]].tobytes() for i in at], pa.binary()),
                    pa.array([runs[order[cuts[i]:cuts[i + 1]]].tobytes() for i in at], pa.binary())],
                    ["bucket", "first", "hashes", "runs"])
    return pack


def _repeated(table: pa.Table) -> pa.Table:
    """Ranges of words that windows found twice in the bucket cover."""
    hashes = np.concatenate([np.frombuffer(x.as_py(), "<u8") for x in table["hashes"]])
    parts = [np.frombuffer(x.as_py(), RUN) for x in table["runs"]]
    runs = np.concatenate(parts)
    rows = np.repeat(table["first"].to_numpy(), [*map(len, parts)]) + runs["row"]
    order = np.argsort(hashes)
    same = hashes[order][1:] == hashes[order][:-1]
    again = np.sort(order[np.concatenate([[False], same]) | np.concatenate([same, [False]])])
    ends = np.cumsum(runs["size"], dtype=np.int64)
    run = np.searchsorted(ends, again, "right")
    place = runs["start"][run] + again - (ends - runs["size"])[run]
    new = np.flatnonzero(np.concatenate([[True], (run[1:] != run[:-1]) | (place[1:] != place[:-1] + 1)])) if len(run) else run
    last = np.append(new[1:], len(run)) - 1 if len(run) else run
    return pa.table({"row_no": rows[run[new]].astype(np.int64), "start": place[new].astype(np.int64),
                     "end": place[last].astype(np.int64) + WINDOW})


def repeated_ranges(docs: DataFrame) -> DataFrame:
    """Word ranges (row_no, start, end) whose windows of WINDOW words also start somewhere else.

    Windows go, packed, to the bucket of their key, where equal ones meet; all of them are compared,
    by 64-bit hashes of the unchanged words. Ranges of one row may overlap.
    """
    buckets = 2 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (docs.select(row_no(docs), "text").mapInArrow(_packed(buckets), "bucket int, first long, hashes binary, runs binary")
            .groupBy("bucket").applyInArrow(_repeated, "row_no long, start long, end long"))


def without_repeats(docs: DataFrame) -> DataFrame:
    """Each row's text without its repeated passages: doc_id, n_words, n_removed and text, the words
    that stay joined by single spaces. All copies of a passage go, the first as well. A NULL text has
    no words; a row that is given twice repeats itself."""
    ranges = repeated_ranges(docs).groupBy("row_no").agg(F.sort_array(F.collect_set(F.struct("start", "end"))).alias("ranges"))
    whole = docs.select(row_no(docs), F.col("doc_id").cast("long"), F.col("text").cast("string")).join(ranges, "row_no", "left")

    def cut(batches):
        for batch in batches:
            counts, removed, texts = [], [], []
            for text, ranges in zip(batch.column(1), batch.column(2)):
                words = (text.as_py() or "").encode().split()
                kept, at = [], 0
                for span in ranges.as_py() or ():
                    kept += words[at:span["start"]]
                    at = max(at, span["end"])
                kept += words[at:]
                counts.append(len(words))
                removed.append(len(words) - len(kept))
                texts.append(b" ".join(kept))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()),
                                              pa.array(texts, pa.binary()).cast(pa.string())], ["doc_id", "n_words", "n_removed", "text"])

    return whole.select("doc_id", "text", "ranges").mapInArrow(cut, "doc_id long, n_words long, n_removed long, text string")
