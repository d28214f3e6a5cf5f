"""Short codes for vectors: each part of a vector is replaced by the number of a codebook entry."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from permitlake.session import materialize

#: Components are counted in steps of 1 / SCALE, so that all sums and distances are exact integers.
SCALE = 4096
#: Largest number of steps: up to 64 components, the squared distance of two vectors fits 64 bits.
MOST_STEPS = 1 << 27


def nearest_entries(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest of ``entries`` for each row of ``parts`` (ties: the first) and its squared distance.

    Equal-average search: two vectors whose component sums differ by g are at least g * g / width
    apart (squared). So entries are sorted by sum and compared outward from a part's own sum, nearer
    sums first, until that bound exceeds the best distance found. All parts take their next step at
    once; those that are done leave.
    """
    width = parts.shape[1]
    sums = entries.sum(1)
    order = np.argsort(sums, kind="stable")
    ladder = np.concatenate([[-np.inf], sums[order], [np.inf]])  # no entry stands beyond either end
    best = np.full(len(parts), np.iinfo(np.int64).max)
    choice = np.full(len(parts), len(entries))
    rows, own = np.arange(len(parts)), parts.sum(1)
    above = np.searchsorted(ladder, own)
    below = above - 1
    while len(rows):
        down, up = own - ladder[below], ladder[above] - own
        gap = np.minimum(down, up)
        # The margin covers the rounding of very large products; it only delays the end.
        going = gap * gap <= width * best[rows].astype(float) * (1 + 1e-12)
        going &= np.isfinite(gap)
        rows, own, above, below = rows[going], own[going], above[going], below[going]
        lower = (down <= up)[going]
        entry = order[np.where(lower, below, above) - 1]
        distance = ((parts[rows] - entries[entry]) ** 2).sum(1)
        better = (distance < best[rows]) | ((distance == best[rows]) & (entry < choice[rows]))
        best[rows[better]], choice[rows[better]] = distance[better], entry[better]
        below, above = below - lower, above + ~lower
    return choice, best


def _steps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Turns vectors into whole numbers of steps and leaves out those that are not finite throughout."""
    for batch in batches:
        vectors = batch.column(2)
        ends = np.concatenate([[0], np.cumsum(vectors.value_lengths().to_numpy(zero_copy_only=False))])
        values = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
        bad = np.concatenate([[0], np.cumsum(~np.isfinite(values))])
        steps = np.floor(np.clip(np.nan_to_num(values) * SCALE, -MOST_STEPS, MOST_STEPS)).astype(np.int32)
        steps = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(steps))
        whole = pa.RecordBatch.from_arrays([*batch.columns[:2], steps], ["id", "kept", "steps"])
        yield whole.filter(pa.array(bad[ends[1:]] == bad[ends[:-1]]))


def _parts(steps: pa.ListArray, parts: int, width: int) -> np.ndarray:
    """The vectors of a batch as rows x parts x width; shorter ones end in zeros."""
    lengths, values = steps.value_lengths().to_numpy(zero_copy_only=False), steps.flatten().to_numpy()
    whole = np.zeros((len(steps), parts * width), dtype=np.int64)
    whole[np.arange(parts * width) < lengths[:, None]] = values
    return whole.reshape(len(steps), parts, width)


def compress_vectors(vectors: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6,
                     id_column: str = "vec_id", vector_column: str = "embedding",
                     keep: Sequence[str] = ()) -> tuple[DataFrame, np.ndarray]:
    """Codes of all ``vectors`` and the codebooks (parts x entries x width) that they refer to.

    Each component x becomes floor(SCALE * x), each vector ``parts`` equal pieces. A part's codebook
    starts as that part of the vectors with the smallest ids. ``rounds`` times every piece goes to the
    nearest entry, and every entry moves to the mean of its pieces, rounded down; an entry without
    pieces stays. Every task adds up its own pieces first, so that only sums of the codebook's size
    leave it, whichever entry is popular.

    The result has the columns id (long), ``keep``, code (binary, one byte for each part) and error
    (squared distance to what the code stands for, in steps). Vectors that are NULL or hold a NULL or
    non-finite component are left out. A repeated id counts each time, a NULL id comes last. Vectors
    shorter than the longest, or than a multiple of ``parts``, are filled up with zeros. Components
    beyond 32,768 count as 32,768. With fewer vectors than ``entries``, codebooks are that much
    shorter; without any, the result is empty.
    """
    carried = F.struct(F.lit(0).alias("_"), *[F.col(c).alias(f"c{n}") for n, c in enumerate(keep)]).alias("kept")
    rows = vectors.select(F.col(id_column).cast("long").alias("id"), carried,
                          F.col(vector_column).cast("array<double>").alias("steps")).where("steps is not null")
    schema = rows.select("id", "kept", F.col("steps").cast("array<int>")).schema
    rows = materialize(rows.mapInArrow(_steps, schema))
    width = -(-(rows.agg(F.max(F.size("steps"))).first()[0] or 0) // parts)
    first = rows.orderBy(F.col("id").asc_nulls_last(), "steps").limit(entries).select("steps").toArrow()["steps"]
    books = _parts(pa.array(first.to_pylist(), pa.list_(pa.int32())), parts, width).swapaxes(0, 1)

    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, count = np.zeros_like(books), np.zeros(books.shape[:2], dtype=np.int64)
        for batch in batches:
            pieces = _parts(batch.column(0), parts, width)
            for part in range(parts):
                nearest, _ = nearest_entries(pieces[:, part], books[part])
                np.add.at(total[part], nearest, pieces[:, part])
                count[part] += np.bincount(nearest, minlength=books.shape[1])
        yield pa.RecordBatch.from_pydict({"cell": np.arange(total.size), "total": total.ravel(),
                                          "pieces": np.repeat(count.ravel(), width)})

    for _ in range(rounds if books.size else 0):
        cells = (rows.select("steps").mapInArrow(totals, "cell long, total long, pieces long")
                 .groupBy("cell").agg(F.sum("total").alias("total"), F.sum("pieces").alias("pieces"))
                 .where("pieces > 0").collect())  # at most one row for each number of the codebooks
        moved = books.copy()
        for cell, total, pieces in cells:
            moved.flat[cell] = total // pieces
        books = moved

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pieces = _parts(batch.column(2), parts, width)
            found = [nearest_entries(pieces[:, part], books[part]) for part in range(parts)]
            code = np.stack([entry for entry, _ in found], 1).astype(np.uint8)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:2], pa.array([row.tobytes() for row in code], pa.binary()),
                 pa.array(sum(distance for _, distance in found))], ["id", "kept", "code", "error"])

    coded = rows.mapInArrow(encode, rows.select("id", "kept", F.lit(b"").alias("code"), F.lit(0).cast("long").alias("error")).schema)
    return coded.select("id", *[F.col(f"kept.c{n}").alias(c) for n, c in enumerate(keep)], "code", "error"), books
