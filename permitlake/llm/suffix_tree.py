"""Scores of texts under a probabilistic suffix tree over words."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from permitlake.llm.rows import row_no
from permitlake.llm.words import mix, text_slices, word_hashes
from permitlake.session import materialize

#: Most words of a context. Each further length takes another pass over the texts.
DEPTH = 5
#: Least count of a context, and of a context together with a word that follows it.
CONTEXT_COUNT, ENTRY_COUNT = 8, 4
#: Runs of words whose values every task holds; the values of all others are joined to their occurrences.
COMMON = 1 << 20
DISCOUNT = 0.75
#: Most bits of a filter, as a power of two; few keys get fewer. A fuller filter lets more through to the joins, which decide.
FILTER_BITS = 27
MERGE_AT = 1_500_000
#: Learned tokens for each bucket that runs are dealt into; one task holds a bucket.
BUCKET_TOKENS = 2_000_000
#: Columns of the packed sums of one part of the texts.
SUMS = ["part", "size", "places", "n_known", "base_score", "score", "doc_ids", "n_tokens"]
_END = np.uint64(0x5EED0FE4D)
_FIRST = np.uint64(0xD6E8FEB86659FD93)


@dataclass
class SuffixTree:
    """What was learned. ``values`` has key, n and value of every run of words that changes a score:
    a text's log10 probability is the sum of the values of all runs in it. ``levels`` has, for each
    length of context, the words that follow (key, context, n, before, odds) with the context's
    test (stays) and the share it leaves to the shorter context (left)."""
    tokens: int
    words: int
    unseen: float
    values: DataFrame
    levels: list[DataFrame]

    def root(self, counts: np.ndarray) -> np.ndarray:
        """log10 probability without context; all unseen words are one symbol."""
        known = np.maximum(counts, 1) / max(self.tokens, 1) * (1 - self.unseen)
        return np.log10(np.where(counts > 0, known, self.unseen))


class Grams:
    """The words of some rows, one end after each row, and hashes of runs of them."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        words, rows = word_hashes(data, offsets)
        self.tokens = np.insert(words, rows[1:], _END)
        self.rows = rows + np.arange(len(rows))
        self.place = np.arange(len(self.tokens)) - np.repeat(self.rows[:-1], np.diff(self.rows))

    def starts(self, size: int) -> np.ndarray:
        """Where runs of ``size`` tokens start that lie in one row."""
        return np.flatnonzero(self.place[size - 1:] >= size - 1)


def longer(runs: np.ndarray, later: np.ndarray) -> np.ndarray:
    """Hashes of runs by those of the run without its last word and of the run without its first."""
    return mix(runs * _FIRST + later)


class Places:
    """Finds hashes among the sorted ``keys``. As hashes are spread evenly, their first bits tell where to
    look: a few steps for each, where a binary search in a large array takes twenty slow ones."""

    def __init__(self, keys: np.ndarray):
        self.keys, bits = np.append(keys, np.uint64(2**64 - 1)), max(1, len(keys).bit_length() - 1)
        self.shift = np.uint64(64 - bits)
        self.first = np.searchsorted(keys, np.arange(1 << bits, dtype=np.uint64) << self.shift).astype(np.int32)

    def find(self, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Place of each wanted hash in the keys, and whether it is there."""
        place = self.first[wanted >> self.shift]
        later = np.flatnonzero(self.keys[place] < wanted)
        while len(later):
            place[later] += 1
            later = later[self.keys[place[later]] < wanted[later]]
        return place, (self.keys[place] == wanted) & (place < len(self.keys) - 1)


def grouped(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order in which equal keys stand together, and where each distinct key starts in it."""
    order = np.argsort(keys)
    ordered = keys[order]
    return order, np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1])[:len(keys)])


def key_filter(keys: DataFrame) -> np.ndarray:
    """Bits by which ``may_have`` rules out most values that are not in the column key; two for each key."""
    size = min(FILTER_BITS, max(15, (8 * keys.count()).bit_length()))
    slots = keys.select(F.explode(F.array(F.shiftrightunsigned("key", 64 - size) + 1,
                                          F.col("key").bitwiseAND(F.lit((1 << size) - 1)) + 1)).alias("slot"))
    bits = np.zeros(1 << size - 3, dtype=np.uint8)
    parts = slots.groupBy(F.bitmap_bucket_number("slot").alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bits")).toArrow()
    for part, some in zip(parts["part"].to_pylist(), parts["bits"]):
        some = np.frombuffer(some.as_py(), dtype=np.uint8)
        bits[(part - 1) * 4096:(part - 1) * 4096 + len(some)] = some
    return bits


def may_have(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether each value may be among the keys of a filter; never False for one that is."""
    size = (8 * len(bits) - 1).bit_length()

    def is_set(slot):
        return bits[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8) & 1 > 0

    passed = is_set(keys >> np.uint64(64 - size))
    passed[passed] = is_set(keys[passed] & np.uint64((1 << size) - 1))
    return passed


def _summed(parts: Iterable[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Counts equal hashes of neighbouring parts together."""
    for hashes in _merged(parts):
        keys, counts = np.unique(hashes, return_counts=True)
        for at in range(0, len(keys), 100_000):
            yield pa.RecordBatch.from_arrays([pa.array(keys[at:at + 100_000].view(np.int64)), pa.array(counts[at:at + 100_000])], ["key", "n"])


def _merged(parts: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    """Neighbouring parts joined until they have more than MERGE_AT rows."""
    kept, size = [], 0
    for part in parts:
        kept.append(part)
        size += len(part)
        if size > MERGE_AT:
            whole, kept, size = np.concatenate(kept), [], 0
            yield whole
    if size:
        yield np.concatenate(kept)


def packed(values: np.ndarray) -> bytes:
    """64-bit values in few bytes: those of the same weight stand together, where they compress well."""
    return pa.compress(np.ascontiguousarray(values.view(np.uint8).reshape(-1, 8).T), "zstd", asbytes=True)


def unpacked(parts: pa.ChunkedArray, sizes: pa.ChunkedArray) -> np.ndarray:
    """The unsigned values of all ``parts``, which :func:`packed` made of so many values each."""
    return np.concatenate([np.zeros(0, dtype=np.uint64), *(
        np.frombuffer(pa.decompress(part.as_py(), 8 * size, "zstd", asbytes=True), np.uint8).reshape(8, -1).T.copy().view(np.uint64).ravel()
        for part, size in zip(parts, sizes.to_pylist()))])


def bucket_of(key: str, buckets: int) -> Column:
    """The bucket of a hash: buckets are equal ranges of hashes."""
    return F.shiftright(F.shiftrightunsigned(key, 40) * buckets, 24).cast("int")


def dealt(keys: np.ndarray, columns: Iterable[np.ndarray], buckets: int, names: list[str]) -> pa.RecordBatch:
    """One row for each bucket (see :func:`bucket_of`) of the ``keys``, with their number and their packed columns."""
    bucket = (keys >> np.uint64(40)) * np.uint64(buckets) >> np.uint64(24)
    order = np.argsort(bucket, kind="stable")
    cuts = np.searchsorted(bucket[order], np.arange(buckets + 1, dtype=np.uint64))
    at = np.flatnonzero(np.diff(cuts))
    return pa.RecordBatch.from_arrays([pa.array(at, pa.int32()), pa.array(np.diff(cuts)[at], pa.int32()), *(
        pa.array([packed(column[order[cuts[i]:cuts[i + 1]]]) for i in at], pa.binary()) for column in columns)], ["bucket", "size", *names])


def encoder(frequent: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
    """Replaces each hash among ``frequent`` by its place there, which packs better. Others stay."""
    order = np.argsort(frequent)
    places = Places(frequent[order])

    def encode(hashes):
        place, found = places.find(hashes)
        codes = hashes.copy()
        codes[found] = order[place[found]]
        return codes
    return encode


def decoded(codes: np.ndarray, frequent: np.ndarray) -> np.ndarray:
    """The hashes that an :func:`encoder` got."""
    found = codes < len(frequent)
    hashes = codes.copy()
    hashes[found] = frequent[codes[found].astype(np.int64)]
    return hashes


def grow_tree(docs: DataFrame, depth: int = DEPTH) -> tuple[SuffixTree, DataFrame]:
    """Learns a tree from all texts of ``docs``; also returns every word's count (key, n).

    Level by level, frequent contexts get the words that follow them counted. A context stays when
    those counts diverge from what its shorter context predicts by more than chance would (a
    likelihood-ratio test). What discounting takes from the counts goes to the shorter context.
    Contexts grow by a word, up to ``depth``, as long as any of the last length stays. One that a single
    word always follows is not made longer: no longer one could diverge from it.
    """
    texts = docs.select("text")

    def count_words(batches):
        yield from _summed(Grams(data, offsets).tokens for batch in batches for _, _, data, offsets in text_slices(batch))

    counts = materialize(texts.mapInArrow(count_words, "key long, n long").groupBy("key").agg(F.sum("n").alias("n")))
    total, words, once = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*"), F.count_if(F.col("n") == 1)).first()
    unseen = min(0.5, (once + 1) / (total + 2))
    known = counts.withColumn("odds", F.col("n") / F.lit(float(max(total, 1))) * (1 - unseen))
    values, levels = [known.select("key", "n", F.log10("odds").alias("value"))], []
    runs = known.where(F.col("n") >= ENTRY_COUNT).withColumn("open", F.col("n") >= CONTEXT_COUNT)
    for size in range(1, depth + 1):
        level = _next_level(texts, runs, size, total // BUCKET_TOKENS + 1)
        stay = level.where("stays")
        if stay.isEmpty():
            break
        levels.append(level)
        values += [stay.select("key", "n", F.log10(F.col("odds") / F.col("before") / F.col("left")).alias("value")),
                   stay.groupBy(F.col("context").alias("key")).agg(F.max("size").alias("n"), F.log10(F.max("left")).alias("value"))]
        runs = level.select("key", "n", "odds", "open")
    every = values[0]
    for some in values[1:]:
        every = every.unionByName(some)
    every = materialize(every.groupBy("key").agg(F.max("n").alias("n"), F.sum("value").alias("value"))) if levels else every
    return SuffixTree(total, words, unseen, every, levels), counts


def _next_level(texts: DataFrame, runs: DataFrame, size: int, buckets: int) -> DataFrame:
    """The words after each open run of ``size`` words, with the test of that run as a context."""
    contexts, parents = key_filter(runs.where("open")), key_filter(runs)
    frequent = runs.orderBy(F.desc("n"), "key").limit(COMMON).select("key").toArrow()["key"].to_numpy().view(np.uint64)

    def find_next(batches):
        for batch in batches:
            for _, _, data, offsets in text_slices(batch):
                grams = Grams(data, offsets)
                hashes = grams.tokens
                for _ in range(size - 1):
                    hashes = longer(hashes[:-1], hashes[1:])
                at = grams.starts(size + 1)
                at = at[may_have(contexts, hashes[at])]
                at = at[may_have(parents, hashes[at + 1])]
                yield np.stack([hashes[at], hashes[at + 1]], 1)

    def count_next(batches):
        encode = encoder(frequent)
        for rows in _merged(find_next(batches)):
            keys = longer(rows[:, 0], rows[:, 1])
            order, starts = grouped(keys)
            first, counts = order[starts], np.diff(starts, append=len(keys))
            columns = encode(rows[first, 0]), encode(rows[first, 1]), counts
            yield dealt(keys[first], columns, buckets, ["context", "parent", "n"])

    def add_up(table: pa.Table) -> pa.Table:
        context, parent, n = (unpacked(table[c], table["size"]) for c in ("context", "parent", "n"))
        context, parent = decoded(context, frequent), decoded(parent, frequent)
        keys = longer(context, parent)
        order, starts = grouped(keys)
        n = np.add.reduceat(n[order].view(np.int64), starts)
        first = order[starts[n >= ENTRY_COUNT]]
        return pa.table([*(column[first].view(np.int64) for column in (keys, context, parent)), n[n >= ENTRY_COUNT]],
                        ["key", "context", "parent", "n"])

    follow = (texts.mapInArrow(count_next, "bucket int, size int, context binary, parent binary, n binary")
              .groupBy("bucket").applyInArrow(add_up, "key long, context long, parent long, n long"))
    follow = materialize(
        follow.join(runs.where("open").select(F.col("key").alias("context"), F.col("n").alias("size")), "context")
        .join(runs.select(F.col("key").alias("parent"), F.col("odds").alias("before")), "parent"))
    n, whole, freedom = F.col("n"), F.col("size"), F.col("freedom")
    rest = whole - F.col("seen")
    gain = 2 * (F.col("gain") + F.when(rest > 0, rest * F.log(rest / (whole * (1 - F.least("expected", F.lit(1 - 1e-9)))))).otherwise(0))
    tested = materialize(follow.groupBy("context").agg(
        F.max("size").alias("size"), F.count("*").alias("freedom"), F.sum("n").alias("seen"), F.sum("before").alias("expected"),
        F.sum(n * F.log(n / (whole * F.col("before")))).alias("gain")).select(
        "context", (gain > freedom + 4 * F.sqrt(2 * freedom)).alias("stays"),
        (1 - (F.col("seen") - DISCOUNT * freedom) / whole).alias("left"), ((freedom > 1) | (rest > 0)).alias("varies")))
    varied = tested.where("varies").select(F.col("context").alias("parent"), F.lit(True).alias("varied"))
    return materialize(follow.join(tested.drop("varies"), "context").join(varied, "parent", "left").select(
        "key", "context", "n", "size", "before", "stays", "left",
        F.when(F.col("stays"), (n - DISCOUNT) / whole + F.col("left") * F.col("before")).otherwise(F.col("before")).alias("odds"),
        (F.col("varied").isNotNull() & (n >= CONTEXT_COUNT)).alias("open")))


def join_values(parts: pa.Table, known: pa.Table, unseen: float, spread: int) -> pa.Table:
    """The sums that came with the parts, and those of all other runs of one bucket. These take one row for
    each part of the texts, not one for each text that has such a run."""
    own, rest = parts.filter(parts["runs"].is_null()).select(SUMS), parts.filter(parts["runs"].is_valid())
    if not len(rest):
        return own
    runs, rows = (unpacked(rest[c], rest["size"]) for c in ("runs", "rows"))
    order = np.argsort(known["key"].to_numpy().view(np.uint64))
    place, found = Places(known["key"].to_numpy().view(np.uint64)[order]).find(runs)
    n, value = np.zeros(len(runs)), np.zeros(len(runs))
    n[found], value[found] = (known[c].to_numpy()[order[place[found]]] for c in ("n", "value"))
    word = rows % 2 > 0
    value[word & ~found] = np.log10(unseen)
    part = np.repeat(np.arange(len(rest)), rest["size"].to_numpy())
    rows, row = np.unique(part << 32 | (rows >> np.uint64(1)).view(np.int64), return_inverse=True)
    cuts = np.searchsorted(rows, np.arange(len(rest) + 1) << 32)
    added = [rows & 0xFFFFFFFF, *(np.bincount(row, x, len(rows)) for x in (
        word & found, np.where(word, np.log10((n + 1) / spread), 0), value))]
    return pa.concat_tables([own, pa.table([
        rest["part"], pa.array(np.diff(cuts), pa.int32()), *(pa.array([packed(x[a:b]) for a, b in zip(cuts, cuts[1:])], pa.binary()) for x in added),
        *[pa.nulls(len(rest), pa.list_(pa.int64()))] * 2], SUMS)])


def add_up(table: pa.Table) -> pa.Table:
    """The sums of all buckets for each row of one part."""
    place, *added = (unpacked(table[c], table["size"]) for c in SUMS[2:6])
    ids, tokens = (table[c].combine_chunks().flatten() for c in SUMS[6:])
    known, *scores = (np.bincount(place.view(np.int64), x.view(np.float64), len(ids)) for x in added)
    return pa.table([ids, tokens, known.astype(np.int64), *scores], ["doc_id", "n_tokens", "n_known", "base_score", "score"])


def score_texts(docs: DataFrame, learns: Column) -> DataFrame:
    """log10 probability of every whole text, by a tree learned from the rows where ``learns`` holds.

    Tokens are the words with A-Z in lower case, then one end. Returns doc_id, n_tokens, n_known
    (tokens seen in learning), train_tokens, base_score (words by themselves, counts raised by one)
    and score (the tree's), one row for each row of ``docs``. A NULL text counts as empty: one end.
    """
    tree, _ = grow_tree(docs.where(learns))
    spread, longest = tree.tokens + tree.words + 1, len(tree.levels) + 1
    top = tree.values.orderBy(F.desc("n"), "key").limit(COMMON).toArrow()
    order = np.argsort(top["key"].to_numpy().view(np.uint64))
    keys, counts, values = top["key"].to_numpy().view(np.uint64)[order], top["n"].to_numpy()[order], top["value"].to_numpy()[order]
    valued = key_filter(tree.values)
    buckets, unseen = tree.tokens // BUCKET_TOKENS + 1, tree.unseen
    sums = "places binary, n_known binary, base_score binary, score binary, doc_ids array<long>, n_tokens array<long>"

    def score(batches):
        """Per bucket, the runs whose values no task holds; per part, the sums of its rows without them."""
        rare, own, ids, size, count, places = [], [], [], 0, 0, Places(keys)

        def whole_part():
            runs, rows = (np.concatenate(x) for x in zip(*rare))
            tokens, *added = (np.concatenate(x) for x in zip(*own))
            batch = dealt(runs, (runs, rows), buckets, ["runs", "rows"])
            nothing = [pa.nulls(len(batch), t) for t in (*[pa.binary()] * 4, *[pa.list_(pa.int64())] * 2)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([part] * len(batch), pa.int64()), *nothing], [*batch.schema.names, "part", *SUMS[2:]])
            columns = [pa.array([x]) for x in (packed(np.arange(count)), *map(packed, added))]
            lists = [pa.ListArray.from_arrays(pa.array([0, count], pa.int32()), x) for x in (pa.concat_arrays(ids), pa.array(tokens))]
            yield pa.RecordBatch.from_arrays(
                [pa.array([part % buckets], pa.int32()), pa.array([count], pa.int32()), *[pa.nulls(1, pa.binary())] * 2,
                 pa.array([part], pa.int64()), *columns, *lists], [*batch.schema.names, "part", *SUMS[2:]])

        for batch in batches:
            for first, last, data, offsets in text_slices(batch):
                grams = Grams(data, offsets)
                hashes = grams.tokens
                if not count:
                    part = batch.column(0)[first].as_py()
                known, base, scores = (np.zeros(len(hashes)) for _ in range(3))
                for length in range(1, longest + 1):
                    if length > 1:
                        hashes = longer(hashes[:-1], hashes[1:])
                    at = grams.starts(length)
                    if length > 1:
                        at = at[may_have(valued, hashes[at])]
                    place, common = places.find(hashes[at])
                    scores[at[common]] += values[place[common]]
                    if length == 1:
                        known[at[common]] = 1
                        base[at[common]] = np.log10((counts[place[common]] + 1) / spread)
                    at = at[~common]
                    of = np.searchsorted(grams.rows, at, "right") - 1
                    rare.append((hashes[at], (2 * (count + of) + (length == 1)).astype(np.uint64)))
                    size += len(at)
                own.append((np.diff(grams.rows), *(np.add.reduceat(x, grams.rows[:-1]) for x in (known, base, scores))))
                ids.append(batch.column(1).slice(first, last - first))
                count += last - first
                if size + count > MERGE_AT:
                    yield from whole_part()
                    rare, own, ids, size, count = [], [], [], 0, 0
        if count:
            yield from whole_part()

    parts = docs.select(row_no(docs), F.col("doc_id").cast("long"), "text").mapInArrow(
        score, "bucket int, size int, runs binary, rows binary, part long, " + sums)
    known = tree.values.withColumn("bucket", bucket_of("key", buckets))
    return (parts.groupBy("bucket").cogroup(known.groupBy("bucket")).applyInArrow(
        lambda parts, known: join_values(parts, known, unseen, spread), "part long, size int, " + sums)
            .groupBy("part").applyInArrow(add_up, "doc_id long, n_tokens long, n_known long, base_score double, score double")
            .select("doc_id", "n_tokens", "n_known", F.lit(tree.tokens).cast("long").alias("train_tokens"), "base_score", "score"))
