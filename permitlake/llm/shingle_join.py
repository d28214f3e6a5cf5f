"""Documents whose word shingles overlap, joined by matching segments of the shingle universe."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from permitlake.llm.components import connected_components
from permitlake.llm.rows import row_no, without_rows
from permitlake.llm.words import mix, row_of, run_hashes, text_slices, word_hashes
from permitlake.session import materialize

WORDS = 5
#: Documents link when PART * intersection >= SHARE * union.
SHARE, PART = 75, 100
#: Times that documents are compared with pivots before all remaining pairs are.
TURNS = 2
#: A document is near a pivot that shares this part of their summed sizes (two fifths of their union).
NEAR = 2 / 7
SINGLES = 63
#: Classes that a set's differences from a pivot are counted in, as a power of two.
CLASS_BITS = 6


def shingle_sets(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each row's distinct shingles, in order, and each row's range in them. A row of fewer
    than WORDS words has them all as its one shingle; a row without words has none."""
    words, rows = word_hashes(data, offsets)
    counts = np.diff(rows)
    per_row = np.where(counts > 0, np.maximum(counts - WORDS + 1, 1), 0)
    ranges = np.concatenate([[0], np.cumsum(per_row)])
    row = row_of(ranges)
    starts = rows[row] + np.arange(len(row)) - ranges[row]
    hashes = run_hashes(words, starts, np.minimum(starts + WORDS, rows[row + 1]))
    for first, last in zip(ranges[:-1], ranges[1:]):
        hashes[first:last].sort()
    new = np.ones(len(hashes), dtype=bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (row[1:] != row[:-1])
    return hashes[new], np.concatenate([[0], np.cumsum(new)])[ranges]


def segments(hashes: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Signatures of the sets' segments: row, level, signature, and how many of the row's segments at
    that level any partner must share.

    A level cuts the universe of hashes into 2**level segments, about one for each shingle or two.
    Sets of sizes a and b that link differ in at most (a + b) / 7 shingles, and each of them spoils one
    segment; all others are equal. A set is cut at the level of its size, and at that of its largest
    partner, so that any two that link meet at the level of the larger. Where a set has no more
    segments than shingles that may differ, its single shingles are signatures as well.
    """
    sizes = np.diff(rows)
    largest = sizes * PART // SHARE
    spoiled = (sizes + largest) * (PART - SHARE) // (PART + SHARE)
    own, upper = (np.ceil(np.log2(np.maximum(size / 2, 2))).astype(np.int64) for size in (sizes, largest))
    found, short = [], np.zeros(len(sizes), dtype=bool)
    for level, chosen in ((own, sizes > 0), (upper, (upper > own) & (sizes > 0)), (np.full_like(own, SINGLES), short)):
        which = np.flatnonzero(chosen)
        if not len(which):
            continue
        ranges = np.concatenate([[0], np.cumsum(sizes[which])])
        row = row_of(ranges)
        values = hashes[rows[which][row] + np.arange(len(row)) - ranges[row]]
        part = values >> (64 - level[which][row]).astype(np.uint64)
        first = np.ones(len(values), dtype=bool)
        first[1:] = (part[1:] != part[:-1]) | (row[1:] != row[:-1]) | (level[which][row[1:]] == SINGLES)
        first = np.flatnonzero(first)
        sums = np.add.reduceat(mix(values), first)
        row = which[row[first]]
        count = np.bincount(row, minlength=len(sizes))
        if level[which[0]] != SINGLES:
            short |= chosen & (count <= spoiled)
        found.append((row, level[row], mix(sums + level[row].astype(np.uint64)), np.maximum(count - spoiled, 1)[row]
                      if level[which[0]] != SINGLES else np.ones(len(row), dtype=np.int64)))
    if not found:
        return tuple(np.zeros(0, dtype=t) for t in (np.int64, np.int64, np.uint64, np.int64))
    return tuple(map(np.concatenate, zip(*found)))


def _sets(batches: Iterator[pa.RecordBatch]):
    for batch in batches:
        for first, last, data, offsets in text_slices(batch):
            yield batch.column(0).slice(first, last - first), *shingle_sets(data, offsets)


def _describe(batches):
    """Size and fingerprint of each row's set, and the levels it is cut at with what they must share."""
    for ids, hashes, rows in _sets(batches):
        sums = [np.concatenate([[np.uint64(0)], np.cumsum(mix(hashes * np.uint64(k)))]) for k in (1, 0x2545F4914F6CDD1D)]
        row, level, _, need = segments(hashes, rows)
        first = np.unique(row * 64 + level, return_index=True)[1]
        bounds = np.searchsorted(row[first], np.arange(len(rows)))
        levels, needs = (pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(x[first], pa.int32())) for x in (level, need))
        yield pa.RecordBatch.from_arrays([ids, pa.array(np.diff(rows)), *(pa.array((s[rows[1:]] - s[rows[:-1]]).view(
            np.int64)) for s in sums), levels, needs], ["row_no", "n", "f", "g", "levels", "needs"])


def _packed(buckets: int):
    """Signatures of many rows in one binary value for each bucket, ten bytes each."""
    def pack(batches):
        for ids, hashes, rows in _sets(batches):
            row, level, signature, _ = segments(hashes, rows)
            if not len(row):
                continue
            bucket = (signature % np.uint64(buckets)).astype(np.int64)
            order = np.argsort(bucket, kind="stable")
            cuts = np.searchsorted(bucket[order], np.arange(buckets + 1))
            at = np.flatnonzero(np.diff(cuts))
            place = row * 3 + np.where(level == SINGLES, 2, level > level[np.unique(row, return_index=True)[1]][
                np.searchsorted(np.unique(row), row)])
            sides = signature[order], place[order].astype("<u2")
            yield pa.RecordBatch.from_arrays([pa.array(at, pa.int32()), pa.array([ids[0].as_py()] * len(at), pa.int64()), *(
                pa.array([side[cuts[i]:cuts[i + 1]].tobytes() for i in at], pa.binary()) for side in sides)],
                ["bucket", "first", "signatures", "places"])
    return pack


def _shared(table: pa.Table) -> pa.Table:
    """The places, packed as they came, whose segments another row has too within one bucket."""
    parts = [np.frombuffer(x.as_py(), "<u8") for x in table["signatures"]]
    signatures = np.concatenate(parts)
    order = np.argsort(signatures)
    same = signatures[order][1:] == signatures[order][:-1]
    repeated = np.zeros(len(signatures), dtype=bool)
    repeated[order] = np.concatenate([[False], same]) | np.concatenate([same, [False]])
    cuts = np.cumsum([*map(len, parts)])[:-1]
    places = [np.frombuffer(x.as_py(), "<u2")[kept].tobytes() for x, kept in zip(table["places"], np.split(repeated, cuts))]
    found = pa.table({"first": table["first"], "places": pa.array(places, pa.binary())})
    return found.filter(pa.array([len(x) > 0 for x in places]))


def _counted(table: pa.Table) -> pa.Table:
    """How many segments of each row and level another row has too, from the places of all buckets."""
    keys, counts = np.unique(np.frombuffer(b"".join(table["places"].to_pylist()), "<u2").astype(np.int64), return_counts=True)
    return pa.table({"row_no": table["first"][0].as_py() + keys // 3, "at": (keys % 3).astype(np.int32), "shared": counts})


def _signatures(batches):
    for ids, hashes, rows in _sets(batches):
        row, level, signature, need = segments(hashes, rows)
        yield pa.RecordBatch.from_arrays([ids.take(pa.array(row)), pa.array(level, pa.int32()), pa.array(signature.view(
            np.int64)), pa.array(need, pa.int32())], ["row_no", "level", "signature", "need"])


def _hashes(batches):
    for ids, hashes, rows in _sets(batches):
        yield pa.RecordBatch.from_arrays([ids, pa.array([hashes[a:b].tobytes() for a, b in zip(rows, rows[1:])], pa.binary())], ["row_no", "hashes"])


def _compared(table: pa.Table) -> pa.Table:
    """Compares the sets of each pair of one block: both sizes, the size of the intersection."""
    pairs, hashes = _block(table)
    sizes = [(len(hashes[a]), len(hashes[b]), len(np.intersect1d(hashes[a], hashes[b], assume_unique=True))) for a, b in pairs]
    return pa.table([*_columns(pairs, 2, pa.int64()), *_columns(sizes, 3, pa.int64())], ["a", "b", "n_a", "n_b", "both"])


def _differences(table: pa.Table) -> pa.Table:
    """As :func:`_compared`, with the shingles of a that b lacks, where the two are near, and always how many
    there are in each class of hashes (apart), followed by how many of b's a lacks."""
    pairs, hashes = _block(table)
    own = [np.setdiff1d(hashes[a], hashes[b], assume_unique=True) for a, b in pairs]
    apart = [np.concatenate([_per_class(x), _per_class(np.setdiff1d(hashes[b], hashes[a], assume_unique=True))])
             for (a, b), x in zip(pairs, own)]
    sizes = [(len(hashes[a]), len(hashes[b]), len(hashes[a]) - len(x)) for (a, b), x in zip(pairs, own)]
    own = [x.view(np.int64) if both >= NEAR * (n_a + n_b) else None for x, (n_a, n_b, both) in zip(own, sizes)]
    return pa.table([*_columns(pairs, 2, pa.int64()), *_columns(sizes, 3, pa.int64()), pa.array(own, pa.list_(pa.int64())),
                     pa.array(apart, pa.list_(pa.int32()))], ["a", "b", "n_a", "n_b", "both", "own", "apart"])


def _per_class(hashes: np.ndarray) -> np.ndarray:
    """How many hashes start with each combination of CLASS_BITS bits."""
    return np.bincount((hashes >> np.uint64(64 - CLASS_BITS)).astype(np.int64), minlength=1 << CLASS_BITS).astype(np.int32)


def _columns(rows: list[tuple], width: int, kind: pa.DataType) -> list[pa.Array]:
    return [pa.array([row[i] for row in rows], kind) for i in range(width)]


def _block(table: pa.Table) -> tuple[list[tuple[int, int]], dict[int, np.ndarray]]:
    """The pairs of a block and the sets they need."""
    is_set = table["b"].is_null()
    sets, pairs = table.filter(is_set), table.filter(pa.compute.invert(is_set))
    return list(zip(pairs["a"].to_pylist(), pairs["b"].to_pylist())), {
        row: np.frombuffer(x.as_py(), "<u8") for row, x in zip(sets["a"].to_pylist(), sets["hashes"])}


def compare_pairs(pairs: DataFrame, sets: DataFrame, compare=_compared, more: str = "") -> DataFrame:
    """Sizes and intersection of the sets of all pairs (a, b). Pairs are dealt into blocks by both
    their ends, and a set goes once to each block that needs it, not once for each of its pairs."""
    side = math.isqrt(4 * int(pairs.sparkSession.conf.get("spark.sql.shuffle.partitions"))) + 1
    spots = [F.pmod(F.xxhash64(end), F.lit(side)) for end in ("a", "b")]
    dealt = materialize(pairs.withColumn("block", (spots[0] * side + spots[1]).cast("int")))
    needed = dealt.select("block", F.explode(F.array("a", "b")).alias("row_no")).distinct()
    rows = dealt.select("block", "a", "b", F.lit(None).cast("binary").alias("hashes")).union(
        needed.join(sets, "row_no").select("block", "row_no", F.lit(None).cast("long"), "hashes"))
    return materialize(rows.groupBy("block").applyInArrow(compare, "a long, b long, n_a long, n_b long, both long" + more))


def linked_pairs(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) that link."""
    return compare_pairs(pairs, sets).where(_enough("both", F.col("n_a") + F.col("n_b"))).select("a", "b")


def _enough(both, sizes) -> Column:
    """Whether sets of these summed sizes link when they have ``both`` shingles in common."""
    return (F.col(both) if isinstance(both, str) else both) * (PART + SHARE) >= sizes * SHARE


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Groups documents that links of 75 % shingle overlap connect. Words are lower-cased (A-Z).

    First every segment signature of every document is compared by hash alone, packed; documents that
    share too few segments for any partner are done. Of the others, equal sets stand for each other.
    The rest are checked exactly: first each against few pivots, so that large groups come together in
    steps that grow with their size and not its square, then all pairs across the groups so found
    that may still link.

    Returns one row for each row of ``docs``: doc_id, n_shingles, component_id (smallest doc_id of
    the group, the row's own included) and row_no. A text without words links with nothing.
    """
    buckets = 2 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    numbered = docs.select(row_no(docs), "text")
    about = materialize(numbered.mapInArrow(
        _describe, "row_no long, n long, f long, g long, levels array<int>, needs array<int>"))
    shared = (numbered.mapInArrow(_packed(buckets), "bucket int, first long, signatures binary, places binary")
              .groupBy("bucket").applyInArrow(_shared, "first long, places binary")
              .groupBy("first").applyInArrow(_counted, "row_no long, at int, shared long"))
    place = F.when(F.col("at") < 2, F.col("at")).otherwise(F.size("levels") - 1)
    likely = materialize(shared.join(about.where("n > 0"), "row_no").where(
        F.col("shared") >= F.get("needs", place)).select("row_no", "n", "f", "g").distinct())
    first = likely.groupBy("n", "f", "g").agg(F.min("row_no").alias("same"))
    copies = likely.join(first, ["n", "f", "g"]).select("row_no", "same")
    texts = materialize(numbered.join(first.select(F.col("same").alias("row_no")), "row_no", "left_semi"))
    cut = materialize(texts.mapInArrow(_signatures, "row_no long, level int, signature long, need int"))
    sets = materialize(texts.mapInArrow(_hashes, "row_no long, hashes binary"))

    sizes = cut.groupBy("signature").agg(F.count("*").alias("k")).where("k > 1")
    common = materialize(cut.join(sizes, "signature"))
    central = common.groupBy("row_no").agg(F.sum("k").alias("weight"))
    links, groups = None, None
    for turn in range(TURNS):
        found = linked_pairs(_to_pivots(_grouped(common, groups), central, turn), sets)
        if turn and found.isEmpty():
            break
        links = found if links is None else links.union(found)
        groups = connected_components(links)
    met, compared = _across(cut, _grouped(common, groups), central, sets)
    links = links.union(compared.where(_enough("both", F.col("n_a") + F.col("n_b"))).select("a", F.col("p").alias("b")))
    groups = connected_components(links)
    met = materialize(met.drop("c").join(groups.toDF("a", "component"), "a", "left").withColumn("c", F.coalesce("component", "a")))
    links = links.union(linked_pairs(_by_difference(met, compared), sets))
    groups = connected_components(links)
    member = about.join(copies, "row_no", "left").join(groups.toDF("same", "component"), "same", "left").select(
        "row_no", "n", F.coalesce("component", "same", "row_no").alias("component"))
    named = member.join(docs.select(row_no(docs), F.col("doc_id").cast("long")), "row_no")
    smallest = named.groupBy("component").agg(F.min("doc_id").alias("component_id"), F.min("row_no").alias("first_row"))
    return named.join(smallest, "component").select(
        "doc_id", F.col("n").alias("n_shingles"), "component_id", "row_no", (F.col("row_no") == F.col("first_row")).alias("kept"))


def _grouped(common: DataFrame, groups: DataFrame | None) -> DataFrame:
    """The segments that documents of different groups share, each with its document's group."""
    if groups is None:
        return common.withColumn("component", F.col("row_no"))
    named = common.join(groups.toDF("row_no", "component"), "row_no", "left").withColumn(
        "component", F.coalesce("component", "row_no"))
    mixed = named.groupBy("signature").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    return materialize(named.join(mixed.where("low < high").select("signature"), "signature"))


def _to_pivots(mixed: DataFrame, central: DataFrame, turn: int) -> DataFrame:
    """One pair for each document at most: with the pivot of another group that it shares most with.

    A segment's pivot is first the document that shares most with all others (the origin of many
    copies, as a rule), in later turns one by chance.
    """
    order = F.col("weight") if turn == 0 else F.xxhash64("row_no", F.lit(turn))
    pivots = mixed.join(central, "row_no").groupBy("signature").agg(
        F.max(F.struct(order.alias("order"), F.col("row_no").alias("b"), F.col("component").alias("c"))).alias("pivot"))
    return (mixed.join(pivots, "signature").where("component <> pivot.c").groupBy("row_no", "pivot.b").count()
            .groupBy("row_no").agg(F.max_by("b", F.struct("count", "b")).alias("b")).withColumnRenamed("row_no", "a"))


def _across(cut: DataFrame, mixed: DataFrame, central: DataFrame, sets: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The segments at which documents of different groups meet if they link, each with its most
    central document (p) as pivot, and every document there compared with the pivots it meets.

    A document may differ from a partner in so many segments; one more than that are allotted to it,
    and any two that link have one of them in common. Those that cost least come first: segments that
    no other group has, then those that the fewest documents have. A passage that many documents
    share is so left out unless a document has little else.
    """
    costly = mixed.groupBy("row_no", "level").agg(F.count("*").alias("costly"))
    needs = cut.select("row_no", "level", "need").distinct()
    left = needs.join(costly, ["row_no", "level"]).select(
        "row_no", "level", (F.col("costly") - F.col("need") + 1).alias("left")).where("left > 0")
    rank = F.row_number().over(Window.partitionBy("row_no", "level").orderBy("k", "signature"))
    sides = materialize(mixed.join(left, ["row_no", "level"]).withColumn("rank", rank).where("rank <= left")
                        .select("signature", F.col("row_no").alias("a")))
    pivots = sides.join(central.toDF("a", "weight"), "a").groupBy("signature").agg(
        F.max_by("a", F.struct("weight", "a")).alias("p"), F.count("*").alias("k")).where("k > 1").drop("k")
    met = materialize(sides.join(pivots, "signature"))
    return met, compare_pairs(met.select("a", F.col("p").alias("b")).distinct(), sets, _differences,
                              ", own array<long>, apart array<int>").withColumnRenamed("b", "p")


def _by_difference(met: DataFrame, compared: DataFrame) -> DataFrame:
    """The pairs of different groups (c) that may link among documents that meet at a segment (``met``),
    by what sets them apart from its pivot. Links with the pivots themselves are known.

    Variants of one text share most segments with each other, link or not, so their segments alone
    would pair all with all. Two sets have in common at most what the one further from the pivot has
    in common with it, and what both have beside the pivot. Where that first part is not enough for a
    link, they must share shingles that the pivot lacks: these are few, and mostly rare. Where it is
    enough, either both link with the pivot, or one of them is smaller than the pivot. Of the pairs so found
    only those stay that may link by what each has and lacks beside the pivot (:func:`_may_link`).
    """
    placed = met.select("a", "p", "c").distinct().join(compared, ["a", "p"])
    far = met.join(placed.where("own is null").select("a", "p"), ["a", "p"], "left_semi").select("signature", "p", "a", "c")
    by_segment = far.join(met.selectExpr("signature", "a b", "c d"), "signature").where("c <> d").select("p", "a", "b")

    near = placed.where("own is not null")
    other = near.selectExpr("p", "a b", "c d", "n_a n", "both with_p")
    smaller = near.where("n_a < n_b").drop("n_b").join(other, "p").where("c <> d").where(
        _enough(F.least("both", "with_p"), F.col("n_a") + F.col("n"))).select("p", "a", "b")

    own = materialize(near.select("p", "a", "c", "n_a", "both", F.explode("own").alias("shingle")))
    mixed = own.groupBy("p", "shingle").agg(F.count("*").alias("k"), F.min("c").alias("low"), F.max("c").alias("high")).where(
        "low < high").select("p", "shingle", "k")
    # The rarest shingle that two sets share leaves all others they share among the more frequent ones.
    rest = F.row_number().over(Window.partitionBy("p", "a").orderBy(F.desc("k"), "shingle"))
    ranked = materialize(own.join(mixed, ["p", "shingle"]).withColumn("rest", rest).drop("k"))
    partner = ranked.selectExpr("p", "shingle", "a b", "c d", "n_a n", "both with_p", "rest rest_b")
    by_shingle = ranked.join(partner, ["p", "shingle"]).where("c < d").where(_enough(
        F.least("both", "with_p") + F.least("rest", "rest_b"), F.col("n_a") + F.col("n"))).select("p", "a", "b")
    pairs = _may_link(by_segment.union(smaller).union(by_shingle).distinct(), compared)
    return pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def _may_link(pairs: DataFrame, compared: DataFrame) -> DataFrame:
    """The pairs (a, b) that may link, by how each compares with a pivot p. They share those of its shingles that
    neither lacks, and some beside it. What both lack, or both have beside it, is in each class at most the lesser count."""
    one = compared.select("p", "a", "n_a", "n_b", "both", "apart")
    other = one.selectExpr("p", "a b", "n_a n", "both with_p", "apart apart_b")
    common = F.aggregate(F.zip_with("apart", "apart_b", lambda x, y: F.least(x, y)), F.lit(0), lambda total, n: total + n)
    return pairs.join(one, ["p", "a"]).join(other, ["p", "b"]).where(_enough(
        F.col("both") + F.col("with_p") - F.col("n_b") + common, F.col("n_a") + F.col("n"))).select("a", "b")


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """One row of ``docs`` for each group of :func:`near_duplicates`: the first in storage order."""
    return without_rows(docs, near_duplicates(docs).where("not kept"))
