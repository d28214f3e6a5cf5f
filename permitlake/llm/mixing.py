"""Mixing sources to target weights by splitting exact block quotas among output shards."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from permitlake.session import materialize

WORD = r"[^\x20\x09-\x0D]+"
MOST_REPEATS = 3
#: A source is dealt into at most so many blocks, and all sources together into about ALL_BLOCKS.
BLOCKS, ALL_BLOCKS = 1024, 1 << 18


def targets(sizes: dict[str | None, int]) -> dict[str | None, float]:
    """Words wanted of each source: shares of the whole by weights 1, 2, 3, 1, ... in code point order
    (None last), none above MOST_REPEATS times its source; what is over is shared out again."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {source: 1 + i % 3 for i, source in enumerate(order)}
    wanted, left, open_ = {}, float(sum(sizes.values())), set(order)
    while open_:
        unit = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if unit * weight[s] > MOST_REPEATS * sizes[s]}
        if not full:
            return wanted | {s: unit * weight[s] for s in open_}
        wanted |= {s: float(MOST_REPEATS * sizes[s]) for s in full}
        left -= sum(MOST_REPEATS * sizes[s] for s in full)
        open_ -= full
    return wanted


def split_quotas(quotas: np.ndarray, shards: int, rng: np.random.Generator) -> np.ndarray:
    """Deals ``quotas`` blocks of each source among ``shards`` outputs as if all were shuffled.

    A tree of draws without replacement: each node gives one half of its shards a multivariate
    hypergeometric draw of its blocks and the other half the rest, so every quota is met exactly.
    """
    if shards == 1:
        return quotas[None, :]
    left = shards // 2
    drawn = rng.multivariate_hypergeometric(quotas, int(quotas.sum()) * left // shards, method="marginals")
    return np.concatenate([split_quotas(drawn, left, rng), split_quotas(quotas - drawn, shards - left, rng)])


def _blocks(sources: int) -> int:
    """Blocks that each of so many sources is dealt into."""
    return max(1, min(BLOCKS, ALL_BLOCKS // max(1, sources)))


def plan_mix(docs: DataFrame, shards: int = 64, seed: int = 1) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Decides how often each document enters the mix, and in which shards.

    Returns the documents (doc_id, source, size, block), the drawn blocks (source, block, shard) and
    the sources (source, source_size, target), those of which nothing is drawn as well; a document is
    in the mix once for each draw of its block. Sources are few: one row for each block of each
    source is worked out on the driver. A block holds about a thousandth of its source (or one
    document), and a source's words miss its target by about half a block at most. A NULL text has
    size 0; NULL is a source of its own, ordered last. Draws depend on doc_id, size and ``seed``
    alone, so reruns agree.
    """
    sized = docs.select("doc_id", "source", F.coalesce(
        F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"))
    rows = materialize(sized.withColumn("spot", F.xxhash64(F.lit(seed), "doc_id", "size")))
    sources = rows.groupBy("source").agg(F.sum("size").alias("size")).collect()
    blocks = _blocks(len(sources))
    rows = rows.withColumn("block", F.pmod("spot", F.lit(blocks)).cast("int")).drop("spot")
    words: dict[str | None, list[tuple[int, int]]] = {row["source"]: [] for row in sources}
    for row in rows.groupBy("source", "block").agg(F.sum("size").alias("size")).collect():
        words[row["source"]].append((row["block"], row["size"]))
    sizes = {row["source"]: row["size"] for row in sources}
    wanted, order = targets(sizes), sorted(sizes, key=lambda s: (s is None, s or ""))
    draws = [_draws(sorted(words[s]), wanted[s], sizes[s]) for s in order]
    rng = np.random.default_rng(seed)
    quotas = split_quotas(np.array([len(d) for d in draws], dtype=np.int64), shards, rng) if draws else []
    drawn = [(source, block, int(shard))
             for i, source in enumerate(order)
             for block, shard in zip(draws[i], np.repeat(np.arange(shards), quotas[:, i]))]
    spark = docs.sparkSession
    return rows, spark.createDataFrame(drawn, "source string, block int, shard int"), spark.createDataFrame(
        [(s, sizes[s], wanted[s]) for s in order], "source string, source_size long, target double")


def _draws(blocks: list[tuple[int, int]], wanted: float, size: int) -> list[int]:
    """Blocks to take, in order: all of them as often as they fit, then those that still fit, and one
    more where that comes nearer."""
    times = min(MOST_REPEATS, int(wanted // size)) if size else 1
    drawn, left, over = [block for block, _ in blocks] * times, wanted - times * size, []
    if size and times < MOST_REPEATS:
        for block, words in blocks:
            if words <= left:
                drawn.append(block)
                left -= words
            else:
                over.append((words, block))
        if over and min(over)[0] < 2 * left:
            drawn.append(min(over)[1])
    return drawn


def taken_words(docs: DataFrame) -> DataFrame:
    """One row for each row of ``docs``: doc_id, size, source_size, target and taken, the words that
    the mix takes of it with repeats."""
    rows, drawn, whole = plan_mix(docs)
    times = drawn.groupBy("source", "block").agg(F.count("*").alias("times"))
    times, whole = (t.withColumnRenamed("source", "from") for t in (times, whole))
    same = F.col("source").eqNullSafe(F.col("from"))
    return (rows.join(F.broadcast(times), same & (rows["block"] == times["block"]), "left").drop("from")
            .join(F.broadcast(whole), same, "left")
            .select("doc_id", "size", "source_size", "target", (F.col("size") * F.coalesce("times", F.lit(0))).alias("taken")))


def mix(docs: DataFrame, shards: int = 64, seed: int = 1) -> DataFrame:
    """The mixed corpus: the columns of ``docs``, one row for each time a document is taken, dealt
    into ``shards`` partitions and shuffled within each."""
    _, drawn, sources = plan_mix(docs, shards, seed)
    blocks = _blocks(sources.count())
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    spot = F.xxhash64(F.lit(seed), "doc_id", size)
    whole = docs.select(F.struct("*").alias("doc"), F.col("source").alias("of"), spot.alias("spot"),
                        F.pmod(spot, F.lit(blocks)).cast("int").alias("at"))
    return (whole.join(F.broadcast(drawn), F.col("of").eqNullSafe(F.col("source")) & (F.col("at") == F.col("block")))
            .repartition(shards, "shard").sortWithinPartitions("shard", F.xxhash64("spot", "shard"))
            .select("doc.*"))
