"""Nearest neighbours by multi-index hashing of learned binary codes."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from permitlake.llm.rows import row_no

BITS, PARTS = 256, 16
#: Vectors that the rotations are fitted on, and rows of a block of candidates and of queries.
SAMPLE, BASE_BLOCK, QUERY_BLOCK = 4096, 8192, 2048
#: Hamming radii tried in turn until a block has given a query ENOUGH codes.
RADII, ENOUGH = (64, 96, 108, 112, 116, 120, 128, 144, 192, BITS), 200


def fit_rotations(vectors: np.ndarray, seed: int = 3) -> np.ndarray:
    """Rotations under which the signs of ``vectors`` (and so BITS code bits) lose least: each starts
    at random and is turned, step by step, to bring the vectors nearer to their own signs."""
    rng, dims, found = np.random.default_rng(seed), vectors.shape[1], []
    for _ in range(-(-BITS // dims)):
        rotation = np.linalg.qr(rng.normal(size=(dims, dims)))[0]
        for _ in range(20 if len(vectors) > dims else 0):
            left, _, right = np.linalg.svd(vectors.T @ np.where(vectors @ rotation >= 0, 1.0, -1.0))
            rotation = left @ right
        found.append(rotation)
    return np.concatenate(found, axis=1)[:, :BITS]


def codes(vectors: np.ndarray, rotations: np.ndarray) -> np.ndarray:
    """The signs of the rotated vectors, packed into 16-bit parts."""
    return np.packbits(vectors @ rotations >= 0, axis=1).view(np.uint16)


class CodeIndex:
    """Codes indexed by each of their parts."""

    def __init__(self, base: np.ndarray):
        self.base = base
        self.parts = [np.unique(base[:, part], return_inverse=True) for part in range(PARTS)]

    def within(self, code: np.ndarray, radius: int) -> np.ndarray:
        """Every code within ``radius`` of ``code``: one of its parts then differs in at most a
        PARTS-th of the radius, so only buckets that near are opened, and their codes compared."""
        near = np.zeros(len(self.base), dtype=bool)
        for part, (values, bucket) in enumerate(self.parts):
            near |= (np.bitwise_count(values ^ code[part]) <= radius // PARTS)[bucket]
        found = np.flatnonzero(near)
        return found[np.bitwise_count(self.base[found] ^ code).sum(1, dtype=np.int64) <= radius]


def nearest(vectors: DataFrame, queries, k: int = 20, id_column: str = "vec_id",
            vector_column: str = "embedding") -> DataFrame:
    """The ``k`` rows of largest inner product for every row that the condition ``queries`` picks.

    Candidates are all rows but the query's own (a row that repeats its id is one). Codes come from
    rotations fitted on a bounded sample; a query's radius grows until enough codes are found, and
    what is found is ranked by the inner product of the original vectors in double precision, ties
    by smaller id. Vectors that are NULL, empty, zero or hold a NULL or non-finite number take no
    part, and only vectors of equal length are compared. Blocks of queries meet blocks of candidates,
    so no task holds more than one of each. Returns query_id, rank, vec_id and score.
    """
    good = (F.size(F.coalesce("vector", F.array())) > 0) & F.forall(
        "vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(
        "vector", lambda x: x != 0)
    rows = vectors.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).cast(
        "array<double>").alias("vector"), F.coalesce(queries, F.lit(False)).alias("asks"),
        row_no(vectors)).where(good).withColumn("dims", F.size("vector"))
    sizes = {row["dims"]: row for row in rows.groupBy("dims").agg(
        F.count("*").alias("rows"), F.count_if("asks").alias("asks"), F.max(F.aggregate(
            "vector", F.lit(0.0), lambda s, x: s + x * x)).alias("norm")).collect()}
    sample = rows.orderBy(F.xxhash64("id", "row_no")).limit(SAMPLE).select("vector").collect()
    rotations, norms = {}, {}
    for dims, size in sizes.items():
        own = np.array([row["vector"] for row in sample if len(row["vector"]) == dims]).reshape(-1, dims)
        norms[dims] = size["norm"]
        rotations[dims] = fit_rotations(_levelled(own, size["norm"]))
    spot = F.xxhash64("id", "row_no")
    blocks = {side: F.coalesce(*[F.when(F.col("dims") == d, F.lit(max(1, -(-s[side] // most)))) for d, s in
                                 sizes.items()], F.lit(1)) for side, most in (("rows", BASE_BLOCK), ("asks", QUERY_BLOCK))}
    every = {side: F.explode(F.sequence(F.lit(0), count.cast("int") - 1)) for side, count in blocks.items()}
    base = rows.select("dims", "id", "row_no", "vector", F.lit(False).alias("asks"),
                       F.pmod(spot, blocks["rows"]).cast("int").alias("block"), every["asks"].alias("query_block"))
    asked = rows.where("asks").select("dims", "id", "row_no", "vector", "asks", every["rows"].alias("block"),
                                      F.pmod(spot, blocks["asks"]).cast("int").alias("query_block"))

    def search(group: pd.DataFrame) -> pd.DataFrame:
        asks = group["asks"].to_numpy()
        dims = int(group["dims"].iloc[0])
        matrix = np.stack(group["vector"].to_numpy())
        ids, row_nos = group["id"].to_numpy(), group["row_no"].to_numpy()
        base, base_ids, base_rows = matrix[~asks], ids[~asks], row_nos[~asks]
        index = CodeIndex(codes(_levelled(base, norms[dims]), rotations[dims]))
        wanted = codes(np.pad(matrix[asks], ((0, 0), (0, 1))), rotations[dims])
        found = []
        for i, (vector, own, row_no) in enumerate(zip(matrix[asks], ids[asks], row_nos[asks])):
            for radius in RADII:
                near = index.within(wanted[i], radius)
                if len(near) >= ENOUGH:
                    break
            near = near[base_rows[near] != row_no]
            scores = (base[near] * vector).sum(1)
            best = np.lexsort((base_ids[near], -scores))[:k]
            found.append(pd.DataFrame({"query_row": row_no, "query_id": own, "vec_id": base_ids[near[best]],
                                       "base_row": base_rows[near[best]], "score": scores[best]}))
        return pd.concat(found) if found else pd.DataFrame(
            {c: [] for c in ("query_row", "query_id", "vec_id", "base_row", "score")})

    found = base.union(asked).groupBy("dims", "block", "query_block").applyInPandas(
        search, "query_row long, query_id long, vec_id long, base_row long, score double")
    order = Window.partitionBy("query_row").orderBy(F.desc("score"), "vec_id", "base_row")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def _levelled(vectors: np.ndarray, largest: float) -> np.ndarray:
    """One more dimension gives all vectors the same length, so that the nearest direction has the
    largest inner product."""
    rest = np.sqrt(np.maximum(largest - (vectors**2).sum(1, keepdims=True), 0))
    return np.concatenate([vectors, rest], axis=1)
