"""Ranked search for many queries at once, which share the sums over the terms they have in common."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from permitlake.llm.words import LOWER, row_of, text_slices, word_hashes
from permitlake.session import materialize

#: Query terms (repeats included) that one pass over the documents serves.
PASS_TERMS = 1_000_000
#: Numbers that a task holds for the accumulators of the documents it works on at a time.
ACCUMULATORS = 8_000_000
#: Terms are runs of letters, digits and everything beyond ASCII; other characters part them.
_TERM = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])
FOLDED = np.where(_TERM, LOWER, 32).astype(np.uint8)


def shared_sums(queries: list[list[int]], leaves: int) -> tuple[list[tuple[int, int]], list[list[int]]]:
    """Mines the sets of terms that queries share: pairs to add up once, and what each query then adds.

    A query is a list of nodes, sorted; the first ``leaves`` nodes are terms. Neighbours that stand in
    several queries become a new node, the sum of the two, and take their place in each. As new nodes
    pair up again, larger and larger shared sets arise. All pairs without a common node are made in one
    round; rounds end when no pair is left twice. Since popular terms come first, what queries share
    stands together. Every query's value is still the sum of all its terms.
    """
    sums: list[tuple[int, int]] = []
    queries = [list(q) for q in queries]
    while True:
        seen = Counter(pair for q in queries for pair in set(zip(q, q[1:])))
        new, used = {}, set()
        for pair, times in sorted(seen.items(), key=lambda item: (-item[1], item[0])):
            if times < 2:
                break
            if used.isdisjoint(pair):
                used.update(pair)
                new[pair] = leaves + len(sums)
                sums.append(pair)
        if not new:
            return sums, queries
        for n, q in enumerate(queries):
            merged, at = [], 0
            while at < len(q):
                node = new.get((q[at], q[at + 1])) if at + 1 < len(q) else None
                merged.append(q[at] if node is None else node)
                at += 1 if node is None else 2
            queries[n] = merged


@dataclass
class QueryPlan:
    """Queries that share sums, and the weight of each of their terms (most popular first)."""
    weights: np.ndarray
    queries: list[list[int]]

    def __post_init__(self):
        self.sums, self.queries = shared_sums(self.queries, len(self.weights))

    def scores(self, parts: np.ndarray) -> np.ndarray:
        """Score of every document (column) for every query (row), from the value of each term in it."""
        terms = len(self.weights)
        held = np.zeros((terms + len(self.sums), parts.shape[1]), dtype=np.int64)
        np.multiply(parts, self.weights[:, None], out=held[:terms])
        for at, (a, b) in enumerate(self.sums, terms):
            np.add(held[a], held[b], out=held[at])
        return np.stack([held[q].sum(0) for q in self.queries])


def _texts(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed terms of the texts and each text's range in them."""
    parts = [text.encode("utf-8", "replace") for text in texts]
    data = np.frombuffer(b"".join(parts), dtype=np.uint8)
    return word_hashes(FOLDED[data], np.cumsum([0, *map(len, parts)]), lower=False)


def _count_terms(docs: DataFrame, wanted: np.ndarray) -> DataFrame:
    """id, number of terms, and which of the terms ``wanted`` (sorted hashes) each text has how often."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, offsets in text_slices(batch):
                hashes, rows = word_hashes(FOLDED[data], offsets, lower=False)
                place = np.minimum(np.searchsorted(wanted, hashes), len(wanted) - 1)
                known = wanted[place] == hashes
                both, times = np.unique(row_of(rows)[known] * len(wanted) + place[known], return_counts=True)
                ends = pa.array(np.searchsorted(both, np.arange(last - first + 1) * len(wanted)), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, last - first), pa.array(np.diff(rows)),
                     pa.ListArray.from_arrays(ends, pa.array((both % len(wanted)).astype(np.int32))),
                     pa.ListArray.from_arrays(ends, pa.array(times.astype(np.int64)))], ["id", "n", "terms", "times"])

    return docs.mapInArrow(count, "id long, n long, terms array<int>, times array<long>")


def _best(found: list[np.ndarray], k: int) -> np.ndarray:
    """The best ``k`` (query, score, id) columns of each query."""
    query, score, doc = whole = np.concatenate(found, axis=1)
    whole = whole[:, np.lexsort((doc, -score, query))]
    starts = np.searchsorted(whole[0], whole[0])
    return whole[:, np.arange(whole.shape[1]) - starts < k]


def _rank_pass(docs: DataFrame, items: list[tuple[int, str]], k: int) -> DataFrame:
    """The ``k`` best documents of each item: query_id, doc_id and score."""
    hashes, rows = _texts([text for _, text in items])
    wanted, place, popular = np.unique(hashes, return_inverse=True, return_counts=True)
    counted = materialize(_count_terms(docs, wanted))
    whole = counted.where("n > 0").agg(F.count("*"), F.sum("n")).first()
    n_docs, n_terms = whole[0], whole[1] or 0
    holding = dict(counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
    order = np.argsort(-popular, kind="stable")
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding.get(t, 0) + 1))) for t in order.tolist()])
    at = np.argsort(order)
    plan = QueryPlan(weights, [sorted(at[place[a:b]].tolist()) for a, b in zip(rows, rows[1:])])
    ids = np.array([item for item, _ in items])
    block = max(16, ACCUMULATORS // (len(weights) + len(plan.sums) + len(items)))

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best, least = np.zeros((3, 0), dtype=np.int64), np.ones(len(ids), dtype=np.int64)
        for batch in batches:
            for first in range(0, len(batch), block):
                doc, n, terms, times = batch.slice(first, block).columns
                column = row_of(np.concatenate([[0], np.cumsum(terms.value_lengths().to_numpy())]))
                times = times.flatten().to_numpy()
                size = 100 - 25 + 25 * n.to_numpy() * n_docs // n_terms
                parts = np.zeros((len(weights), len(doc)), dtype=np.int64)
                parts[at[terms.flatten().to_numpy()], column] = 1_000_000_000 * times // (1000 * times + 12 * size[column])
                scores = plan.scores(parts)
                query, column = np.nonzero(scores >= least[:, None])
                best = _best([best, np.stack([query, scores[query, column], doc.to_numpy()[column]])], k)
                full = np.flatnonzero(np.bincount(best[0], minlength=len(ids)) == k)
                least[full] = best[1, np.searchsorted(best[0], full, "right") - 1]
        yield pa.RecordBatch.from_arrays([pa.array(ids[best[0]], pa.int64()), pa.array(best[2]), pa.array(best[1])],
                                         ["query_id", "doc_id", "score"])

    return counted.where("size(terms) > 0").mapInArrow(rank, "query_id long, doc_id long, score long")


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 20, doc_id: str = "doc_id",
                   item_id: str = "item_id", text: str = "text") -> DataFrame:
    """The ``k`` best documents for every item: query_id, rank (from 1), doc_id and score.

    Rare terms weigh more, further occurrences in a document less and less, and long documents less
    than short ones; all scores are whole numbers. An item's terms count as often as they stand in it.
    Documents are read once for each PASS_TERMS terms of the items, and only what they hold of the
    items' terms is kept. The items' common terms are then added up once for each document, in a graph
    of shared sums. Each task returns its best documents alone.

    Only documents with a score above 0 are listed, equal scores by ascending id. NULL and empty texts
    have no terms: such items get no rows, such documents are never found and do not count. Repeated
    documents are ranked each; an item that is repeated with id and text counts once, and items that
    share an id alone are taken as one text. Rows without an id are left out. Terms are compared by a
    64-bit hash.
    """
    docs = docs.select(F.col(doc_id).cast("long").alias("id"), F.col(text).cast("string").alias("text")).where("id is not null")
    items = items.select(F.col(item_id).cast("long").alias("id"), F.col(text).cast("string").alias("text")).where(
        "id is not null and text is not null").distinct().groupBy("id").agg(
        F.array_join(F.array_sort(F.collect_list("text")), " ").alias("text"))
    passes = -(-(items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // (2 * PASS_TERMS))
    ranked = docs.sparkSession.createDataFrame([], "query_id long, doc_id long, score long")
    for turn in range(passes):
        part = [tuple(row) for row in items.where(F.pmod(F.xxhash64("id"), F.lit(passes)) == turn).orderBy("id").collect()]
        if len(_texts([words for _, words in part])[0]):
            ranked = ranked.union(_rank_pass(docs, part, k))
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "doc_id"))
    return ranked.withColumn("rank", place).where(F.col("rank") <= k).select("query_id", "rank", "doc_id", "score")
