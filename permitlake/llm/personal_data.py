"""Personal identifiers: known forms, and others found by the words around them."""

from __future__ import annotations

import re
from bisect import bisect_left
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from permitlake.llm.rows import row_no
from permitlake.llm.suffix_tree import key_filter, may_have
from permitlake.llm.words import run_hashes, text_slices, word_hashes
from permitlake.session import materialize

KINDS = ("email", "ip", "card", "phone")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
#: What may be an identifier in another form: mail with a spelled-out sign, or a long number.
_OTHER = re.compile(r"[\w.+-]{2,64}\s?[\[(](?:at|@)[\])]\s?[\w-]+(?:\s?(?:\.|[\[(]dot[\])])\s?\w+)+|\(?[0-9](?:[\x20().-]{0,2}[0-9]){6,18}")
#: A pattern needs so many different instances, and this share of its context's occurrences.
SUPPORT, CONFIDENCE, ROUNDS = 5, 0.8, 3


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """Kind, start and end of every identifier in a known form, by kind, then start."""
    found, end = [], 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        end = domain.end() if domain else at + 1
        if domain:
            found.append((0, start, end))
        at = text.find("@", end)
    found += [(1, *m.span()) for m in _IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p) < 256 for p in m[0].split("."))]
    found += [(2, *m.span()) for m in _CARD.finditer(text) if _is_card(re.sub("[ -]", "", m[0]))]
    return found + [(3, *m.span()) for m in _PHONE.finditer(text) if 8 <= sum(map(str.isdigit, m[0])) <= 15]


def _is_card(digits: str) -> bool:
    if not 16 <= len(digits) <= 19:
        return False
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def other_spans(text: str, base: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """Kind, start and end of what might be an identifier and overlaps none in a known form."""
    found, starts = [], sorted(s for _, s, _ in base)
    reach = list(accumulate((e for _, e in sorted((s, e) for _, s, e in base)), max))
    for match in _OTHER.finditer(text):
        before = bisect_left(starts, match.end())
        if not before or reach[before - 1] <= match.start():
            digits = sum(map(str.isdigit, match[0]))
            found.append((0 if "(" in match[0][1:] and not match[0][0].isdigit() and re.search("[A-Za-z]", match[0]) or "[" in match[0]
                          else 3 if digits < 16 else 2, *match.span()))
    return found


def contexts(text: str, kind: int, start: int, end: int) -> list[int]:
    """Hashes of the patterns at a span: its kind with the word before, with the two words before."""
    before = text[max(0, start - 120):start].encode().split()[-2:]
    if not before or start and not text[start - 1].isspace():
        return []
    data = b" ".join(before)
    words, _ = word_hashes(np.frombuffer(data, dtype=np.uint8), np.array([0, len(data)]))
    ends = np.full(len(words), len(words))
    return run_hashes(words, np.arange(len(words)), ends).view(np.int64).tolist()


def _mentions(batches):
    """Every known or possible identifier with the patterns it stands in."""
    for batch in batches:
        rows = []
        for text in batch.column(0):
            text = text.as_py() or ""
            base = base_spans(text)
            for seed, spans in ((1.0, base), (0.0, other_spans(text, base))):
                for kind, start, end in spans:
                    rows += [(kind, p, text[start:end], seed) for p in contexts(text, kind, start, end)]
        kinds, patterns, instances, seeds = zip(*rows) if rows else ((), (), (), ())
        yield pa.RecordBatch.from_arrays([pa.array(kinds, pa.int32()), pa.array(patterns, pa.int64()), pa.array(
            instances, pa.string()), pa.array(seeds, pa.float64())], ["kind", "pattern", "instance", "score"])


def learn_patterns(docs: DataFrame) -> DataFrame:
    """Patterns (kind, context) that almost only identifiers stand in, learned from the known forms.

    Patterns and instances form a graph. In each round a pattern's confidence is what its instances
    score, over all places where its words occur at all, and an instance scores as its best pattern
    does; known forms always score 1. New instances so support further patterns.
    """
    texts = docs.select(F.col("text").cast("string"))
    mentions = materialize(texts.mapInArrow(_mentions, "kind int, pattern long, instance string, score double")
                           .groupBy("kind", "pattern", "instance").agg(F.count("*").alias("n"), F.max("score").alias("seed")))
    chosen = materialize(mentions.groupBy("kind", "pattern").agg(F.count("*").alias("instances"))
                         .where(F.col("instances") >= SUPPORT).select("kind", "pattern"))
    wanted = key_filter(chosen.select(F.col("pattern").alias("key")))

    def occurrences(batches):
        for batch in batches:
            for _, _, data, offsets in text_slices(batch):
                words, _ = word_hashes(data, offsets)
                for size in (1, 2):
                    at = np.arange(max(0, len(words) - size + 1))
                    seen = run_hashes(words, at, at + size)
                    seen, places = np.unique(seen[may_have(wanted, seen)], return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array(seen.view(np.int64)), pa.array(places)], ["pattern", "places"])

    places = texts.mapInArrow(occurrences, "pattern long, places long").groupBy("pattern").agg(F.sum("places").alias("places"))
    graph = materialize(mentions.join(chosen.join(places, "pattern"), ["kind", "pattern"]))
    scored = graph.withColumn("score", F.col("seed"))
    for _ in range(ROUNDS):
        patterns = scored.groupBy("kind", "pattern").agg(
            (F.sum(F.col("n") * F.col("score")) / F.max("places")).alias("confidence"),
            F.count_if(F.col("score") >= CONFIDENCE).alias("support"))
        good = materialize(patterns.where((F.col("confidence") >= CONFIDENCE / 2) & (F.col("support") >= SUPPORT)))
        best = graph.join(good, ["kind", "pattern"]).groupBy("kind", "instance").agg(F.max("confidence").alias("best"))
        scored = materialize(graph.join(best, ["kind", "instance"], "left").withColumn(
            "score", F.greatest("seed", F.when(F.col("best") >= CONFIDENCE / 2, 1.0).otherwise(0.0))))
    return good.where(F.col("confidence") >= CONFIDENCE).select("kind", "pattern")


def find_identifiers(docs: DataFrame) -> DataFrame:
    """Spans of personal data in every whole text: doc_id, base and spans, both arrays of kind, start
    and end (characters, end exclusive) in order of KINDS and start.

    ``base`` has the known forms, ``spans`` also what stands in a learned pattern. A NULL text counts
    as empty; rows that repeat are searched each.
    """
    def search(batches):
        for batch in batches:
            known, possible = [], []
            for text in batch.column(2):
                text = text.as_py() or ""
                base = base_spans(text)
                known.append([{"kind": k, "start": s, "end": e} for k, s, e in base])
                possible.append([{"kind": k, "start": s, "end": e, "patterns": contexts(text, k, s, e)} for k, s, e in other_spans(text, base)])
            span = [("kind", pa.int32()), ("start", pa.int32()), ("end", pa.int32())]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(known, pa.list_(pa.struct(span))), pa.array(
                possible, pa.list_(pa.struct([*span, ("patterns", pa.list_(pa.int64()))])))], ["row_no", "doc_id", "base", "possible"])

    span = "kind:int,start:int,end:int"
    rows = materialize(docs.select(row_no(docs), F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        search, f"row_no long, doc_id long, base array<struct<{span}>>, possible array<struct<{span},patterns:array<long>>>"))
    more = (rows.select("row_no", F.explode("possible").alias("span")).select("row_no", "span.*")
            .withColumn("pattern", F.explode("patterns")).join(learn_patterns(docs), ["kind", "pattern"], "left_semi")
            .groupBy("row_no").agg(F.collect_set(F.struct("kind", "start", "end")).alias("more")))

    def named(spans):
        kinds = F.array(*map(F.lit, KINDS))
        return F.transform(spans, lambda s: F.struct(kinds[s["kind"]].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))

    return rows.join(more, "row_no", "left").select(
        "doc_id", named(F.col("base")).alias("base"), named(F.array_sort(F.coalesce(F.concat("base", "more"), "base"))).alias("spans"))
