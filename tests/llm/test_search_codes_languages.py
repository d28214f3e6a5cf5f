"""Vector codes, ranked search and language identification against plain versions of themselves."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from permitlake.llm import language_id, ranked_search, vector_codes

TERMS = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
FOLD = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def plain_codes(vectors: list[list[float]], parts=8, entries=16, rounds=6):
    """Codes, errors and codebooks with every part compared with every entry, in Python's integers."""
    dims = -(-max(map(len, vectors)) // parts) * parts
    steps = [[math.floor(4096 * x) for x in v] + [0] * (dims - len(v)) for v in vectors]
    width = dims // parts
    pieces = [[s[p * width:(p + 1) * width] for s in steps] for p in range(parts)]
    books = [part[:entries] for part in pieces]

    def assign(p):
        return [min((sum((a - b) ** 2 for a, b in zip(x, e)), k) for k, e in enumerate(books[p])) for x in pieces[p]]

    for _ in range(rounds):
        for p in range(parts):
            found = assign(p)
            books[p] = [[sum(c) // len(own) for c in zip(*own)] if own else e for k, e in enumerate(books[p])
                        for own in [[x for x, (_, at) in zip(pieces[p], found) if at == k]]]
    found = [assign(p) for p in range(parts)]
    return [(bytes(f[n][1] for f in found), sum(f[n][0] for f in found)) for n in range(len(steps))], books


def test_vector_codes_equal_a_full_search(spark):
    draw = np.random.default_rng(3)
    good = [v.tolist() for v in draw.normal(0, 0.4, (300, 16))] + [[0.25] * 16, [0.25] * 16, [-0.5, 0.125], [5000.0] * 16]
    rows = [(n, v, n % 3 or None, "x") for n, v in enumerate(good)]
    odd = [(-1, None, 1, "x"), (-2, [float("nan")] * 16, 1, "x"), (-3, [1.0, None] * 8, 1, "x"), (-4, [float("inf")] * 16, 1, "x")]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, steps int, id string").repartition(5)
    codes, books = vector_codes.compress_vectors(frame, keep=["steps"])
    wanted, plain_books = plain_codes(good)
    assert books.tolist() == plain_books
    assert {r.id: (bytes(r.code), r.error, r.steps) for r in codes.collect()} == {
        n: (*w, rows[n][2]) for n, w in enumerate(wanted)}
    few, books = vector_codes.compress_vectors(frame.where("vec_id between 0 and 4 or vec_id < 0"))
    assert few.count() == 5 and books.shape == (8, 5, 2)
    assert vector_codes.compress_vectors(frame.where("vec_id < 0"))[0].count() == 0


def test_entries_at_equal_distance_and_equal_sums():
    draw = np.random.default_rng(5)
    for _ in range(50):
        parts, entries = draw.integers(-3, 4, (40, 3)), draw.integers(-3, 4, (9, 3))
        distances = ((parts[:, None] - entries) ** 2).sum(2)
        choice, best = vector_codes.nearest_entries(parts, entries)
        assert (choice == distances.argmin(1)).all() and (best == distances.min(1)).all()


def plain_ranking(docs, items, k):
    held = [(n, Counter(TERMS.findall((text or "").translate(FOLD)))) for n, text in docs]
    held = [(n, terms, sum(terms.values())) for n, terms in held if terms]
    words, having = sum(n for *_, n in held), Counter(t for _, terms, _ in held for t in terms)
    ranked = []
    for item, text in items:
        found = []
        for n, terms, size in held:
            m = 100 - 25 + 25 * size * len(held) // words
            score = sum(times * math.floor(1000 * math.log((2 * len(held) + 2) / (2 * having[t] + 1)))
                        * (1_000_000_000 * terms[t] // (1000 * terms[t] + 12 * m))
                        for t, times in Counter(TERMS.findall((text or "").translate(FOLD))).items() if terms[t])
            found += [(-score, n)] if score > 0 else []
        ranked += [(item, place, n, -score) for place, (score, n) in enumerate(sorted(found)[:k], 1)]
    return sorted(ranked)


def test_ranked_search_equals_plain_scoring(spark, monkeypatch):
    dice = random.Random(9)
    words = [a + b for a in ("ka", "lo", "Mi", "été", "x9") for b in ("n", "r", "st", "日本", "")]
    docs = [(n, " ".join(dice.choices(words, range(25, 0, -1), k=dice.randint(1, 60)))) for n in range(400)]
    docs += [(n, docs[0][1]) for n in range(400, 440)] + [(500, None), (501, ""), (502, "-- !?"), (503, "lor," * 30_000)]
    items = [(n, "-".join(dice.choices(words, range(25, 0, -1), k=12))) for n in range(30)]
    items += [(30, docs[0][1]), (31, None), (32, ""), (33, "unheard"), (34, items[0][1])]
    wanted = plain_ranking(docs, items, 7)
    frames = (spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "1 n", "2 terms").repartition(6),
              spark.createDataFrame(items + items[:1], "item_id long, text string"))
    assert sorted(map(tuple, ranked_search.rank_documents(*frames, k=7).collect())) == wanted
    monkeypatch.setattr(ranked_search, "PASS_TERMS", 300)  # several passes, and few documents at a time
    monkeypatch.setattr(ranked_search, "ACCUMULATORS", 1000)
    assert sorted(map(tuple, ranked_search.rank_documents(*frames, k=7).collect())) == wanted
    assert ranked_search.rank_documents(frames[0].limit(0), frames[1]).count() == 0
    assert ranked_search.rank_documents(frames[0], frames[1].limit(0)).count() == 0


def test_queries_share_sums():
    queries = [[0, 1, 2, 3, 4], [0, 1, 2, 3, 5], [0, 1, 2, 3], [0, 0, 1, 1], []]
    sums, left = ranked_search.shared_sums(queries, 6)
    assert len(sums) + sum(map(len, left)) < sum(map(len, queries))

    def terms(node):
        return [node] if node < 6 else terms(sums[node - 6][0]) + terms(sums[node - 6][1])

    assert [sorted(t for node in q for t in terms(node)) for q in left] == queries


@pytest.fixture(scope="module")
def tongues():
    """Three made-up languages that share most letters, with 1 to 300 words a text."""
    dice = random.Random(2)
    sounds = {"xa": ["ba", "ne", "tor", "il"], "xb": ["ab", "en", "rot", "li"], "xc": ["bé", "na", "tür", "ol"]}
    return [(n, " ".join("".join(dice.choices(sounds[lang], k=dice.randint(2, 4))) for _ in range(dice.randint(1, 300))), lang)
            for n in range(240) for lang in [dice.choice(list(sounds))]]


def test_languages_of_unseen_texts(spark, tongues):
    frame = spark.createDataFrame(tongues, "doc_id long, text string, lang string").selectExpr("*", "'z' as draw", "0 as score")
    model = language_id.train_languages(frame.where("doc_id % 3 > 0").unionByName(frame.limit(5).withColumn("lang", F.lit(None))))
    found = language_id.with_language(frame.where("doc_id % 3 = 0"), model, score="score").collect()
    assert np.mean([r.language == r.lang for r in found]) > 0.95 and all(0 <= r.score <= 1 for r in found)
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 … 7"), (4, "bané" * 60_000), (5, "toril"), (5, "toril")], "doc_id long, text string")
    rows = language_id.with_language(odd, model).orderBy("doc_id").collect()
    assert [r.language for r in rows[:3]] == ["und"] * 3 and rows[3].language in model.languages and rows[4] == rows[5]
    assert language_id.with_language(odd.limit(0), model).count() == 0
    nothing = language_id.train_languages(frame.limit(0))
    assert {r.language for r in language_id.with_language(odd, nothing).collect()} == {"und"}
    alone = language_id.train_languages(frame.where("lang = 'xa'"))
    assert language_id.with_language(odd.where("doc_id = 5"), alone).first()[2:] == ("xa", 1.0)


def test_slopes_of_the_network():
    """Back-propagation gives what small changes of a weight do to the error."""
    model = language_id.fit_languages(["abc def", "ghi"], ["x", "y"], steps=1)
    weights = [w.astype(float) for w in (model.reads, model.recalls, model.labels, model.bias)]
    model = language_id.LanguageModel(model.languages, *weights)
    data = np.random.default_rng(0).integers(97, 110, (language_id.WINDOW, 5))
    wanted = np.array([0, 1, 1, 0, 1])
    for weight, slopes in zip(weights, model.gradients(data, wanted)):
        at, errors = np.unravel_index(np.abs(slopes).argmax(), slopes.shape), []
        for change in (1e-3, -2e-3):
            weight[at] += change
            errors.append(-np.log(model.read(data)[:, wanted, np.arange(5)]).mean())
        assert slopes[at] == pytest.approx((errors[0] - errors[1]) / 2e-3, rel=1e-2)
        weight[at] += 1e-3
