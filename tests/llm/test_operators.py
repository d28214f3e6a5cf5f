"""Each corpus operator against a plain version of itself, on small rows that include odd ones."""

from __future__ import annotations

import hashlib
import math
import random
import re
import string
import struct
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F

from permitlake.llm import (byte_bpe, exact_dedup, mixing, neighbours, personal_data, repeats, shingle_join,
                            suffix_tree, toxicity, url_filter)
from permitlake.llm.rows import MIN_PARTITIONS, row_no
from permitlake.llm.words import word_hashes

SCHEMA = "doc_id long, text string, source string, row_no string, kept int"
rng = random.Random(4)
WORDS = [rng.choice("bcdfgst") + rng.choice("aeiou") + rng.choice("lmnr") for _ in range(400)]


def prose(n: int) -> list[str]:
    return [rng.choice(WORDS) for _ in range(n)]


@pytest.fixture(scope="module")
def texts():
    """Made-up documents: copies, near copies, a shared passage, NULL, empty, short and long ones."""
    base, passage = [prose(90) for _ in range(8)], prose(50)
    rows = [" ".join(b) for b in base]
    rows += [" ".join(base[0]).upper(), "\n".join(base[1]) + " ", " ".join(base[2][:-1] + ["end"]), " ".join(base[2][3:])]
    rows += [" ".join(prose(40) + passage + prose(30)) for _ in range(4)]
    rows += [None, "", " \t\n", "one", "one", "One two", "a " * 400, "é ñ 日本 \U0001f600", " ".join(prose(6000))]
    return list(enumerate(rows)) + [(0, rows[0])]


@pytest.fixture(scope="module")
def docs(spark, texts, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("docs"))
    spark.createDataFrame([(i, t, "s", "x", 1) for i, t in texts], SCHEMA).write.parquet(path + "/d")
    return spark.read.parquet(path + "/d")


@pytest.fixture()
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_exact_duplicates(docs, texts, nothing):
    groups = {}
    for i, text in texts:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", text or ""), []).append((-len(text or ""), i))
    expected = sorted((i, min(g)[1], len(g)) for g in groups.values() for _, i in g)
    for identify in (F.xxhash64, lambda c: F.pmod(F.xxhash64(c), F.lit(3))):  # the second clashes often
        found = exact_dedup.mark_exact_duplicates(docs, identify).collect()
        assert sorted((r.doc_id, r.keep_id, r.group_size) for r in found) == expected
        assert sum(r.kept for r in found) == len(groups)
    kept = exact_dedup.drop_exact_duplicates(docs)
    assert kept.columns == docs.columns and kept.count() == len(groups)
    assert exact_dedup.mark_exact_duplicates(nothing).count() == 0


def near_groups(texts):
    """Shingle count and smallest linked id of each row, from all pairs."""
    sets = []
    for _, text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets.append({tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set())
    label = [i for i, _ in texts]
    links = [(a, b) for a, x in enumerate(sets) for b, y in enumerate(sets[:a]) if x and 100 * len(x & y) >= 75 * len(x | y)]
    before = None
    while label != before:
        before = label.copy()
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
    return sorted((i, len(x), group) for (i, _), x, group in zip(texts, sets, label))


def test_near_duplicates(docs, texts, nothing):
    found = shingle_join.near_duplicates(docs).collect()
    assert sorted((r.doc_id, r.n_shingles, r.component_id) for r in found) == near_groups(texts)
    assert shingle_join.near_duplicates(nothing).count() == 0


def test_variants_of_one_text(spark, tmp_path):
    """Made-up variants at all distances from their origin, longer and shorter ones, chains of edits included."""
    dice = random.Random(8)
    origin, last, rows = prose(120), prose(120), []
    for n in range(240):
        last = words = (last if n % 3 == 0 else origin).copy()
        for _ in range(dice.randint(1, 9)):
            words[dice.randrange(len(words))] = dice.choice(WORDS[:6])
        cut = dice.choice([0, 0, 0, 10, 25, 40])
        rows.append((n, " ".join(words[cut:] if n % 2 else words + words[:cut][::-1])))
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/d")
    found = shingle_join.near_duplicates(spark.read.parquet(f"{tmp_path}/d")).collect()
    wanted = near_groups(rows)
    assert 20 < len({group for _, _, group in wanted}) < 220
    assert sorted((r.doc_id, r.n_shingles, r.component_id) for r in found) == wanted


def test_repeated_passages(docs, texts, nothing):
    words = [(t or "").encode().split() for _, t in texts]
    seen = Counter(tuple(w[k:k + 35]) for w in words for k in range(len(w) - 34))
    expected = []
    for (i, _), w in zip(texts, words):
        gone = {p for k in range(len(w) - 34) if seen[tuple(w[k:k + 35])] > 1 for p in range(k, k + 35)}
        expected.append((i, len(w), len(gone), b" ".join(x for p, x in enumerate(w) if p not in gone).decode()))
    assert sorted(map(tuple, repeats.without_repeats(docs).collect())) == sorted(expected)
    assert repeats.without_repeats(nothing).count() == 0


def test_token_ids(docs, texts, nothing):
    ranks = byte_bpe.read_ranks()
    table = byte_bpe.Ranks(ranks)
    known = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT, mergeable_ranks=table.of, special_tokens={})
    encoded = byte_bpe.encode_texts(docs, ranks)
    expected = [known.encode_ordinary(t or "") for _, t in texts]
    assert sorted(bytes(r.ids) for r in encoded.collect()) == sorted(struct.pack(f"<{len(e)}I", *e) for e in expected)
    assert sorted(bytes(r.decoded) for r in byte_bpe.decode_ids(encoded, ranks).collect()) == sorted(
        (t or "").encode() for _, t in texts)
    assert byte_bpe.encode_texts(nothing, ranks).count() == 0


def test_edits_keep_the_encoding_exact():
    ranks = byte_bpe.Ranks(byte_bpe.read_ranks())
    for _ in range(100):
        text = bytes(rng.choice(b"abcdeth in") for _ in range(60))
        start, end = sorted(rng.sample(range(61), 2))
        table = byte_bpe.PrefixTable(ranks, text[:30])
        table.append(text[30:])
        assert table.tokens() == byte_bpe.PrefixTable(ranks, text).tokens()
        table.replace(start, end, b"thing")
        assert table.tokens() == byte_bpe.PrefixTable(ranks, text[:start] + b"thing" + text[end:]).tokens()


def test_very_long_words():
    """Every letter, far more often than the longest token holds it."""
    ranks = byte_bpe.read_ranks()
    table = byte_bpe._ranks(ranks)
    known = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT, mergeable_ranks=table.of, special_tokens={})
    for letter in string.ascii_letters + "=é日":
        expected = known.encode_ordinary(" " + letter * 20_000)
        assert table.pieces.encode(" " + letter * 20_000) == struct.pack(f"<{len(expected)}I", *expected)


def test_scores_sum_to_one_over_the_vocabulary(spark, docs, nothing):
    scores = suffix_tree.score_texts(docs, F.lit(True)).collect()
    assert len(scores) == docs.count() and all(r.score < 0 and r.n_known == r.n_tokens for r in scores)
    assert suffix_tree.score_texts(nothing, F.lit(True)).count() == 0
    follows = spark.createDataFrame([(i, "of the sea " * 40) for i in range(20)], "doc_id long, text string")
    tree, counts = suffix_tree.grow_tree(follows)
    seen = np.array([r.n for r in counts.collect()])
    assert len(tree.levels) and sum(10 ** tree.root(seen)) + tree.unseen == pytest.approx(1)
    whole = tree.levels[0].where("stays").groupBy("context").agg((F.sum("odds") + F.max("left") * (1 - F.sum("before"))).alias("whole")).collect()
    assert whole and all(r.whole == pytest.approx(1) for r in whole)
    assert min(r.score - r.base_score for r in suffix_tree.score_texts(follows, F.lit(True)).collect()) > 10


def test_rare_phrases_count_in_a_large_corpus(spark, monkeypatch):
    """A made-up phrase, 30 times among 300,000 words, also when its values are joined and not at hand."""
    rows = [(i, " ".join(prose(3000))) for i in range(100)] + [(i, "zurgo mulva teppic") for i in range(100, 130)]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    found = []
    for common in (1 << 19, 50):
        monkeypatch.setattr(suffix_tree, "COMMON", common)
        found.append({r.doc_id: r for r in suffix_tree.score_texts(frame, F.lit(True)).collect()})
    assert found[0][100].score - found[0][100].base_score > 6
    assert all(found[1][i].score == pytest.approx(r.score) and found[1][i].n_known == r.n_known for i, r in found[0].items())


def test_mix_meets_its_targets(spark, nothing):
    rows = spark.createDataFrame([(i, "w " * (i % 7), None if i % 5 == 0 else f"s{i % 5 % 3}") for i in range(900)],
                                 "doc_id long, text string, source string")
    taken = mixing.taken_words(rows).collect()
    by = {}
    for r, s in zip(sorted(taken, key=lambda r: r.doc_id), range(900)):
        by.setdefault((r.source_size, r.target), []).append(r.taken)
        assert r.taken <= 3 * r.size
    assert all(abs(sum(t) - target) <= 7 for (_, target), t in by.items())
    assert sorted(map(tuple, taken)) == sorted(map(tuple, mixing.taken_words(rows).collect()))
    mixed = mixing.mix(rows, 4)
    assert mixed.columns == rows.columns
    assert mixed.agg(F.sum(F.regexp_count("text", F.lit("w")))).first()[0] == sum(r.taken for r in taken)
    assert mixing.taken_words(nothing).count() == 0 and mixing.mix(nothing).count() == 0


def test_sources_of_which_nothing_is_taken(spark, monkeypatch):
    """One document far above its source's target; with few blocks, their number depends on the sources."""
    monkeypatch.setattr(mixing, "ALL_BLOCKS", 36)
    rows = [(0, "w " * 20_000, "a")] + [(i, "w " * 20, f"b{i % 9}") for i in range(1, 901)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, source string")
    taken = {r.doc_id: r for r in mixing.taken_words(frame).collect()}
    assert (taken[0].source_size, taken[0].taken) == (20_000, 0) and 0 < taken[0].target < 10_000
    mixed = {r.doc_id: r["count"] for r in mixing.mix(frame, 4).groupBy("doc_id").count().collect()}
    assert mixed == {i: r.taken // r.size for i, r in taken.items() if r.taken}


def test_toxicity_finds_new_spellings(spark, nothing):
    """The insult is a made-up word that only toxic rows have, each time with another ending."""
    rows = [(i, " ".join(prose(60) + (["zorguf" + rng.choice(WORDS)] * 2 if i % 3 == 0 else []) + prose(20)), int(i % 3 == 0))
            for i in range(300)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train_toxicity(frame, frame.where("doc_id < 200").select("doc_id", "toxic"))
    scores = toxicity.with_toxicity(frame.where("doc_id >= 200"), model).collect()
    assert np.mean([(r.toxicity >= 0.5) == r.toxic for r in scores]) > 0.9
    odd = spark.createDataFrame([(1, None), (2, "")], "doc_id long, text string")
    assert len({r.toxicity for r in toxicity.with_toxicity(odd, model).collect()}) == 1
    assert toxicity.with_toxicity(nothing, model).count() == 0


def test_identifiers(spark, nothing):
    """All addresses and numbers are made up."""
    text = "x a.b@mail.example.com, 10.0.0.1 999.1.1.1, 4539 1488 0343 6467 +1 (555) 010-9999"
    assert [text[s:e] for _, s, e in personal_data.base_spans(text)] == [
        "a.b@mail.example.com", "10.0.0.1", "4539 1488 0343 6467", "+1 (555) 010-9999"]
    rows = [(i, f"Row {i} here. Tel: +1 (555) 010-{1000 + i} thanks") for i in range(30)]
    rows += [(99, "word Tel: 555-010-2000 bye, order 12345678"), (100, None), (101, "")]
    found = {r.doc_id: r for r in personal_data.find_identifiers(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [(s.kind, s.start, s.end) for s in found[99].spans] == [("phone", 10, 22)] and not found[99].base
    assert not found[100].spans and personal_data.find_identifiers(nothing).count() == 0


def test_a_rare_label_among_many_patterns(spark):
    """Made-up numbers: 10,100 words stand before six each, and one label before five."""
    rows = [(i, " ".join(f"q w{n % 10_100} +1555{n:07d}" for n in range(i * 101, i * 101 + 101))) for i in range(600)]
    rows += [(1000 + i, f"x Durchwahl: +49 30 555010{i}") for i in range(5)] + [(2000, "x Durchwahl: 555-010-2000 y")]
    found = personal_data.find_identifiers(spark.createDataFrame(rows, "doc_id long, text string")).where("doc_id = 2000").first()
    assert [(s.kind, s.start, s.end) for s in found.spans] == [("phone", 13, 25)] and not found.base


def test_nearest_vectors(spark):
    draw = np.random.default_rng(1)
    rows = [(i, v.tolist()) for i, v in enumerate(draw.normal(size=(600, 16)))]
    rows += [(600, None), (601, [0.0] * 16), (602, [float("nan")] * 16), (603, rows[0][1]), (604, [1.0, 2.0]), (604, [1.0, 2.0])]
    found = neighbours.nearest(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 20 == 0).collect()
    good = {i: np.array(v) for i, v in rows if v and len(v) == 16 and np.isfinite(v).all() and any(v)}
    hits = 0
    for i in range(0, 600, 20):
        best = sorted((-(v * good[i]).sum(), j) for j, v in good.items() if j != i)[:20]
        hits += len({j for _, j in best} & {r.vec_id for r in found if r.query_id == i})
    assert hits >= 0.9 * 600
    assert neighbours.nearest(spark.createDataFrame([], "vec_id long, embedding array<double>"), F.lit(True)).count() == 0


def test_aliases_inherit_decisions(spark):
    rows = [(1, "http://a.org/x", '<link rel="canonical" href="https://q.net/y">'), (2, "http://Q.net/y#z", None),
            (3, "https://b.com/", "<META http-equiv=refresh content='0; url=/r'>"), (5, None, None), (6, "x", ""),
            (4, "http://b.com/r", '<link href="//www.example.net/en/k" rel=canonical><link rel=canonical href="//c.net">')]
    found = url_filter.judge_pages(spark.createDataFrame(rows, "page_id int, url string, html string")).collect()
    assert {r.page_id: (r.host, r.rule, r.verdict) for r in found} == {
        1: ("a.org", None, "block"), 2: ("q.net", "net/", "block"), 3: ("b.com", None, "allow"),
        4: ("b.com", None, "allow"), 5: ("", None, "allow"), 6: ("", None, "allow")}


def test_word_scores_equal_plain_python(spark, monkeypatch):
    """Counts and the score of words by themselves, with hardly any values held by the tasks, so that the rest are joined."""
    dice = random.Random(12)
    words = [f"w{int(dice.paretovariate(0.7))}" for _ in range(6000)]
    texts = [None, "", " \t", "One  ONE one"] + [" ".join(words[at:at + dice.randint(1, 90)]) for at in range(0, 5900, 40)]
    docs = spark.createDataFrame([(n, text, n % 4 != 1) for n, text in enumerate(texts)], "doc_id long, text string, learns boolean")
    tokens = {n: [*(w for w in re.split("[ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if w), None]
              for n, text in enumerate(texts)}
    counts = Counter(w for n, of in tokens.items() if n % 4 != 1 for w in of)
    total = sum(counts.values())
    results = []
    for common in (1 << 20, 7):
        monkeypatch.setattr(suffix_tree, "COMMON", common)
        results.append({row["doc_id"]: row for row in suffix_tree.score_texts(docs, F.col("learns")).collect()})
    assert results[0].keys() == tokens.keys()
    for n, of in tokens.items():
        base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in of)
        for row in (results[0][n], results[1][n]):
            assert (row["n_tokens"], row["n_known"], row["train_tokens"]) == (len(of), sum(counts[w] > 0 for w in of), total)
            assert row["base_score"] == pytest.approx(base)
        assert results[0][n]["score"] == pytest.approx(results[1][n]["score"])


def test_variants_that_cannot_link_are_not_compared(spark, monkeypatch, tmp_path):
    """Made-up variants of one text that share many of its segments, but too few shingles; two of them link."""
    dice = random.Random(5)
    base = [f"w{i}" for i in range(150)]
    texts = [" ".join(f"x{n}-{i}" if i in changed else w for i, w in enumerate(base))
             for n, changed in enumerate(set(dice.sample(range(150), 15)) for _ in range(60))]
    texts.append(texts[7] + " more")
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/d")
    compared, linked = [], shingle_join.linked_pairs

    def counted(pairs, sets):
        compared.append(pairs.count())
        return linked(pairs, sets)

    monkeypatch.setattr(shingle_join, "linked_pairs", counted)
    found = shingle_join.near_duplicates(spark.read.parquet(f"{tmp_path}/d")).collect()
    assert {r.doc_id: r.component_id for r in found} == {n: 7 if n == 60 else n for n in range(61)}
    assert compared[-1] <= len(texts)


def test_documents_far_from_a_pivot_are_not_all_paired(spark):
    """Made-up sets that have 30 of 100 shingles in common with a pivot and with each other; only two are equal."""
    dice = np.random.default_rng(3)
    pivot = dice.integers(0, 2**64 - 1, 100, dtype=np.uint64)
    rows = [np.sort(pivot), *(np.sort(np.append(pivot[:30], dice.integers(0, 2**64 - 1, 70, dtype=np.uint64))) for _ in range(20))]
    sets = spark.createDataFrame([(n, row.tobytes()) for n, row in enumerate([*rows, rows[5]])], "row_no long, hashes binary")
    met = spark.createDataFrame([(1, n, 0, n) for n in range(22)], "signature long, a long, p long, c long")
    compared = shingle_join.compare_pairs(met.selectExpr("a", "p b"), sets, shingle_join._differences, ", own array<long>, apart array<int>")
    assert [tuple(r) for r in shingle_join._by_difference(met, compared.withColumnRenamed("b", "p")).collect()] == [(5, 21)]


def test_joined_values_take_one_row_for_each_part_of_the_texts(spark, monkeypatch):
    """However many texts have a run in a bucket; and texts keep their scores when there are many buckets and parts."""
    runs, rows = np.array([5, 6, 5, 9], np.uint64), np.array([1, 2, 5, 7], np.uint64)
    parts = pa.table({"size": pa.array([4, 4], pa.int32()), "runs": [suffix_tree.packed(runs)] * 2, "rows": [suffix_tree.packed(rows)] * 2,
                      "part": [100, 200], **{c: pa.nulls(2, pa.binary()) for c in suffix_tree.SUMS[2:6]},
                      **{c: pa.nulls(2, pa.list_(pa.int64())) for c in suffix_tree.SUMS[6:]}})
    known = pa.table({"key": [5, 6], "n": [9, 1], "value": [-1.0, 0.5]})
    found = suffix_tree.join_values(parts, known, 0.01, 1000)
    assert found["part"].to_pylist() == [100, 200]
    places, n_known, base, score = (suffix_tree.unpacked(found[c].slice(1), found["size"].slice(1)) for c in suffix_tree.SUMS[2:6])
    assert places.tolist() == [0, 1, 2, 3] and n_known.view(float).tolist() == [1, 0, 1, 0]
    assert base.view(float).tolist() == pytest.approx([-2, 0, -2, -3]) and score.view(float).tolist() == pytest.approx([-1, 0.5, -1, -2])

    texts = [" ".join(prose(60)) for _ in range(40)]
    docs = spark.createDataFrame([(n if n % 9 else None, text) for n, text in enumerate(texts)], "doc_id long, text string")
    results = []
    for common, tokens, merge in ((1 << 20, 2_000_000, 1_500_000), (7, 100, 50)):
        monkeypatch.setattr(suffix_tree, "COMMON", common)
        monkeypatch.setattr(suffix_tree, "BUCKET_TOKENS", tokens)
        monkeypatch.setattr(suffix_tree, "MERGE_AT", merge)
        results.append(sorted(([r.doc_id or -1, r.n_tokens, r.n_known, r.base_score, r.score] for r in suffix_tree.score_texts(
            docs, F.lit(True)).collect()), key=lambda r: [round(x, 6) for x in r]))
    assert len(results[0]) == 40 and all(a == pytest.approx(b) for a, b in zip(*results, strict=True))


def test_rows_keep_their_numbers_when_cores_change(spark, scratch_dir):
    spark.range(5000).repartition(23).write.parquet(f"{scratch_dir}/rows")
    settings = {"spark.sql.files.openCostInBytes": "1", "spark.sql.leafNodeDefaultParallelism": "3"}
    before = spark.conf.get(MIN_PARTITIONS, None)
    try:
        spark.conf.unset(MIN_PARTITIONS)
        for name, value in settings.items():
            spark.conf.set(name, value)
        scans = []
        for cores in (3, 11):
            spark.conf.set("spark.sql.leafNodeDefaultParallelism", str(cores))
            docs = spark.read.parquet(f"{scratch_dir}/rows")
            scans.append(sorted(map(tuple, docs.select(row_no(docs), "id").collect())))
        assert scans[0] == scans[1]
    finally:
        for name in settings:
            spark.conf.unset(name)
        if before is not None:
            spark.conf.set(MIN_PARTITIONS, before)


def test_long_lists_of_contacts_take_linear_time():
    """Made-up contacts: two million characters of known and possible identifiers."""
    text = "call +49 30 1234567 or ann (at) example (dot) com or a@b.example " * 30_000
    base = personal_data.base_spans(text)
    assert len(personal_data.other_spans(text, base)) == 30_000 and len(base) == 60_000


def test_shared_segments_leave_a_bucket_in_one_row_for_each_packed_row():
    def packed(kind, *rows):
        return pa.array([np.array(row, kind).tobytes() for row in rows], pa.binary())
    # A place is three times the row's position after the first row, plus which of its levels it is.
    table = pa.table({"first": [100, 200, 300], "signatures": packed("<u8", [5, 6, 7, 8], [6, 7, 9], [10]),
                      "places": packed("<u2", [0, 0, 0, 4], [6, 7, 6], [0])})
    found = shingle_join._shared(table)
    assert found["first"].to_pylist() == [100, 200]
    counted = [row for i in range(2) for row in shingle_join._counted(found.slice(i, 1)).to_pylist()]
    assert [tuple(row.values()) for row in counted] == [(100, 0, 2), (202, 0, 1), (202, 1, 1)]


def test_words_are_hashed_in_little_memory():
    text = b" ".join([b"%d" % i for i in range(300_000)] + [b"x" * 300_000, b"7"])
    data = np.frombuffer(text, dtype=np.uint8)
    offsets = np.array([0, 1_000_000, len(data)])
    word_hashes(data, offsets)  # Powers that a process keeps are made here.
    tracemalloc.start()
    hashes, rows = word_hashes(data, offsets)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 16 * len(data)
    parts = [data[a:b].tobytes().split() for a, b in zip(offsets, offsets[1:])]
    assert rows.tolist() == [0, len(parts[0]), len(parts[0]) + len(parts[1])]
    known = {}
    assert all(known.setdefault(word, value) == value for word, value in zip(parts[0] + parts[1], hashes.tolist()))
    assert len(set(known.values())) == len(known)


def test_pairs_of_frequent_runs_travel_in_few_bytes(spark):
    """Both hashes of a pair and its count take 24 bytes; packed they take a third of that, and all come back."""
    draw = np.random.default_rng(4)
    hashes = draw.integers(1 << 32, 2**63, 20_000).astype(np.uint64)
    encode = suffix_tree.encoder(hashes[:15_000])
    pairs = hashes[np.minimum(draw.zipf(1.3, (2, 100_000)), 20_000) - 1]
    keys, counts = suffix_tree.longer(*pairs), np.ones(100_000, dtype=np.int64)
    batch = suffix_tree.dealt(keys, (*map(encode, pairs), counts), 7, ["context", "parent", "n"])
    assert batch["bucket"].to_pylist() == [*range(7)] and batch.nbytes < 8 * 100_000
    table = pa.Table.from_batches([batch])
    found = [suffix_tree.unpacked(table[c], table["size"]) for c in ("context", "parent", "n")]
    back = np.stack([suffix_tree.decoded(codes, hashes[:15_000]) for codes in found[:2]])
    assert sorted(map(tuple, back.T.tolist())) == sorted(map(tuple, pairs.T.tolist())) and found[2].sum() == 100_000
    signed = spark.createDataFrame([(i, int(k)) for i, k in enumerate(keys[:500].view(np.int64))], "i long, key long")
    bucket = {r.i: r.bucket for r in signed.select("i", suffix_tree.bucket_of("key", 7).alias("bucket")).collect()}
    assert [bucket[i] for i in range(500)] == [(k >> 40) * 7 >> 24 for k in keys[:500].tolist()]


def test_places_of_hashes():
    draw = np.random.default_rng(9)
    for size in (0, 1, 5000):
        keys = np.unique(np.append(draw.integers(0, 2**64, size, dtype=np.uint64), np.arange(size // 100, dtype=np.uint64)))
        wanted = np.concatenate([keys, draw.integers(0, 2**64, 300, dtype=np.uint64), np.array([0, 2**64 - 1], dtype=np.uint64)])
        place, found = suffix_tree.Places(keys).find(wanted)
        assert found.tolist() == np.isin(wanted, keys).tolist() and (keys[place[found]] == wanted[found]).all()
