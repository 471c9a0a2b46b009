"""Benchmark search, vector search and quality scores where shortcuts would show, on made-up rows."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from geopulse.llm import decontamination, near_duplicates, neighbours, quality
from geopulse.llm.words import pieces


def _shingles(words: list[str]) -> Counter:
    size = min(decontamination.SHINGLE, len(words))
    return Counter(tuple(words[i : i + size]) for i in range(len(words) - size + 1)) if words else Counter()


def _best_windows(texts: list[str], items: list[str]) -> dict:
    """The similarity of the best item-sized window of every document, tried one by one."""
    best = {}
    for row, text in enumerate(texts):
        words = text.lower().split()
        for number, item in enumerate(items):
            wanted = item.lower().split()
            size = min(len(wanted), len(words))
            for start in range(len(words) - size + 1) if size else ():
                alike = decontamination.similarity(_shingles(words[start : start + size]), _shingles(wanted))
                if alike >= max(decontamination.SIMILARITY, best.get((row, number), 0)):
                    best[row, number] = alike
    return best


@pytest.mark.parametrize("span", [7, decontamination.SPAN])
def test_every_benchmark_window_is_found(monkeypatch, span):
    monkeypatch.setattr(decontamination, "SPAN", span)
    rng = random.Random(6)
    pool = [f"w{i}" for i in range(400)]
    items = [" ".join(rng.choice(pool) for _ in range(n)) for n in (3, 5, 12, 40, 100, 100, 4)] + ["so so so so so so so so so so"]
    texts = ["", "w1", items[0], "so " * 300]
    for item in items:
        for _ in range(12):
            words = item.split()
            for _ in range(rng.choice([0, 0, 1, 2])):
                words[rng.randrange(len(words))] = rng.choice(pool)
            turn = rng.choice([0, 0, len(words) // 2])
            around = [[rng.choice(pool) for _ in range(rng.choice([0, 3, 60]))] for _ in range(2)]
            texts.append(" ".join(around[0] + words[turn:] + words[:turn] + around[1]))
    index = decontamination.build_index(list(range(len(items))), [t.encode() for t in items])
    found = {}
    for piece in pieces(pa.array([t.encode() for t in texts], pa.binary())):
        found |= {(piece.first + row, item): alike for row, item, _, _, alike in decontamination.find(piece, index)}
    expected = _best_windows(texts, items)
    assert found.keys() == expected.keys() and len(found) > 50
    assert all(abs(found[k] - expected[k]) < 1e-9 for k in found)


def test_swapped_halves_of_an_item_are_found():
    words = [f"x{i}" for i in range(100)]
    index = decontamination.build_index([1], [" ".join(words).encode()])
    (piece,) = pieces(pa.array([" ".join(words[50:] + words[:50]).encode()], pa.binary()))
    assert [f[1] for f in decontamination.find(piece, index)] == [0]


@pytest.mark.parametrize("reach", [0.8, 1.0])
def test_of_different_vectors_with_equal_products_the_smallest_ids_win(spark, reach):
    rng = np.random.default_rng(3)
    side = rng.normal(size=(1200, 7))
    side *= 3 / np.linalg.norm(side, axis=1, keepdims=True)
    rows = [(0, [1.0] + [0.0] * 7), *((i, [0.5, *v.tolist()]) for i, v in enumerate(side, 1))]
    vectors = neighbours.usable(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    found = neighbours.nearest(vectors, vectors.filter("vec_id = 0"), reach=reach)
    assert [r["vec_id"] for r in found.orderBy("rank").collect()] == list(range(1, 21))


def test_registered_reach_finds_nine_tenths(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(3000, 16)) + 2 * rng.normal(size=(30, 16))[rng.integers(0, 30, 3000)]
    vectors = neighbours.usable(spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>"))
    found = neighbours.nearest(vectors, vectors.filter("vec_id % 20 = 0")).toPandas()
    hits = 0
    for query, part in found.groupby("query_id"):
        score = x @ x[query]
        score[query] = -np.inf
        hits += len(set(part["vec_id"]) & set(np.argsort(-score)[:20].tolist()))
    assert hits >= 0.9 * 20 * 150


def test_long_labelled_texts_teach_the_quality_model(spark):
    rng = random.Random(9)
    words = {1: [f"good{i}" for i in range(300)], 0: [f"bad{i}" for i in range(300)]}
    rows = [(i, " ".join(rng.choice(words[i % 2]) for _ in range(20_000 if i < 40 else 50)), "x", i % 2) for i in range(120)]
    table = spark.createDataFrame(rows, "doc_id long, text string, score string, quality int")
    labels = table.filter("doc_id < 40").select("doc_id", "quality")
    # Labels without a document must not use up the sample.
    missing = spark.range(10_000, 15_000).selectExpr("id as doc_id", "cast(id % 2 as int) as quality")
    docs = table.drop("quality")
    model = quality.fit_from_labels(docs, labels.unionByName(missing))
    scores = {r["doc"]["doc_id"]: r["score"] for r in quality.score(docs, model).collect()}
    assert min(s for i, s in scores.items() if i % 2) > max(s for i, s in scores.items() if i % 2 == 0)
    kept = quality.keep_good(docs, model)
    assert kept.columns == docs.columns and {r["doc_id"] % 2 for r in kept.collect()} == {1}


def test_one_of_each_group_stays_whatever_the_columns(spark):
    text = " ".join(f"t{i}" for i in range(60))
    rows = [(1, text, 1, "a"), (2, text, 2, "b"), (3, None, 3, "c"), (4, "alone here", 4, "d"), (4, "alone here", 4, "d")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, gone int, kept string")
    kept = near_duplicates.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == [1, 3, 4, 4]


def test_odd_first_documents_do_not_make_a_bucket_quadratic(spark, monkeypatch):
    """Near copies whose smallest ids share their bands but are too different, against all pairs."""
    monkeypatch.setattr(near_duplicates, "BLOCK_SETS", 16)
    compared, blocks = [], near_duplicates.blocks_to_compare

    def counted(around, groups):
        found = blocks(around, groups)
        compared.append(found.count() / max(1, around.select("one").distinct().count()))
        return found

    monkeypatch.setattr(near_duplicates, "blocks_to_compare", counted)
    base = [f"w{i}" for i in range(120)]
    for n in (100, 400):
        texts = [[f"odd{k}" if 30 * k <= i < 30 * k + 22 else w for i, w in enumerate(base)] for k in range(2)]
        texts += [[f"own{k}" if i == k % 120 else w for i, w in enumerate(base)] for k in range(n)]
        sets = [set(zip(t, t[1:], strict=False)) for t in texts]
        group = list(range(len(texts)))
        for i, a in enumerate(sets):
            for j in range(i):
                if group[i] != group[j] and 100 * len(a & sets[j]) >= 80 * len(a | sets[j]):
                    low, high = sorted((group[i], group[j]))
                    group = [low if g == high else g for g in group]
        assert len(set(group)) > 1
        docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
        got = near_duplicates.near_duplicates(docs, size=2).collect()
        assert {r["doc_id"]: r["component_id"] for r in got} == dict(enumerate(group))
    assert compared[1] < 6 * compared[0]
