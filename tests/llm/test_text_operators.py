"""Text operators against brute-force versions on small rows made up for the tests.

The rows hold nulls, empty and very long texts, repeated rows and extra columns
whose names clash with internal ones.
"""

from __future__ import annotations

import hashlib
import math
import random
import sys
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from geopulse.llm import chat, decontamination, language_model, mixing, near_duplicates, neighbours, quality, repeats, sharding

SCHEMA = "doc_id long, text string, source string, size int, hash string"


def _texts() -> list[tuple[int, str | None]]:
    rng = random.Random(3)
    words = ["ab", "cde", "F", "ghij", "é", "xyz", "kl", "mnop", "qr", "stu", "vw", "日本"]
    passage = [rng.choice(words) + str(rng.randint(0, 99)) for _ in range(60)]
    texts: list[str | None] = [None, "", "  \t\n", "one", "one", "One two", "a" * 300, "a" * 400]
    for i in range(40):
        own = [rng.choice(words) + str(rng.randint(0, 999)) for _ in range(rng.randint(5, 80))]
        at = rng.randint(0, len(own))
        texts.append(" ".join(own[:at] + passage[rng.randint(0, 20) : rng.randint(25, 60)] + own[at:] if i % 2 else own))
    copy = texts[20].split()
    copy[3] = "changed"
    texts += [" ".join(copy), texts[21], texts[21].upper(), " ".join(passage * 200)]
    return list(enumerate(texts))


TEXTS = _texts()


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, None if i % 7 == 0 else f"s{i % 3}", i, "x") for i, t in TEXTS]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def _split(text):
    return (text or "").encode().split()


def _removed(symbols: dict, size: int) -> dict:
    """Which places of each sequence are covered by a run that starts in an earlier one."""
    first = {}
    for i, s in symbols.items():
        for k in range(len(s) - size + 1):
            first.setdefault(tuple(s[k : k + size]), i)
    out = {}
    for i, s in symbols.items():
        gone = [False] * len(s)
        for k in range(len(s) - size + 1):
            if first[tuple(s[k : k + size])] < i:
                gone[k : k + size] = [True] * size
        out[i] = gone
    return out


def test_repeated_passages(docs, none):
    gone = _removed({i: _split(t) for i, t in TEXTS}, repeats.WINDOW)
    got = {r["doc_id"]: (r["n_words"], r["n_removed"], bytes(r["text"])) for r in repeats.remove_repeats(docs).collect()}
    for i, t in TEXTS:
        words = _split(t)
        assert got[i] == (len(words), sum(gone[i]), b" ".join(w for w, g in zip(words, gone[i], strict=True) if not g))
    assert repeats.remove_repeats(none).count() == 0


@pytest.mark.parametrize("size", [2, 5])
def test_near_duplicate_groups(docs, none, size):
    sets, group = {}, {i: i for i, _ in TEXTS}
    for i, t in TEXTS:
        w = (t or "").encode().lower().split()
        sets[i] = {tuple(w[k : k + size]) for k in range(max(1, len(w) - size + 1))} if w else set()
    for i in sets:
        for j in sets:
            if i < j and sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                old, new = sorted((group[i], group[j]), reverse=True)
                group = {k: new if g == old else g for k, g in group.items()}
    got = near_duplicates.near_duplicates(docs, size=size).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in got} == {i: (len(sets[i]), group[i]) for i in sets}
    assert near_duplicates.near_duplicates(none, size=size).count() == 0


def test_short_near_duplicates_are_found(spark):
    """Texts of few words whose copy lacks the last one: similarity 0.8 to 0.9."""
    rows = []
    for i in range(600):
        words = [f"w{i}x{k}" for k in range(6 + i % 6)]
        rows += [(2 * i, " ".join(words)), (2 * i + 1, " ".join(words[:-1]))]
    got = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), size=2).collect()
    assert {r["doc_id"]: r["component_id"] for r in got} == {i: i - i % 2 for i in range(1200)}


def test_language_model_counts(docs, none):
    held = {i: zlib.crc32(str(i).encode()) % 7 == 2 for i, _ in TEXTS}
    words = {i: [*(t or "").encode().lower().split(), "end"] for i, t in TEXTS}
    counts = Counter(w for i in words if not held[i] for w in words[i])
    total = sum(counts.values())
    for r in language_model.score(docs).collect():
        own = words[r["doc_id"]]
        assert (r["held_out"], r["n_tokens"], r["n_known"], r["train_tokens"]) == (held[r["doc_id"]], len(own), sum(w in counts for w in own), total)
        assert math.isclose(r["base_score"], sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in own), rel_tol=1e-9)
        assert r["score"] < 0
    assert language_model.score(none).count() == 0


def test_most_frequent_words_equal_a_full_sort(spark):
    rng = random.Random(8)
    rows = [(rng.getrandbits(64) - 2**63, rng.choice([1, 1, 2, 3, rng.randint(4, 5000)])) for _ in range(3000)]
    counts = spark.createDataFrame(rows, "hash long, count long")
    for n in (1, 30, 400, 1500, 2999, 3000, 5000):
        top = language_model.most_frequent(counts, n)
        got = list(zip(top.column("hash").to_pylist(), top.column("count").to_pylist(), strict=True))
        assert got == sorted(rows, key=lambda r: (-r[1], r[0]))[:n]
    assert language_model.most_frequent(counts.limit(0), 5).num_rows == 0


def test_language_model_is_normalised():
    triples = np.random.default_rng(0).integers(0, 3, (129 * 129, 128)).astype(float)
    assert np.allclose((10.0 ** language_model.train(triples, steps=20)).sum(axis=1), 1, atol=1e-4)


def test_benchmark_items(spark, docs, none):
    items = [(1, b" ".join(TEXTS[30][1].encode().split()[2:22]).upper().decode()), (2, "never seen in any text at all"), (3, None), (4, "One"), (5, TEXTS[30][1].replace(" ", "\n", 3))]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]) for r in decontamination.matches(docs, benchmark).collect()}
    assert {(30, 1), (30, 5), (3, 4), (4, 4), (5, 4)} <= found and not {i for _, i in found} & {2, 3}
    kept = decontamination.without_benchmark(docs, benchmark)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == {i for i, _ in TEXTS} - {d for d, _ in found}
    assert decontamination.matches(none, benchmark).count() == decontamination.matches(docs, benchmark.limit(0)).count() == 0


def test_shards(docs, none):
    rows = sharding.sharded(docs, shards=4).toPandas()
    assert len(rows) == len(TEXTS) and rows["size"].tolist() != []
    for _, part in rows.groupby("shard"):
        assert sorted(part["slot"]) == list(range(len(part)))
    sizes = rows.groupby("shard")["size"].sum()
    assert sizes.max() - sizes.min() <= rows["size"].max()
    assert sharding.sharded(none).count() == 0
    assert sharding.with_shards(docs, 4).count() == len(TEXTS)


def test_rebalancing_moves_few_slots(spark):
    loads = spark.range(sharding.SLOTS).selectExpr("cast(id as int) virtual_slot", "100 + id % 7 as bytes", "1L as rows")
    old = sharding.place(loads.selectExpr("*", "cast(null as int) shard"), 10).persist()
    new = sharding.rebalance(old, loads, 11).withColumnRenamed("shard", "now")
    moved = old.join(new, "virtual_slot").filter("shard <> now")
    assert new.select("now").distinct().count() == 11
    assert moved.count() < sharding.SLOTS / 11 * 1.3


def test_mix_reaches_its_targets(docs, none):
    rows = mixing.mix(docs, carry=["doc_id", "source"]).select("doc.*", "size", "source_size", "target", "taken").toPandas()
    assert rows["size"].sum() == sum(len(_split(t)) for _, t in TEXTS)
    assert (rows["taken"] <= 2 * rows["size"]).all()
    by = rows.groupby("source", dropna=False).agg(target=("target", "first"), taken=("taken", "sum"), size=("size", "sum"))
    assert (abs(by["target"] - by["taken"]) <= 1).all() and (by["target"] <= 2 * by["size"] + 1e-6).all()
    assert math.isclose(by["target"].sum(), 1.5 * by["size"].sum())
    assert mixing.mixed_documents(docs).columns == docs.columns
    assert mixing.mix(none).count() == 0


def test_quality_separates_unseen_texts(spark, none):
    rng = random.Random(2)
    good = [" ".join(rng.choice(["river", "house", "walks", "green", "slowly", "the"]) for _ in range(60)) for _ in range(80)]
    bad = [" ".join(rng.choice(["$$$", "%%%x", "BUY!!", "&&&", "win###"]) for _ in range(60)) for _ in range(80)]
    model = quality.fit([t.encode() for t in good[:60] + bad[:60]], np.r_[np.ones(60), np.zeros(60)])
    rows = [(i, t, None, 0, "") for i, t in enumerate([*good[60:], *bad[60:], None, ""])]
    scores = {r["doc"]["doc_id"]: r["score"] for r in quality.score(spark.createDataFrame(rows, SCHEMA), model).collect()}
    assert min(scores[i] for i in range(20)) > 0.5 > max(scores[i] for i in range(20, 40))
    assert scores[40] == scores[41]
    assert quality.score(none, quality.fit([], np.array([]))).count() == 0


def test_chat_round_trip_and_events(spark):
    texts = ["</s>[INST] ok [/INST]", "<\\s>[\\\\INST]", "", None, "plain", "<\\/s>"]  # imitates the template
    rows = [(1, i, "assistant" if i % 2 else "user", t) for i, t in enumerate(texts)]
    got = chat.format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).first()
    assert got["turns_sha256"] == hashlib.sha256("".join(f"{r}\n{t or ''}\n" for _, _, r, t in rows).encode()).hexdigest()
    assert got["loss_sha256"] == hashlib.sha256("".join(t or "" for t in texts[1::2]).encode()).hexdigest()
    log = [(1, 0, 0, "message", "user", "helo"), (1, 0, 3, "edit", "user", "hello"), (1, 1, 1, "message", "assistant", None), (1, 1, 2, "delta", None, "bad"), (1, 1, 4, "regenerate", None, None), (1, 1, 5, "delta", None, "go"), (1, 1, 6, "delta", None, "od")]
    events = spark.createDataFrame(log, "conv_id long, turn long, seq int, kind string, role string, text string")
    assert [r["rendered"] for r in chat.render_log(events).orderBy("position").collect()] == ["<s>[INST]user[/INST]hello</s>", "<s>[INST]assistant[/INST]good</s>"]


def test_neighbours_equal_brute_force(spark):
    rng = np.random.default_rng(4)
    x = np.vstack([rng.normal(size=(700, 8)), np.tile(rng.normal(size=8), (60, 1))]).astype(np.float32)
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    odd = [(900, None), (920, []), (940, [0.0] * 8), (960, [float("nan")] * 8), (980, [1.0])]
    vectors = neighbours.usable(spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>"))
    found = neighbours.nearest(vectors, vectors.filter("vec_id % 20 = 0"), k=20, reach=1.0).toPandas()
    x = x.astype(float)
    assert set(found["query_id"]) == set(range(0, 760, 20))
    for query, part in found.groupby("query_id"):
        score = (x * x[query]).sum(axis=1)
        order = [i for i in np.lexsort((np.arange(len(x)), -score)) if i != query][:20]
        assert part.sort_values("rank")["vec_id"].tolist() == order
    assert neighbours.nearest(vectors.limit(0), vectors.limit(0)).count() == 0


def test_smallest_ids_of_equal_neighbours_win(spark):
    """In each of 16 directions ten different vectors are nearest to the query, then 40 equal ones."""
    lengths = [3 + i / 10 for i in range(10)] + [2.0] * 40 + [0.5]
    ids = np.random.default_rng(7).permutation(16 * len(lengths)).reshape(16, -1)
    rows = [(int(i), (np.eye(16)[d] * n).tolist()) for d in range(16) for i, n in zip(ids[d], lengths, strict=True)]
    vectors = neighbours.usable(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    queries = vectors.filter(F.col("vec_id").isin(ids[:, -1].tolist()))
    found = neighbours.nearest(vectors, queries, k=20, reach=1.0).toPandas()
    for own in ids:
        part = found[found["query_id"] == own[-1]].sort_values("rank")
        assert part["vec_id"].tolist() == [*own[9::-1], *sorted(own[10:50])[:10]]
