import random
from collections import defaultdict

import pytest

from callscope.llm import mixing
from callscope.llm.mixing import flight, landing, mix_sources, mixed_documents


def targets_by_hand(sizes, weights, share, limit):
    names = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    target, open_, left = {}, set(names), share * sum(sizes.values())
    while open_:
        total = sum(weight[s] for s in open_)
        full = {s for s in open_ if left * weight[s] / total >= limit * sizes[s]}
        target |= {s: limit * sizes[s] if s in full else left * weight[s] / total for s in full or open_}
        if not full:
            break
        left -= sum(target[s] for s in full)
        open_ -= full
    return target


def check(rows, weights=(5, 2, 1), share=1.5, limit=2.0):
    sizes, taken, largest = defaultdict(int), defaultdict(int), defaultdict(int)
    for r in rows:
        sizes[r.source] += r.size
        taken[r.source] += r.size * r.copies
        largest[r.source] = max(largest[r.source], r.size)
        assert 0 <= r.copies <= limit
    target = targets_by_hand(sizes, weights, share, limit)
    for r in rows:
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(target[r.source])
    for s in sizes:
        assert abs(taken[s] - target[s]) <= 2 * largest[s]


def test_flight_keeps_both_totals():
    rng = random.Random(4)
    sizes = [rng.randrange(1, 900) for _ in range(500)]
    chances = [0.3] * 500
    flight(chances, sizes, rng)
    assert sum(0 < p < 1 for p in chances) <= 2
    assert sum(chances) == pytest.approx(150) and sum(p * s for p, s in zip(chances, sizes)) == pytest.approx(0.3 * sum(sizes))
    landing(chances, rng)
    assert set(chances) == {0, 1} and abs(sum(chances) - 150) <= 1


def test_chances_hold_on_average():
    times = [0] * 6
    for seed in range(4000):
        chances, rng = [0.2, 0.5, 0.7, 0.4, 0.9, 0.3], random.Random(seed)
        flight(chances, [3, 10, 2, 2, 50, 7], rng)
        landing(chances, rng)
        times = [n + p for n, p in zip(times, chances)]
    assert [n / 4000 for n in times] == pytest.approx([0.2, 0.5, 0.7, 0.4, 0.9, 0.3], abs=0.03)


def test_odd_rows_hot_source_and_several_levels(spark, monkeypatch):
    monkeypatch.setattr(mixing, "BLOCK_ROWS", 40)
    rng = random.Random(2)
    rows = [(i, rng.choice(["hot", "hot", "b", "é", "", None]), "w " * rng.randrange(30), 1) for i in range(900)]
    rows += [(None, "b", "x y", 1), (None, None, None, 1), (5, "empty", "", 1), *rows[:20]]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, size int")
    first = mix_sources(docs.repartition(7)).collect()
    assert len(first) == len(rows)
    check(first)
    assert sorted(map(str, first)) == sorted(map(str, mix_sources(docs.repartition(2)).collect()))
    assert mix_sources(docs.limit(0)).count() == 0


def test_whole_table(spark, sf_dir):
    check(mix_sources(spark.read.parquet(f"{sf_dir}/documents.parquet")).collect())
    assert mixed_documents(spark, sf_dir).where("taken > 2 * size").count() == 0
