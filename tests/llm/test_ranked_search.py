import math
import random
import re
from collections import Counter

from callscope.llm import ranked_search
from callscope.llm.ranked_search import benchmark_search, rank_texts

TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def terms_of(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), term) for term in re.findall(TERM, text or "")]


def by_hand(docs, items, top=10):
    texts = [(doc_id, Counter(terms_of(text))) for doc_id, text in docs]
    n_texts = sum(bool(terms) for _, terms in texts)
    total = sum(terms.total() for _, terms in texts)
    spread = Counter(term for _, terms in texts for term in terms)
    weight = {term: math.floor(1000 * math.log((2 * n_texts + 2) / (2 * n + 1))) for term, n in spread.items()}
    for item_id, text in dict.fromkeys(items):
        scored = []
        for doc_id, terms in texts:
            length = 25 + 75 * terms.total() * n_texts // max(total, 1)
            score = sum(weight[t] * (1_000_000_000 * terms[t] // (1000 * terms[t] + 8 * length)) for t in terms_of(text) if t in terms)
            if score > 0:
                scored.append((-score, doc_id is None, doc_id))
        for rank, (score, _, doc_id) in enumerate(sorted(scored)[:top], 1):
            yield item_id, rank, doc_id, -score


def frames(spark, docs, items):
    return (spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, score string").repartition(4),
            spark.createDataFrame([(*i, 1) for i in items], "item_id string, text string, query int"))


def small_tables():
    rng = random.Random(8)
    vocabulary = [f"{c}{i}" for c in ("a", "B", "é", "日") for i in range(40)]
    draw = lambda k: rng.choice([" ", "-", ", "]).join(rng.choices(vocabulary, [1 / (i + 1) for i in range(160)], k=k))
    docs = [(i, draw(rng.choice([0, 3, 20, 60]))) for i in range(400)]
    docs += [(500, None), (501, ""), (502, "?!"), (None, docs[7][1]), (503, "a0 " * 3000)] + docs[:20]
    items = [(f"i{i}", draw(rng.choice([1, 5, 30]))) for i in range(30)] + [("long", " ".join(vocabulary))]
    return docs, items + [("i0", "B3"), ("none", None), ("empty", "."), ("absent", "zzz"), (None, "a1 b1"), items[3]]


def test_matches_scoring_every_pair(spark, monkeypatch):
    docs, items = small_tables()
    for top, terms in ((10, 500_000), (3, 40)):
        monkeypatch.setattr(ranked_search, "TURN_TERMS", terms)
        assert Counter(map(tuple, rank_texts(*frames(spark, docs, items), top).collect())) == Counter(by_hand(docs, items, top))


def test_groups_are_left_out_only_below_the_best_texts(spark):
    docs = [(i, "rare common") if i % 50 == 0 else (i, "common filler") for i in range(1000)] + [(2000, "filler")]
    assert [r.doc_id for r in rank_texts(*frames(spark, docs, [("q", "common rare")])).orderBy("rank").collect()] == list(range(0, 500, 50))


def test_whole_table_and_no_rows(spark, sf_dir):
    docs, items = (spark.read.parquet(f"{sf_dir}/{name}.parquet") for name in ("documents", "benchmark"))
    texts = [[tuple(r) for r in df.select(df.columns[0], "text").collect()] for df in (docs, items)]
    assert Counter(map(tuple, benchmark_search(spark, sf_dir).collect())) == Counter(by_hand(*texts))
    assert rank_texts(docs.limit(0), items).count() == rank_texts(docs, items.limit(0)).count() == 0
