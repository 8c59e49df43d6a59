import hashlib
import random
import re
from collections import Counter

from callscope.llm import benchmark_overlap
from callscope.llm.benchmark_overlap import find_items, remove_items

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words_of(text):
    return re.findall(WORD, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def by_hand(docs, items, size):
    """(doc_id, number of words, places of hit words, ids of items) for every document."""
    runs = {}
    for item_id, text in items:
        words = words_of(text)
        length = min(len(words), size)
        for i in range(len(words) - length + 1 if words else 0):
            runs.setdefault(tuple(words[i:i + length]), set()).add("" if item_id is None else str(item_id))
    for doc_id, text in docs:
        words, hit, held = words_of(text), set(), set()
        for length in {len(run) for run in runs}:
            for i in range(len(words) - length + 1):
                if owners := runs.get(tuple(words[i:i + length])):
                    hit |= set(range(i + 1, i + length + 1))
                    held |= owners
        yield doc_id, len(words), tuple(sorted(hit)), tuple(sorted(held))


def small_tables(spark):
    rng = random.Random(3)
    vocabulary = ["a", "B", "ab", "é", "É", "日本", "x1", "word"]
    items = [(i, " ".join(rng.choices(vocabulary, k=rng.choice([2, 6, 7, 12])))) for i in range(8)]
    items += [(7, items[1][1]), (9, None), (10, ""), (11, "..."), (None, "once upon a time there was"), items[0]]
    docs = [(1, None), (2, ""), (3, " -- "), (4, "a b"), (None, "Once upon a time, there was"), (5, " ".join(["a"] * 300))]
    for i in range(60):
        body = rng.choices(vocabulary, k=rng.randrange(40))
        cut = rng.randrange(len(body) + 1)
        part = rng.choice(items)[1] or ""
        docs.append((10 + i, rng.choice([" ", "-", "\n\n"]).join(body[:cut] + part.upper().split() * (i % 2) + body[cut:])))
    docs += docs[-3:] + [(1, "another text under the same id")]
    return docs, items


def frames(spark, docs, items):
    return (spark.createDataFrame([(*d, "x", 1) for d in docs], "doc_id long, text string, words string, at int").repartition(3),
            spark.createDataFrame([(*i, "x") for i in items], "item_id long, text string, run string"))


def test_matches_a_search_by_hand(spark, monkeypatch):
    docs, items = small_tables(spark)
    for size, block in ((6, 500_000), (1, 500_000), (6, 10)):
        monkeypatch.setattr(benchmark_overlap, "BLOCK_RUNS", block)
        found = find_items(*frames(spark, docs, items), size).collect()
        rows = Counter((r.doc_id, r.n_words, tuple(sorted(r.hit_words)), tuple(sorted(r["items"]))) for r in found)
        assert rows == Counter(by_hand(docs, items, size))


def test_hit_words_or_texts_go_and_the_rest_stays(spark):
    docs, items = small_tables(spark)
    table, benchmark = frames(spark, docs, items)
    cleaned = remove_items(table, benchmark, 6)
    assert cleaned.columns == table.columns and cleaned.count() == len(docs)
    expected = Counter()
    for (doc_id, text), (_, n, hit, _) in zip(docs, by_hand(docs, items, 6)):
        expected[doc_id, tuple(w for i, w in enumerate(words_of(text), 1) if i not in hit)] += 1
    assert Counter((r.doc_id, tuple(words_of(r.text))) for r in cleaned.collect()) == expected
    clean = Counter(d for d, (_, _, hit, _) in zip(docs, by_hand(docs, items, 6)) if not hit)
    assert Counter((r.doc_id, r.text) for r in remove_items(table, benchmark, 6, whole_texts=True).collect()) == clean
    assert remove_items(*frames(spark, [(1, "(so) it is: one, two three! four")], [(1, "ONE two")]), 6).first().text == "(so) it is: three! four"


def test_whole_table_and_no_rows(spark, sf_dir):
    docs, items = (spark.read.parquet(f"{sf_dir}/{name}.parquet") for name in ("documents", "benchmark"))
    texts = [[tuple(r) for r in df.select(df.columns[0], "text").collect()] for df in (docs, items)]
    expected = {(doc_id, n, len(hit), len(held), hashlib.sha256(",".join(held).encode()).hexdigest(), bool(hit))
                for doc_id, n, hit, held in by_hand(*texts, 10)}
    assert set(map(tuple, benchmark_overlap.benchmark_overlap(spark, sf_dir).collect())) == expected
    assert find_items(docs.limit(0), items).count() == 0
    assert find_items(docs, items.limit(0)).where("size(hit_words) > 0").count() == 0
