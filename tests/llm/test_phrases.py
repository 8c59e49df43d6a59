import hashlib
import random
import re
from collections import Counter

from callscope.llm import phrases
from callscope.llm.phrases import remove_repeated_passages


def by_hand(rows, size):
    words = [re.findall(r"[^\x20\x09-\x0D]+", text or "") for _, text in rows]
    seen = Counter(tuple(w[i:i + size]) for w in words for i in range(len(w) - size + 1))
    result = []
    for (doc_id, _), w in zip(rows, words):
        gone = {j for i in range(len(w) - size + 1) if seen[tuple(w[i:i + size])] > 1 for j in range(i, i + size)}
        result.append((doc_id, len(w), len(gone), " ".join(x for j, x in enumerate(w) if j not in gone)))
    return result


def test_matches_a_count_of_all_windows(spark):
    rng = random.Random(5)
    vocabulary = ["a", "b", "ab", "é", "日本", "x y", " ", "word"]
    passage = [rng.choice(vocabulary) for _ in range(12)]
    rows = [(1, None), (2, ""), (3, " \n"), (4, "a b"), (5, " ".join(["a"] * 40)), (None, "a b c")]
    for i in range(40):
        body = [rng.choice(vocabulary) + str(rng.randrange(30)) for _ in range(rng.randrange(60))]
        cut = rng.randrange(len(body) + 1)
        part = passage[rng.randrange(4):] if i % 2 else []
        rows.append((10 + i, rng.choice([" ", "\t", "\n\n"]).join(body[:cut] + part + body[cut:])))
    rows += rows[-3:]
    docs = spark.createDataFrame([(*r, "extra", 7) for r in rows], "doc_id long, text string, chunk string, n_words int").repartition(3)
    for size in (1, 5, 8):
        actual = Counter(map(tuple, remove_repeated_passages(docs, size).collect()))
        assert actual == Counter(by_hand(rows, size))


def test_whole_table_and_no_rows(spark, sf_dir):
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    rows = [(r.doc_id, r.text) for r in docs.select("doc_id", "text").collect()]
    expected = {(i, n, gone, hashlib.sha256(kept.encode()).hexdigest()) for i, n, gone, kept in by_hand(rows, 35)}
    assert set(map(tuple, phrases.repeated_passages(spark, sf_dir).collect())) == expected
    assert remove_repeated_passages(docs.limit(0)).count() == 0
