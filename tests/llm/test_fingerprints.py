from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from callscope.llm.fingerprints import BUCKETS, digests, fingerprint, likeness, triplet_buckets

TEXTS = [None, "", "a", "ab", "abc", "abcd" * 30, "é" * 9, "the quick brown fox " * 500, "x" * 300_000, "abc"]


def by_hand(text):
    data = (text or "").encode()
    counts = Counter(int(triplet_buckets(np.frombuffer(data[i:i + 3], np.uint8))[0]) for i in range(len(data) - 2))
    ranked = sorted(counts.get(k, 0) for k in range(BUCKETS))
    cuts = [ranked[BUCKETS * k // 4 - 1] for k in (1, 2, 3)]
    bits = "".join(format(sum(counts.get(k, 0) > cut for cut in cuts), "02b") for k in range(BUCKETS))
    return f"{round(8 * np.log2(1 + len(data))):02x}" + f"{int(bits, 2):0{BUCKETS // 2}x}"


def test_digests_match_a_plain_count():
    short = [t for t in TEXTS if len(t or "") < 20_000]
    assert digests(pa.array(short)) == [by_hand(t) for t in short]


def test_columns_over_odd_rows(spark):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, fingerprint string")
    rows = docs.select("doc_id", fingerprint(F.col("text")).alias("f")).orderBy("doc_id").collect()
    assert [r.f for r in rows] == digests(pa.array(TEXTS))
    assert rows[4].f == rows[9].f and rows[0].f == rows[1].f
    pairs = spark.createDataFrame([(rows[7].f, rows[7].f), (rows[7].f, rows[8].f), (None, rows[1].f)], "a string, b string")
    same, other, empty = [r[0] for r in pairs.select(likeness(F.col("a"), F.col("b"))).collect()]
    assert same == empty == 1 and 0 <= other < 1
    assert docs.limit(0).select(fingerprint(F.col("text"))).count() == 0


def test_a_copy_with_a_changed_half_is_nearer_than_another_text(spark, sf_dir):
    texts = [r.text for r in spark.read.parquet(f"{sf_dir}/documents.parquet").orderBy("doc_id").collect()]
    halves = spark.createDataFrame([(a, a[:len(a) - len(a) // 2] + b[:len(a) // 2], b)
                                    for a, b in zip(texts, texts[1:])], "a string, b string, c string")
    prints = halves.select(*(fingerprint(F.col(c)).alias(c) for c in "abc"))
    rows = prints.select(likeness(F.col("a"), F.col("b")).alias("x"), likeness(F.col("a"), F.col("c")).alias("y")).collect()
    assert sum(r.x > r.y for r in rows) > 0.98 * len(rows)
