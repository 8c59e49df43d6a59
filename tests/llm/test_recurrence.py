from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from callscope.llm import recurrence as r
from callscope.llm.words import split_words
from callscope.session import fresh_scratch_path


@pytest.mark.parametrize("range_text, most_parts", [(1 << 24, 2048), (2000, 2048), (2000, 8), (300, 16)])
def test_holders_are_the_same_however_hashes_are_dealt(spark, range_text, most_parts):
    rng = np.random.default_rng(3)
    texts = ["everywhere " + " ".join(f"w{i}" for i in rng.zipf(1.3, 40) % 500) for _ in range(90)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(70, "doc_id")
    chunks = r.pack_texts(docs, fresh_scratch_path(spark, "recurrence-test"))

    def hashes(texts: pa.Array) -> np.ndarray:
        return split_words(texts).hashes()

    def finish(ids: pa.Array, texts: pa.Array, holders: np.ndarray) -> pa.Table:
        words = split_words(texts)
        _, which = np.unique(words.hashes(), return_inverse=True)
        return pa.table({"ids": pa.array([ids.to_pylist()], pa.list_(pa.int64())),
                         "holders": pa.array([holders[which].tolist()], pa.list_(pa.int64()))})

    rows = r.with_recurrence(chunks, hashes, finish, "ids array<long>, holders array<long>", range_text, most_parts).collect()
    assert sorted(i for row in rows for i in row.ids) == list(range(len(texts)))
    words = [[w for i in row.ids for w in texts[i].split()] for row in rows]
    seen = Counter(w for own in words for w in set(own))
    rounded = {n: max(x for x in r.HOLDERS.tolist() if x <= n) for n in set(seen.values())}
    assert len(rows) > 40
    for own, row in zip(words, rows):
        assert row.holders == [rounded[seen[w]] for w in own]


def test_rows_per_chunk_do_not_grow_with_the_number_of_ranges():
    ordered = np.unique(np.random.default_rng(1).integers(0, 2**64, 45_000, dtype=np.uint64))
    assert len(r.cut(ordered, 0, 2**64 // r.MOST_PARTS + 1, r.MOST_PARTS)) <= r.MOST_PARTS
    high = r.cut(ordered, 2**63, 2**60 + 1, 8)  # the last border lies past the largest hash
    assert sum(x.stop - x.start for _, x in high) == len(ordered)
