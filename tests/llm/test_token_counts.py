import os

import tiktoken
from pyspark.sql import functions as F

from callscope.llm.token_counts import TokenRollup, load_encoding, token_count

SCHEMA = "source string, lang string, tokenizer string, tokens long, sign int, documents string"


def rows(rollup):
    return sorted(map(tuple, rollup.totals().collect()), key=str)


def test_changes_repeats_and_unfinished_batches(spark, tmp_path):
    rollup = TokenRollup(spark, str(tmp_path))
    assert rows(rollup) == []
    first = [("a", "en", "v1", 10, 1), ("a", "en", "v1", 5, 1), ("a", "en", "v1", 5, 1), (None, None, "v1", 7, 1),
             ("b", "en", "v1", 3, 1), ("b", "en", "v1", None, 1), ("b", "en", "v1", 9, None)]
    make = lambda changes: spark.createDataFrame([(*c, "x") for c in changes], SCHEMA)
    assert rollup.apply("2024-03-01/1", make(first)) and not rollup.apply("2024-03-01/1", make(first))
    # A removed document, a revised count and a group that ends up empty.
    second = [("a", "en", "v1", 5, -1), ("a", "en", "v1", 10, -1), ("a", "en", "v1", 12, 1), ("b", "en", "v1", 3, -1)]
    assert rollup.apply("2", make(second))
    expected = sorted([("a", "en", "v1", 2, 17), (None, None, "v1", 1, 7)], key=str)
    assert rows(rollup) == expected
    assert rollup.apply("3", make([("c", "en", "v1", 1, 1)]))
    os.remove(tmp_path / "batches" / "3" / "_SUCCESS")  # as if the write had stopped
    assert rows(rollup) == expected
    assert rollup.apply("3", make([("c", "en", "v1", 1, 1)])) and ("c", "en", "v1", 1, 1) in rows(rollup)
    assert rollup.apply("4", make(first).limit(0))


def test_counts_decode_to_their_text(spark):
    texts = [None, "", "  plain  text", "é日本 😀\n\n", "<|endoftext|>", "x" * 50_000]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    counts = [r[0] for r in docs.orderBy("doc_id").select(token_count(spark, F.col("text"))).collect()]
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), "rb") as file:
        encoding = load_encoding(file.read())
    assert isinstance(encoding, tiktoken.Encoding)
    for text, count in zip(texts, counts):
        ids = encoding.encode_ordinary(text or "")
        assert len(ids) == count and encoding.decode(ids) == (text or "")
