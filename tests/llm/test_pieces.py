import random

import pytest
from sentencepiece import SentencePieceProcessor

from callscope.llm.pieces import PieceModel, document_pieces, encode_texts, model_bytes


@pytest.fixture(scope="module")
def model():
    return PieceModel(model_bytes())


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_proto=model_bytes())


def test_ids_equal_the_library_on_mixed_texts(model, library):
    rng = random.Random(1)
    parts = [" ", "  ", "   ", "a", "b", "the", "ing", "é", "日", "\n", "\x00", "😀", "aaa", "==", "--", "00", '"', "▁", "…", "http"]
    for _ in range(3000):
        text = "".join(rng.choice(parts) for _ in range(rng.randrange(25)))
        assert model.encode(text) == library.encode(text)
        assert model.decode(model.encode(text)) == text.replace("▁", " ")


def test_long_runs_without_a_space_are_committed_in_parts(model, library):
    for text in ("aab==" * 20_000, "x" * 5_000, " " * 3_000, "日本" * 2_000, "😀" * 500):
        assert model.encode(text) == library.encode(text)


def test_odd_rows(spark, library):
    texts = [None, "", " ", "two words", "two words", "long word " * 50_000]
    docs = spark.createDataFrame([(i if i else None, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, ids string")
    rows = sorted(encode_texts(docs, model_bytes()).collect(), key=lambda r: r.doc_id or 0)
    assert [r.ids for r in rows] == library.encode([t or "" for t in texts]) and all(r.round_trip for r in rows)
    assert encode_texts(docs.limit(0), model_bytes()).count() == 0


def test_whole_table(spark, sf_dir, library):
    rows = document_pieces(spark, sf_dir).join(spark.read.parquet(f"{sf_dir}/documents.parquet"), "doc_id").collect()
    assert [r.ids for r in rows] == library.encode([r.text for r in rows])
    assert all(r.round_trip and r.n_ids == len(r.ids) for r in rows)
