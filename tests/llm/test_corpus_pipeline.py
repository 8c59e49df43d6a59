import re

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from callscope.llm.pieces import PieceModel, model_bytes

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def test_stages_over_the_whole_table(spark, sf_dir):
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    counts, columns = [docs.count()], docs.columns
    stored = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, sf_dir)
        stored[name] = docs = spark.createDataFrame(docs.collect(), docs.schema)
        counts.append(docs.count())
        if name != "pieces":
            assert docs.columns == columns
    assert counts[0] > counts[1] > counts[2] == counts[3] and counts[4] == counts[5] > 0
    masked = stored["personal data"].collect()
    assert not any(re.search(r"@mail\d", r.text) for r in masked) and any("<email>" in r.text for r in masked)
    assert all(r.n_chars == len(r.text) for r in masked)
    model, texts = PieceModel(model_bytes()), {r.doc_id: r.text for r in stored["source mix"].collect()}
    assert all(model.decode(r.ids) == texts[r.doc_id] for r in docs.collect())


def test_run_over_odd_rows_and_no_rows(spark, tmp_path):
    good = " ".join(f"the word{i} and of it" for i in range(40)) + "."
    rows = [(None, None, None, None, None), (1, "", "en", "a", 0), (2, good, "en", None, 1), (3, good, None, "a", 1), (3, good, None, "a", 1),
            (None, good + " more", "en", "b", 1), (5, good.upper()[::-1], "en", "b", 1)]
    for name, own in (("some", rows), ("none", [])):
        spark.createDataFrame(own, COLUMNS).write.parquet(f"{tmp_path}/{name}/documents.parquet")
        result = corpus_pipeline.run(spark, f"{tmp_path}/{name}")
        assert result.columns == ["doc_id", "ids"] and (result.count() > 0) == bool(own)


def test_a_document_loaded_twice_stays_once_and_column_names_do_not_clash(spark, sf_dir):
    text = " ".join(f"word{i}" for i in range(50))
    rows = [(1, text), (1, text), (1, text), (1, text + " more"), (2, text), (None, "null id"), (None, "null id"), (4, "alone"), (5, None), (5, None)]
    schema = "doc_id long, text string, lang string, source string, n_chars long, kept_id int, taken_id int, copy int, row int, digest int"
    docs = spark.createDataFrame([(*r, "en", "a", len(r[1] or ""), 1, 2, 3, 4, 5) for r in rows], schema)
    kept = corpus_pipeline.drop_near_copies(spark, docs, sf_dir)
    assert kept.columns == docs.columns
    assert sorted(map(repr, (tuple(r)[:2] for r in kept.collect()))) == sorted(map(repr, [(1, text), (1, text + " more"), (None, "null id"), (4, "alone"), (5, None)]))
    mixed = corpus_pipeline.take_source_mix(spark, kept, sf_dir)
    assert mixed.columns == docs.columns and {tuple(r)[5:] for r in mixed.collect()} == {(1, 2, 3, 4, 5)}


def test_documents_without_copies_stay_where_they_are(spark, sf_dir):
    words = "concat_ws(' ', transform(sequence(1, 30), x -> concat('w', 100 * (id div 20 * 20 + greatest(id % 20, 1)) + x)))"
    docs = spark.range(0, 4000, 1, 8).select(F.col("id").alias("doc_id"), F.expr(words).alias("text"), F.spark_partition_id().alias("part"))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as with more ids than Spark broadcasts
    try:
        kept = corpus_pipeline.drop_near_copies(spark, docs, sf_dir).withColumn("now", F.spark_partition_id()).collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert sorted(r.doc_id for r in kept) == [i for i in range(4000) if i % 20 != 1]
    assert sum(r.part == r.now for r in kept) > 0.8 * len(kept)


LIMIT = "spark.sql.execution.arrow.maxBytesPerBatch"


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_workers_get_a_few_megabytes_of_text_at_a_time(spark, sf_dir, name, stage):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.nbytes])], ["size"])

    docs = spark.range(0, 2000, 1, 1).selectExpr("id as doc_id", "repeat(concat('word', id, ' '), 1500) as text", "'en' as lang", "'a' as source", "0L as n_chars")
    spark.conf.unset(LIMIT)
    try:
        stage(spark, docs.limit(5), sf_dir)
        found = [r.size for r in docs.select("text").mapInArrow(sizes, "size long").collect()]
        assert sum(found) > 15e6 and max(found) < 5e6
        spark.conf.set(LIMIT, "1m")
        stage(spark, docs.limit(0), sf_dir)
        assert spark.conf.get(LIMIT) == "1m"
    finally:
        spark.conf.unset(LIMIT)
