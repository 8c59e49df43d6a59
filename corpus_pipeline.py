"""Turn raw documents into training sequences: five stages, each stored before the next reads it.

``STAGES`` lists (name, function); a function takes (spark, docs, sf_dir) and returns the
documents that it keeps, with their columns.  The last one returns piece ids instead.
Every stage limits how much text the session sends to Python workers at a time.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callscope.llm.mixing import mix_sources
from callscope.llm.personal_data import mask_spans, train_classifier
from callscope.llm.pieces import encode_texts, model_bytes
from callscope.llm.quality_rules import judge_texts
from callscope.llm.set_join import link_similar_sets
from callscope.operators.joins import with_possible_membership
from callscope.session import fresh_scratch_path, limit_batches, materialize


def drop_poor_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the count rules and look like their language."""
    limit_batches(spark)
    return judge_texts(docs).where("kept").select("row.*")


def _rows(docs: DataFrame) -> DataFrame:
    """Each document as one column ``row``, so that no name of its columns can clash."""
    return docs.select(F.struct("*").alias("row"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document, the one with the smallest doc_id, of each group of near copies.

    Of rows that repeat both doc_id and text, as when a document was loaded twice, one
    stays.  Texts are shuffled only for a doc_id that repeats or goes, and for the few
    others that its hash could stand for.
    """
    limit_batches(spark)
    open_ids = (link_similar_sets(docs).groupBy(F.col("doc_id").alias("open_id"))
                .agg(F.max(F.expr("component_id <=> doc_id")).alias("stays"), F.count("*").alias("rows"))
                .where("not stays or rows > 1").select("open_id", "stays"))
    open_ids = materialize(open_ids, fresh_scratch_path(spark, "open-documents"))
    rows = with_possible_membership(_rows(docs), open_ids, F.col("row.doc_id").cast("long"), "open", "open_id")
    checked = (rows.where("open").join(open_ids, F.col("row.doc_id").eqNullSafe(F.col("open_id")), "left")
               .where(F.coalesce("stays", F.lit(True))).select("row", "row.doc_id", "row.text"))
    return rows.where("not open").select("row").unionByName(checked.dropDuplicates(["doc_id", "text"]).select("row")).select("row.*")


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with every piece of personal data replaced by its kind."""
    limit_batches(spark)
    masked = mask_spans(F.col("text"), train_classifier(docs))
    return docs.withColumn("text", masked).withColumn("n_chars", F.length("text").cast("long"))


def take_source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the source mix takes them; rows with the same doc_id equally often."""
    limit_batches(spark)
    copies = (mix_sources(docs).groupBy("doc_id").agg(F.max("copies").alias("copies")).where("copies > 0")
              .select(F.col("doc_id").alias("taken_id"), F.expr("explode(sequence(1, copies))").alias("copy")))
    return _rows(docs).join(copies, F.col("row.doc_id").eqNullSafe(F.col("taken_id"))).select("row.*")


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Piece ids of every document."""
    limit_batches(spark)
    return encode_texts(docs, model_bytes()).select("doc_id", "ids")


STAGES = [
    ("quality rules", drop_poor_texts),
    ("near copies", drop_near_copies),
    ("personal data", mask_personal_data),
    ("source mix", take_source_mix),
    ("pieces", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs, root = spark.read.parquet(f"{sf_dir}/documents.parquet"), fresh_scratch_path(spark, "corpus")
    for place, (_, stage) in enumerate(STAGES):
        docs = materialize(stage(spark, docs, sf_dir), f"{root}/stage-{place}")
    return docs
