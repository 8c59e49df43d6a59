"""Find benchmark passages in training texts, and take out the words or texts that hold them.

All runs of ten words of the benchmark's items form a hash table that every task holds.
Texts stream past it: each run of their words is looked up by its hash and, where one is
found, compared word by word.  Everything stays in built-in functions.
"""

from __future__ import annotations

from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from callscope.session import fresh_scratch_path, materialize

WINDOW_WORDS = 10
#: Runs broadcast at once, some 100 bytes each; a larger benchmark is looked up in several blocks.
BLOCK_RUNS = 500_000
#: ASCII characters that separate words: all but letters and digits.
BETWEEN = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"


def normal_words(text: str | Column) -> Column:
    """Words of a text with A-Z lower-cased; none for a null."""
    words = F.regexp_extract_all(F.translate(text, ascii_uppercase, ascii_lowercase), F.lit(f"[^{BETWEEN}]+"), F.lit(0))
    return F.coalesce(words, F.array().cast("array<string>"))


def item_runs(items: DataFrame, window: int) -> DataFrame:
    """Distinct (run, item): every run of ``window`` words, or all words of a shorter item."""
    words = items.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"),
                         normal_words("text").alias("words")).where(F.size("words") > 0)
    length = F.least(F.size("words"), F.lit(window))
    runs = F.transform(F.sequence(F.lit(1), F.size("words") - length + 1), lambda at: F.slice("words", at, length))
    return (words.select("item", F.explode(runs).alias("run")).distinct()
            .select("item", "run", F.size("run").alias("run_length"), F.xxhash64("run").alias("run_hash")))


def _text_runs(length: int) -> Column:
    """Place, length and hash of each run of ``length`` words."""
    places = F.sequence(F.lit(1), F.size("words") - F.lit(length - 1))
    return F.when(F.size("words") >= length, F.transform(places, lambda at: F.struct(
        at.alias("at"), F.lit(length).alias("length"), F.xxhash64(F.slice("words", at, length)).alias("hash"))))


def find_items(docs: DataFrame, items: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Words of each text that lie in a run of ``window`` words of a benchmark item.

    ``docs`` has doc_id and text, ``items`` item_id and text; further columns are ignored.
    Returns per row of ``docs``: doc_id, text_key (hash of the text), n_words, hit_words
    (places from 1, unordered), items (ids as text, unordered).  An item with fewer words
    is one run; one without words, or a null text, matches nothing; an item without an id
    is called ''.  Repeated rows give repeated results, repeated items count once.
    """
    spark = docs.sparkSession
    runs = materialize(item_runs(items, window), fresh_scratch_path(spark, "benchmark-runs"))
    lengths = sorted(row.run_length for row in runs.select("run_length").distinct().collect())  # at most `window`
    blocks = 1 + runs.count() // BLOCK_RUNS
    # One more row for each text, at place 0, keeps texts without a match.
    whole = F.array(F.struct(F.lit(0).alias("at"), F.lit(0).alias("length"), F.lit(0).cast("long").alias("hash")))
    texts = (docs.select("doc_id", F.xxhash64("text").alias("text_key"), normal_words("text").alias("words"))
             .select("*", F.size("words").alias("n_words"), F.explode(F.concat(whole, *[
                 F.coalesce(_text_runs(n), F.slice(whole, 1, 0)) for n in lengths])).alias("here"))
             .select("doc_id", "text_key", "n_words", "words", "here.*"))

    def matches(block: int) -> DataFrame:
        table = F.broadcast(runs.where(F.pmod(F.xxhash64("run_hash", "item"), F.lit(blocks)) == block))
        same = F.col("run").isNotNull() & (F.col("run") == F.slice("words", F.greatest("at", F.lit(1)), F.col("length")))
        first = F.lit(block == 0) & (F.col("at") == 0)
        return (texts.join(table, (F.col("hash") == F.col("run_hash")) & (F.col("length") == F.col("run_length")), "left")
                .where(first | same).select("doc_id", "text_key", "n_words", "at", "length", "item"))

    found = (reduce(DataFrame.unionAll, map(matches, range(blocks))).groupBy("doc_id", "text_key").agg(
        F.max("n_words").alias("n_words"), F.count_if(F.col("at") == 0).alias("copies"),
        F.collect_set(F.when(F.col("at") > 0, F.struct("at", "length"))).alias("runs"), F.collect_set("item").alias("items")))
    covered = F.flatten(F.transform("runs", lambda run: F.sequence(run.at, run.at + run.length - 1)))
    return (found.select("doc_id", "text_key", "n_words", F.array_distinct(covered).alias("hit_words"), "items",
                         F.explode(F.sequence(F.lit(1).cast("long"), "copies")).alias("copy")).drop("copy"))


def remove_items(docs: DataFrame, items: DataFrame, window: int = WINDOW_WORDS, whole_texts: bool = False) -> DataFrame:
    """``docs`` without the words that ``find_items`` finds, each with what separates it
    from the next word, or without the texts that hold any.  Other rows and all columns
    stay as they are."""
    hits = (find_items(docs, items, window).where(F.size("hit_words") > 0)
            .select(F.col("doc_id").alias("hit_id"), "text_key", "hit_words").dropDuplicates(["hit_id", "text_key"]))
    rows = docs.select(F.struct("*").alias("row"))
    same = F.col("row.doc_id").eqNullSafe(F.col("hit_id")) & (F.xxhash64("row.text") == F.col("text_key"))
    if whole_texts:
        return rows.join(hits, same, "left_anti").select("row.*")
    text = F.col("row.text")
    pieces = F.regexp_extract_all(text, F.lit(f"[^{BETWEEN}]+[{BETWEEN}]*"), F.lit(0))
    kept = F.array_except(F.sequence(F.lit(1), F.size(pieces)), "hit_words")
    cleaned = F.concat(F.regexp_extract(text, f"^[{BETWEEN}]*", 0),
                       F.array_join(F.transform(kept, lambda place: F.element_at(pieces, place)), ""))
    changed = F.when(F.col("hit_words").isNull(), text).otherwise(cleaned)
    return rows.join(hits, same, "left").select(F.col("row").withField("text", changed).alias("row")).select("row.*")


def benchmark_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: its words, how many stand in benchmark passages, and the items these belong to."""
    docs, items = (spark.read.parquet(f"{sf_dir}/{name}.parquet") for name in ("documents", "benchmark"))
    hits = F.size("hit_words").cast("long")
    return find_items(docs, items).select(
        "doc_id", F.col("n_words").cast("long").alias("n_words"), hits.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.sort_array("items"), ","), 256).alias("items_sha256"), (hits > 0).alias("contaminated"))
