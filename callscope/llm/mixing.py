"""Mix sources to target weights by balanced sampling with the cube method.

Every document of a source has the same expected number of copies, target over size.  The
whole part is taken for certain; the fraction is an inclusion probability.  The flight phase
moves three probabilities at a time along the direction that keeps both their sum and their
summed sizes, until one of them is 0 or 1, so the source's document and word totals stay
exact.  A block of documents ends with two open probabilities at most.  Open ones of all
blocks meet in new blocks until a source has one left, whose last two are settled by the
landing phase.  Blocks are dealt by hash, so a source may hold any share of all rows.
"""

from __future__ import annotations

import random
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from callscope.llm.words import split_words, text_slices
from callscope.session import fresh_scratch_path, materialize

BLOCK_ROWS = 10_000
CLOSED = 1e-9


@F.arrow_udf(LongType())
def _word_counts(texts: pa.Array) -> pa.Array:
    parts = text_slices(pa.RecordBatch.from_arrays([texts], ["text"]), "text")
    return pa.array([n for part in parts for n in split_words(part.column("text")).counts().tolist()], pa.int64())


def word_count(text: Column) -> Column:
    return _word_counts(F.coalesce(text.cast("string"), F.lit("")))


def source_targets(sizes: DataFrame, weights: Sequence[int], share: float, limit: float) -> DataFrame:
    """(source, source_size, target) from (source, size) rows.

    Sources in code point order, null last, weigh ``weights`` in turn and share ``share`` of
    all words.  A target stops at ``limit`` times its source's size; what is left over goes
    to the others by weight.  The windows see one row per source.
    """
    by_name, by_room = Window.orderBy(F.asc_nulls_last("source")), Window.orderBy("room", "place")
    everything, before = Window.partitionBy(), by_room.rowsBetween(Window.unboundedPreceding, -1)
    rows = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
            .withColumn("place", F.row_number().over(by_name) - 1)
            .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (F.col("place") % len(weights) + 1).cast("int")))
            .withColumn("most", limit * F.col("source_size")).withColumn("room", F.col("most") / F.col("weight")))
    # In order of room, a source is full if its fair part of what the fuller ones left exceeds it.
    rows = rows.withColumn("fair", (share * F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(before), F.lit(0)))
                           / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0))))
    open_ = F.when(F.col("room") > F.col("fair"), F.struct("room", "place", "fair"))
    return rows.select("source", "source_size", F.least(
        "most", F.coalesce(F.col("weight") * F.min(open_).over(everything)["fair"], "most")).alias("target"))


def flight(chances: list[float], sizes: list[int], rng: random.Random) -> None:
    """Settle all chances but two at most, keeping their sum and their sum times size."""
    held: list[int] = []
    for new in range(len(chances)):
        if not CLOSED < chances[new] < 1 - CLOSED:
            chances[new] = round(chances[new])
            continue
        held.append(new)
        if len(held) == 3:
            a, b, c = (sizes[i] for i in held)
            _move(chances, held, (c - b, a - c, b - a) if not a == b == c else (1, -1, 0), rng)


def landing(chances: list[float], rng: random.Random) -> None:
    """Settle the last chances: first keeping their sum, then by the draw of a single one."""
    held = [i for i, p in enumerate(chances) if 0 < p < 1]
    while len(held) > 1:
        _move(chances, held, (1, -1, *[0] * (len(held) - 2)), rng)
    for i in held:
        chances[i] = int(rng.random() < chances[i])


def _move(chances: list[float], held: list[int], along: tuple[int, ...], rng: random.Random) -> None:
    """Go as far as possible one way or the other, with odds that keep every chance on average."""
    ahead = min(((1 - chances[i]) / u if u > 0 else chances[i] / -u) for i, u in zip(held, along) if u)
    back = min((chances[i] / u if u > 0 else (1 - chances[i]) / -u) for i, u in zip(held, along) if u)
    step = ahead if rng.random() * (ahead + back) < back else -back
    for i, u in zip(held, along):
        chances[i] += step * u
        if not CLOSED < chances[i] < 1 - CLOSED:
            chances[i] = round(chances[i])
    held[:] = [i for i in held if 0 < chances[i] < 1]


def mix_sources(docs: DataFrame, weights: Sequence[int] = (5, 2, 1), share: float = 1.5, limit: float = 2.0,
                seed: int = 0) -> DataFrame:
    """How often the mix takes each document.

    Takes rows (doc_id, source, text) and returns for each: doc_id, size (words), source,
    source_size, target, copies (0 up to ``limit`` rounded up).  The same rows and seed give
    the same copies.  A null source is a source; a null text has no words; repeated rows are
    separate documents; further columns are ignored.
    """
    spark = docs.sparkSession
    root = fresh_scratch_path(spark, "mix")
    sizes = materialize(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), f"{root}/sizes")
    targets = materialize(source_targets(sizes, weights, share, limit), f"{root}/targets")
    wanted = F.coalesce(F.col("target") / F.nullif("source_size", F.lit(0)), F.lit(0.0))
    open_ = (sizes.alias("d").join(targets.alias("t"), F.col("d.source").eqNullSafe(F.col("t.source")))
             .select("doc_id", "d.source", "size", "source_size", "target", F.floor(wanted + CLOSED).alias("whole"))
             .withColumn("chance", F.greatest(F.lit(0.0), wanted - F.col("whole"))))
    schema, settled, level = open_.schema, [], 0
    while True:
        counts = open_.groupBy("source").agg(F.ceil(F.count("*") / BLOCK_ROWS).alias("blocks"))
        last = (counts.agg(F.max("blocks")).first()[0] or 1) == 1

        def settle(rows: pa.Table) -> pa.Table:
            rows = rows.sort_by([("doc_id", "ascending"), ("size", "ascending")])
            chances, sizes = rows.column("chance").to_pylist(), rows.column("size").to_pylist()
            rng = random.Random(f"{seed} {level} {rows.column('source')[0]} {rows.column('block')[0]}")
            flight(chances, sizes, rng)
            if rows.column("blocks")[0].as_py() == 1:
                landing(chances, rng)
            return rows.select(schema.names[:-1]).append_column("chance", pa.array(chances, pa.float64()))

        dealt = (open_.alias("o").join(counts.alias("c"), F.col("o.source").eqNullSafe(F.col("c.source")))
                 .select("o.*", "blocks", F.expr(f"pmod(xxhash64(doc_id, size, {seed + level}), blocks)").alias("block")))
        done = materialize(dealt.groupBy("source", "block").applyInArrow(settle, schema), f"{root}/level-{level}")
        settled.append(done.where("chance in (0, 1)"))
        if last:
            break
        open_, level = done.where("chance not in (0, 1)"), level + 1
    result = settled[0]
    for more in settled[1:]:
        result = result.union(more)
    return result.select("doc_id", "size", "source", "source_size", "target", (F.col("whole") + F.col("chance")).cast("long").alias("copies"))


def mixed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words that the mix takes of every document."""
    mix = mix_sources(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return mix.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
