"""Link documents whose sets of word shingles are nearly equal, by a size-aware join.

Shingles that no other document holds can't be part of an overlap, so they are found first
and only their number is kept.  A document with too few others links with nothing.  Equal
sets count as one.  What remains is joined in two ways:

* small sets list all their subsets of the size that a link needs; two sets with a common
  subset are linked, with nothing left to verify;
* large sets enter the inverted lists of their rarest shingles, as many as a link can't
  avoid.  A list compares its members with its most typical one first.  Members that link
  with it are connected, so only the others are compared with the rest of the list, and of
  those only pairs that can still link: the first shingle that two sets share is the rarest,
  so they have no more in common than either holds from there on.  Members with equal
  numbers are checked as one, so that a template on many pages makes no pairs of pages.

The boundary is the largest size whose subsets cost no more rows than its list entries and
the shingles that a comparison reads.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callscope.llm.recurrence import pack_texts, with_recurrence
from callscope.llm.words import mix, shingles, split_words
from callscope.operators.graph import connected_components
from callscope.session import fresh_scratch_path, materialize, remove_own_folder


def least_overlap(a: int, b: int, percent: int) -> int:
    """Common members that sets of a and b members need: 100 * common >= percent * union."""
    return -(-percent * (a + b) // (100 + percent))


def partner_sizes(n: int, percent: int) -> range:
    return range(-(-percent * n // 100), 100 * n // percent + 1)


def small_set_limit(percent: int) -> int:
    """Largest size up to which listing subsets is the cheaper way."""
    n = 1
    while True:
        subsets = sum(comb(n, least_overlap(n, m, percent)) for m in partner_sizes(n, percent))
        if subsets > (n - -(-percent * n // 100) + 1) + n:
            return n - 1
        n += 1


def shared_shingle_sets(chunks: DataFrame, size: int, percent: int) -> DataFrame:
    """Per row: doc_id, n (distinct shingles), set_key (equal for equal sets), shared, spread.

    ``shared`` holds the hashes of shingles that other documents hold too, rarest first,
    and is null where they are too few for any link.  ``spread`` is the mean number of
    holders of a shingle, highest for the text that a group of copies has in common.
    """
    def hashes(texts: pa.Array) -> np.ndarray:
        return shingles(split_words(texts, fold_case=True), size)[0]

    def finish(ids: pa.Array, texts: pa.Array, holders: np.ndarray) -> pa.Table:
        found, owner = shingles(split_words(texts, fold_case=True), size)
        distinct, which = np.unique(found, return_inverse=True)
        order = np.lexsort((distinct, holders))
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        entries = np.unique(owner * max(len(distinct), 1) + place[which])
        owner, place = np.divmod(entries, max(len(distinct), 1))
        common = (holders[order] > 1) | (np.bincount(place, minlength=len(distinct)) > 1)
        first = np.searchsorted(owner, np.arange(len(texts) + 1))
        spread = np.bincount(owner, holders[order][place], len(texts)) / np.maximum(np.diff(first), 1)
        ranked, keys, shared = distinct[order], [], []
        for start, stop in zip(first[:-1].tolist(), first[1:].tolist()):
            own = ranked[place[start:stop]]
            keys.append(hashlib.blake2b(own.tobytes(), digest_size=16).digest() if len(own) else None)
            own = own[common[place[start:stop]]]
            shared.append(own.tobytes() if len(own) and 100 * len(own) >= percent * (stop - start) else None)
        return pa.table({"doc_id": ids, "n": pa.array(np.diff(first), pa.int64()),
                         "set_key": pa.array(keys, pa.binary()), "shared": pa.array(shared, pa.binary()), "spread": spread})

    return with_recurrence(chunks, hashes, finish,
                           "doc_id long, n long, set_key binary, shared binary, spread double")


def _keys(sets: DataFrame, percent: int) -> DataFrame:
    """(key, id, n, s, rest, spread, exact): subsets of small sets (exact) and list entries of large ones.

    ``rest`` counts the shared shingles of a set from the entry's on.
    """
    limit = small_set_limit(percent)

    def subsets(n: int, own: np.ndarray) -> Iterator[np.ndarray]:
        for m in partner_sizes(n, percent):
            need = least_overlap(n, m, percent)
            if min(n, m) <= limit and need <= len(own):
                picks = np.array(list(combinations(np.sort(own), need)), np.uint64)
                salt = np.uint64(min(n, m) * 1_000_003 + max(n, m))
                total = np.full(len(picks), salt, np.uint64)
                for column in picks.T:
                    total = mix(total * np.uint64(3) + column)
                # The lowest bit tells pairs of equal size, whose groups are linked as they are.
                yield total << np.uint64(1) | np.uint64(n == m)

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, rows, rest, exact = [], [], [], []
            for row, (n, shared) in enumerate(zip(batch.column("n").to_pylist(), batch.column("shared").to_pylist())):
                own = np.frombuffer(shared, np.uint64)
                found = list(subsets(n, own)) if n <= 100 * limit // percent else []
                prefix = own[:len(own) - -(-percent * n // 100) + 1] if n > limit else own[:0]
                keys += [*found, prefix]
                light = sum(map(len, found))
                rows.append(np.full(light + len(prefix), row))
                rest += [np.zeros(light, np.int64), len(own) - np.arange(len(prefix))]
                exact.append(np.arange(light + len(prefix)) < light)
            if not rows:
                continue
            at = pa.array(np.concatenate(rows))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(keys).view(np.int64)), batch.column("id").take(at), batch.column("n").take(at),
                 pa.array(np.array([len(x) // 8 for x in batch.column("shared").to_pylist()])).take(at),
                 pa.array(np.concatenate(rest)), batch.column("spread").take(at), pa.array(np.concatenate(exact))],
                ["key", "id", "n", "s", "rest", "spread", "exact"])

    return sets.select("id", "n", "shared", "spread").mapInArrow(
        emit, "key long, id long, n long, s long, rest long, spread double, exact boolean")


def _compared(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """(a, b, common, linked) for distinct pairs of set ids."""
    def overlap(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            common = [len(np.intersect1d(np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64), assume_unique=True))
                      for x, y in zip(batch.column("xa").to_pylist(), batch.column("xb").to_pylist())]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("a", "b", "na", "nb")), pa.array(common, pa.int64())],
                                             ["a", "b", "na", "nb", "common"])

    side = lambda k: sets.select(F.col("id").alias(k), F.col("n").alias(f"n{k}"), F.col("shared").alias(f"x{k}"))
    return (pairs.distinct().join(side("a"), "a").join(side("b"), "b")
            .mapInArrow(overlap, "a long, b long, na long, nb long, common long")
            .select("a", "b", "common", F.expr(f"100 * common >= {percent} * (na + nb - common)").alias("linked")))


def _open_pairs(members: DataFrame, percent: int) -> DataFrame:
    """(a, b): pairs of a group's members that may link, but for those that both link with its typical one."""
    numbers = ["n", "s", "common", "rest"]
    side = lambda k, rows: rows.select("b", *(F.col(c).alias(f"{c}{k}") for c in numbers)).distinct()
    # Two members have in common at most what both share with the typical one, and of the
    # rest no more than the smaller rest.
    most = F.expr("least(least(common1, common2) + least(s1 - common1, s2 - common2), rest1, rest2)")
    open_ = members.where("not near")
    passing = (side(1, open_).join(side(2, members), "b")
               .where(100 * most >= percent * (F.col("n1") + F.col("n2") - most)))
    named = lambda k, rows, name: rows.select("b", F.col("a").alias(name), *(F.col(c).alias(f"{c}{k}") for c in numbers))
    return (passing.join(named(1, open_, "x"), ["b", *(f"{c}1" for c in numbers)])
            .join(named(2, members, "y"), ["b", *(f"{c}2" for c in numbers)]).where("x != y")
            .select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")))


def link_similar_sets(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents connected by links of at least ``percent`` % shingle similarity.

    Takes rows (doc_id, text) and returns for each: doc_id, n_shingles, component_id, the
    smallest doc_id that links reach.  Words are lower-cased (A-Z) and a text with fewer
    than ``size`` words is a single shingle.  A null or empty text has none and is its own
    component.  Repeated rows are linked copies; a null doc_id names no component; further
    columns are ignored.
    """
    spark = docs.sparkSession
    root = fresh_scratch_path(spark, "set-join")
    rows = materialize(shared_shingle_sets(pack_texts(docs, f"{root}/texts"), size, percent), f"{root}/rows")
    remove_own_folder(spark, f"{root}/texts")
    kept = rows.where("shared is not null")
    sets = materialize(kept.groupBy("set_key").agg(F.min("doc_id").alias("doc_id"), F.first("n").alias("n"),
                                                   F.first("shared").alias("shared"),
                                                   F.max("spread").alias("spread"))
                       .withColumn("id", F.monotonically_increasing_id()), f"{root}/sets")
    keys = materialize(_keys(sets, percent), f"{root}/keys")

    subsets = keys.where("exact")
    groups = (subsets.groupBy("key").agg(F.min("id").alias("b"), F.min("n").alias("low"), F.max("n").alias("high"),
                                         F.count("*").alias("members"))
              .where("members > 1 and (low < high or key % 2 != 0)").select("key", "b"))
    sure = subsets.join(groups, "key").where("id != b").select(F.col("id").alias("a"), "b")

    entries = keys.where("not exact")
    typical = (entries.groupBy("key").agg(F.max(F.struct("spread", "id")).alias("p"),
                                          F.count("*").alias("members"))
               .where("members > 1").select("key", "p.id"))
    stars = entries.alias("x").join(typical.alias("y"), "key").select(
        F.col("x.id").alias("a"), F.col("y.id").alias("b"), "x.n", "x.s", "x.rest")
    tried = materialize(_compared(stars.where("a != b").select("a", "b"), sets, percent), f"{root}/stars")
    # Lists with the same typical member are one group from here on, so that no pair comes twice.
    members = materialize(stars.groupBy("a", "b", "n", "s").agg(F.max("rest").alias("rest")).join(tried, ["a", "b"], "left")
                          .select("a", "b", "n", "s", "rest", F.coalesce("common", "s").alias("common"),
                                  F.expr("a = b or linked").alias("near")), f"{root}/members")
    others = _open_pairs(members, percent)
    links = materialize(sure.union(tried.union(_compared(others, sets, percent)).where("linked").select("a", "b")).distinct(),
                        f"{root}/links")

    grouped = connected_components(links.union(links.select("b", "b")).toDF("id", "hub"), "id", "hub")
    smallest = (sets.join(grouped, "id").groupBy("component").agg(F.min("doc_id").alias("component_id")))
    named = (sets.select("set_key", "id", "doc_id").join(grouped, "id", "left").join(smallest, "component", "left")
             .select("set_key", F.coalesce("component_id", "doc_id").alias("component_id")))
    return rows.select("doc_id", "n", "set_key").join(named, "set_key", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))


def similar_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents that share 85 % of their four-word shingles."""
    return link_similar_sets(spark.read.parquet(f"{sf_dir}/documents.parquet"), size=4, percent=85)
