"""Rank the texts of a corpus for each query by the weight of the terms that they share.

Texts are packed into blocks of postings first, of the queries' terms only.  Within a
block, one bit for each term of a query marks the texts that hold it, and texts with equal
bits form a group.  A group's bits bound the score of all its texts, so groups are scored
from the highest bound down until none can reach the best texts found so far.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import reduce
from math import floor, log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from callscope.llm.words import Words, buffer_of, split_words, text_slices
from callscope.session import fresh_scratch_path, materialize

TOP = 10
#: Query terms that the tasks hold at once, some 50 bytes each; more queries are taken in turns.
TURN_TERMS = 500_000
NO_ID = 2**63 - 1

_TERM_BYTES = np.full(256, 0x20, np.uint8)
for _first, _last, _shift in ((0x30, 0x39, 0), (0x41, 0x5A, 32), (0x61, 0x7A, 0), (0x80, 0xFF, 0)):
    _TERM_BYTES[_first:_last + 1] = np.arange(_first, _last + 1) + _shift

BLOCK = "ids array<long>, sizes array<long>, terms array<int>, holders array<int>, docs array<int>, times array<int>"


def split_terms(texts: pa.Array) -> Words:
    """Terms of every text: runs of ASCII letters and digits, A-Z lower-cased, and of all
    characters beyond ASCII."""
    data, offsets = buffer_of(texts)
    plain = pa.Array.from_buffers(pa.large_string(), len(texts), [None, pa.py_buffer(offsets), pa.py_buffer(_TERM_BYTES[data])])
    return split_words(plain)


def query_terms(queries: DataFrame) -> DataFrame:
    """Distinct queries (item_id, text) that have terms: item_id, hashes of the distinct
    terms and how often each occurs."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            terms = split_terms(batch.column("text"))
            hashes = terms.hashes().view(np.int64)
            own = [np.unique(hashes[a:b], return_counts=True) for a, b in zip(terms.first[:-1], terms.first[1:])]
            yield pa.RecordBatch.from_pydict({"item_id": batch.column("item_id"), "terms": pa.array([t for t, _ in own], pa.list_(pa.int64())),
                                              "times": pa.array([n for _, n in own], pa.list_(pa.int64()))})

    kind = queries.schema["item_id"].dataType.simpleString()
    return (queries.select("item_id", "text").distinct()
            .mapInArrow(count, f"item_id {kind}, terms array<long>, times array<long>").where(F.size("terms") > 0))


def pack_postings(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """Blocks of texts: their ids and sizes in terms, and for each term of the sorted
    ``vocabulary`` that occurs the number of texts, which ones, and how often in each."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, found, times, done = [], [], [], 0
            for part in text_slices(batch, "text"):
                terms = split_terms(part.column("text"))
                hashes = terms.hashes().view(np.int64)
                place = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
                known = vocabulary[place] == hashes
                pairs, counts = np.unique(place[known] * len(batch) + terms.owner()[known] + done, return_counts=True)
                sizes.append(terms.counts())
                found.append(pairs)
                times.append(counts)
                done += len(part)
            if not done:
                continue
            pairs, times = np.concatenate(found), np.concatenate(times)
            order = np.argsort(pairs, kind="stable")
            term, doc = np.divmod(pairs[order], len(batch))
            terms, holders = np.unique(term, return_counts=True)
            row = {"ids": pc.fill_null(batch.column("doc_id"), NO_ID), "sizes": np.concatenate(sizes), "terms": terms,
                   "holders": holders, "docs": doc, "times": times[order]}
            yield pa.RecordBatch.from_pydict({name: pa.array([v], pa.list_(pa.int64() if name in ("ids", "sizes") else pa.int32()))
                                              for name, v in row.items()})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(pack, BLOCK)


@dataclass
class Query:
    """A query's distinct terms as places in the vocabulary, what one unit of a term's
    impact is worth, and the best texts so far as (score, id), best first."""

    terms: np.ndarray
    worth: np.ndarray
    scores: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))
    ids: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))

    def offer(self, scores: np.ndarray, ids: np.ndarray, top: int) -> None:
        scores, ids = np.concatenate([self.scores, scores]), np.concatenate([self.ids, ids])
        best = np.lexsort((ids, -scores))[:top]
        best = best[scores[best] > 0]
        self.scores, self.ids = scores[best], ids[best]

    def floor(self, top: int) -> int:
        """The least score that can still enter."""
        return int(self.scores[-1]) if len(self.scores) == top else 1


def impact(times: np.ndarray, length: np.ndarray) -> np.ndarray:
    """What a term counts in a text that holds it ``times``; ``length`` is 100 for an average text."""
    return 1_000_000_000 * times // (1000 * times + 8 * length)


class Postings:
    """One block of texts, ready to be searched."""

    def __init__(self, row: dict[str, np.ndarray], texts: int, terms: int):
        self.ids, self.known = row["ids"], row["terms"]
        self.length = 25 + 75 * row["sizes"] * texts // max(terms, 1)
        self.docs, self.times = row["docs"], row["times"].astype(np.int64)
        self.start = np.concatenate([[0], np.cumsum(row["holders"], dtype=np.int64)])
        held = self.length[row["sizes"] > 0]
        most = np.maximum.reduceat(self.times, self.start[:-1]) if len(self.known) else self.times
        self.most = impact(most, held.min() if len(held) else 100)

    def groups(self, places: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Texts that hold any of the terms at ``places``, sorted by group, where each
        group starts, and each group's terms as a row of booleans."""
        bits = np.zeros((len(self.ids), -(-len(places) // 64)), np.uint64)
        for k, place in enumerate(places):
            bits[self.docs[self.start[place]:self.start[place + 1]], k // 64] |= np.uint64(1 << k % 64)
        docs = np.flatnonzero(bits.any(axis=1))
        group = np.zeros(len(docs), np.int64)
        for column in bits[docs].T:
            _, own = np.unique(column, return_inverse=True)
            _, group = np.unique(group * (len(docs) + 1) + own, return_inverse=True)
        order = np.argsort(group, kind="stable")
        opens = np.flatnonzero(np.diff(group[order], prepend=-1))
        masks = bits[docs[order[opens]]]
        held = masks[:, np.arange(len(places)) // 64] >> np.arange(len(places), dtype=np.uint64) % np.uint64(64) & np.uint64(1)
        return docs[order], opens, held.astype(bool)

    def scores(self, docs: np.ndarray, places: np.ndarray, worth: np.ndarray) -> np.ndarray:
        total = np.zeros(len(docs), np.int64)
        for place, value in zip(places, worth):
            own = slice(self.start[place], self.start[place + 1])
            at = np.minimum(np.searchsorted(self.docs[own], docs), own.stop - own.start - 1)
            here = self.docs[own][at] == docs
            total[here] += value * impact(self.times[own][at[here]], self.length[docs[here]])
        return total

    def search(self, query: Query, top: int) -> None:
        """Offer the query every text of this block that can be among its best."""
        place = np.minimum(np.searchsorted(self.known, query.terms), max(len(self.known) - 1, 0))
        here = self.known[place] == query.terms if len(self.known) else np.zeros(len(place), bool)
        if not here.any():
            return
        places, worth = place[here], query.worth[here]
        docs, opens, held = self.groups(places)
        bounds = held @ (worth * self.most[places])
        ends, order, taken, step = np.append(opens[1:], len(docs)), np.argsort(-bounds), 0, 1
        while taken < len(order) and bounds[order[taken]] >= query.floor(top):
            some = order[taken:taken + step]
            some = some[bounds[some] >= query.floor(top)]
            chosen = np.concatenate([docs[opens[g]:ends[g]] for g in some])
            query.offer(self.scores(chosen, places, worth), self.ids[chosen], top)
            taken, step = taken + step, step * 2


def search_blocks(blocks: DataFrame, queries: list, top: int, vocabulary: np.ndarray) -> DataFrame:
    """The best texts of each task for every query: query (its place in the list), doc_id, score."""
    total = F.aggregate("sizes", F.lit(0).cast("long"), lambda a, n: a + n)
    texts, terms = (n or 0 for n in blocks.select(F.sum(F.size(F.filter("sizes", lambda n: n > 0))), F.sum(total)).first())
    spread = (blocks.select(F.explode(F.arrays_zip("terms", "holders")).alias("t")).groupBy("t.terms")
              .agg(F.sum("t.holders").alias("n")).collect())  # at most one row a term of the vocabulary
    weight = np.zeros(len(vocabulary), np.int64)
    for term, n in spread:
        weight[term] = floor(1000 * log((2 * texts + 2) / (2 * n + 1)))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = []
        for row in queries:
            place = np.searchsorted(vocabulary, row.terms)
            own.append(Query(place, np.array(row.times) * weight[place]))
        for batch in batches:
            for k in range(len(batch)):
                row = {name: batch.column(name)[k].values.to_numpy(zero_copy_only=False) for name in batch.schema.names}
                block = Postings(row, texts, terms)
                for query in own:
                    block.search(query, top)
        which = np.repeat(np.arange(len(own)), [len(q.ids) for q in own])
        if len(which):
            ids = np.concatenate([q.ids for q in own])
            yield pa.RecordBatch.from_pydict({"query": which, "doc_id": pa.array(ids, mask=ids == NO_ID),
                                              "score": np.concatenate([q.scores for q in own])})

    return blocks.mapInArrow(search, "query long, doc_id long, score long")


def rank_texts(docs: DataFrame, queries: DataFrame, top: int = TOP) -> DataFrame:
    """The ``top`` texts of ``docs`` (doc_id, text) for every query (item_id, text).

    A term that many texts hold weighs little, and so do a term's repeats and terms of long
    texts.  Returns item_id, rank (from 1), doc_id, score (above 0); equal scores rank by
    doc_id, a null one last.  Texts and queries without terms are found nowhere; repeated
    texts each take a rank; repeated queries count once, and queries that share an id but
    not their text are ranked apart.  Further columns are ignored.
    """
    spark, kind = docs.sparkSession, queries.schema["item_id"].dataType.simpleString()
    wanted = materialize(query_terms(queries), fresh_scratch_path(spark, "query-terms"))
    turns = 1 + (wanted.agg(F.sum(F.size("terms"))).first()[0] or 0) // TURN_TERMS

    def take_turn(turn: int) -> DataFrame:
        rows = wanted.where(F.pmod(F.xxhash64("item_id", "terms", "times"), F.lit(turns)) == turn).collect()
        names = spark.createDataFrame([(i, row.item_id) for i, row in enumerate(rows)], f"query long, item_id {kind}")
        vocabulary = np.unique(np.concatenate([row.terms for row in rows] or [[0]]))
        blocks = materialize(pack_postings(docs, vocabulary), fresh_scratch_path(spark, "postings"))
        best = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
        return (search_blocks(blocks, rows, top, vocabulary).withColumn("rank", F.row_number().over(best))
                .where(F.col("rank") <= top).join(names, "query").select("item_id", "rank", "doc_id", "score"))

    return reduce(DataFrame.unionAll, map(take_turn, range(turns)))


def benchmark_search(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten documents closest to each benchmark item."""
    return rank_texts(*(spark.read.parquet(f"{sf_dir}/{name}.parquet") for name in ("documents", "benchmark")))
