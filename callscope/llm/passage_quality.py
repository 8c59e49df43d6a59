"""Score texts for quality with attention-based multiple-instance learning.

A text is a bag of passages and only the bag has a label.  Every passage is encoded from its
characters and words; gated attention, learned from the labels of whole texts, weighs the
passages, and the weighted mean of their codes is scored.  A bad stretch can so decide about
a long text that is fine elsewhere.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from callscope.llm.quality_rules import (CHARACTER_CLASSES, N_CLASSES, N_COMMON, REPEAT_WINDOW, common_word_places,
                                        repeats)
from callscope.llm.words import split_words, text_slices

PASSAGE_WORDS = 64
TRAIN_TEXTS = 4000  # most labelled texts that a model is fitted on, drawn by hash
ACCEPT_FROM = 0.7
CODE, GATE, STEPS, RATE = 16, 8, 200, 0.04


def passage_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """One row per passage, and the number of passages of each text; an empty text has one."""
    words, hashes = split_words(texts), split_words(texts, fold_case=True).hashes()
    counts, owner = words.counts(), words.owner()
    passages = np.maximum(1, -(-counts // PASSAGE_WORDS))
    total, first = int(passages.sum()), np.cumsum(passages) - passages
    passage = first[owner] + (np.arange(len(owner)) - words.first[owner]) // PASSAGE_WORDS
    n = np.bincount(passage, minlength=total)
    mean = lambda values: np.bincount(passage, values, total) / np.maximum(n, 1)

    lengths = words.ends - words.starts
    inside = np.repeat(words.starts - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())
    cells = np.repeat(passage, lengths) * 8 + CHARACTER_CLASSES[words.data[inside]]
    classes = np.bincount(cells, minlength=8 * total).reshape(total, 8)[:, :N_CLASSES]
    order = np.lexsort((hashes, passage))
    new = np.ones(len(order), bool)
    new[1:] = (np.diff(hashes[order]) != 0) | (np.diff(passage[order]) != 0)
    return np.column_stack([
        classes / np.maximum(classes.sum(axis=1, keepdims=True), 1), np.log1p(n), mean(lengths),
        mean(common_word_places(hashes) < N_COMMON - 1), np.bincount(passage[order][new], minlength=total) / np.maximum(n, 1),
        mean(repeats(words, REPEAT_WINDOW))]), passages


class AttentionModel:
    """Passage encoder, gated attention and scorer, fitted by gradient descent on whole bags."""

    def __init__(self, features: np.ndarray, passages: np.ndarray, labels: np.ndarray, seed: int = 0):
        self.mean, self.scale = features.mean(axis=0), features.std(axis=0) + 1e-6
        rng = np.random.default_rng(seed)
        shape = {"code": (features.shape[1], CODE), "value": (CODE, GATE), "gate": (CODE, GATE), "attend": (GATE,), "score": (CODE,), "base": (1,)}
        self.p = {name: rng.normal(0, 0.3, size) for name, size in shape.items()}
        moments = {name: (np.zeros(size), np.zeros(size)) for name, size in shape.items()}
        for step in range(1, STEPS + 1):
            for name, slope in self._slopes(features, passages, labels).items():
                m, v = moments[name]
                m += 0.1 * (slope - m)
                v += 0.001 * (slope * slope - v)
                self.p[name] -= RATE * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)

    def _forward(self, features: np.ndarray, passages: np.ndarray):
        p, first = self.p, np.cumsum(passages) - passages
        x = np.clip((features - self.mean) / self.scale, -8, 8)
        code = np.tanh(x @ p["code"])
        value, gate = np.tanh(code @ p["value"]), 1 / (1 + np.exp(-code @ p["gate"]))
        weight = np.exp((value * gate) @ p["attend"])
        weight /= np.repeat(np.add.reduceat(weight, first), passages)
        bag = np.add.reduceat(weight[:, None] * code, first)
        return x, code, value, gate, weight, bag, 1 / (1 + np.exp(-(bag @ p["score"] + p["base"])))

    def _slopes(self, features: np.ndarray, passages: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Gradient of the mean log loss."""
        p, first = self.p, np.cumsum(passages) - passages
        x, code, value, gate, weight, bag, score = self._forward(features, passages)
        off = (score - labels) / len(labels)
        to_bag = np.repeat(off[:, None] * p["score"], passages, axis=0)
        pull = (to_bag * code).sum(axis=1)
        pull = weight * (pull - np.repeat(np.add.reduceat(weight * pull, first), passages))
        to_value = pull[:, None] * p["attend"] * gate * (1 - value**2)
        to_gate = pull[:, None] * p["attend"] * value * gate * (1 - gate)
        to_code = (weight[:, None] * to_bag + to_value @ p["value"].T + to_gate @ p["gate"].T) * (1 - code**2)
        return {"code": x.T @ to_code, "value": code.T @ to_value, "gate": code.T @ to_gate,
                "attend": (value * gate).T @ pull, "score": bag.T @ off, "base": off.sum(keepdims=True)}

    def scores(self, texts: pa.Array) -> np.ndarray:
        return self._forward(*passage_features(texts))[-1] if len(texts) else np.zeros(0)


def held_out(doc_id: Column) -> Column:
    """The quarter of documents that no model learns from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def train_quality_model(docs: DataFrame, labels: DataFrame) -> AttentionModel:
    """Fit on at most TRAIN_TEXTS texts (doc_id, text) with a label (doc_id, quality).

    Held-out documents and null labels are left out.  Only passage features leave the
    executors.
    """
    def featured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                features, passages = passage_features(part.column("text"))
                rows = [x.astype(np.float32).tobytes() for x in np.split(features, np.cumsum(passages)[:-1])]
                yield pa.RecordBatch.from_arrays([part.column("quality"), pa.array(rows, pa.binary())], ["quality", "features"])

    chosen = (labels.where("quality is not null").where(~held_out(F.col("doc_id"))).groupBy("doc_id").agg(F.max("quality").alias("quality"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAIN_TEXTS))
    rows = (docs.select("doc_id", "text").join(chosen, "doc_id").select(F.col("quality").cast("int"), "text")
            .mapInArrow(featured, "quality int, features binary").collect())
    bags = [np.frombuffer(r.features, np.float32).reshape(-1, N_CLASSES + 5).astype(np.float64) for r in sorted(rows)]
    if not bags:
        bags = [passage_features(pa.array([""]))[0]] * 2
    quality = np.array([r.quality for r in sorted(rows)] or [0, 1])
    return AttentionModel(np.concatenate(bags), np.array([len(x) for x in bags]), quality)


def quality_score(text: Column, model: AttentionModel) -> Column:
    """Chance that a text is good, from 0 to 1; null counts as empty."""
    @F.arrow_udf(DoubleType())
    def score(texts: pa.Array) -> pa.Array:
        parts = text_slices(pa.RecordBatch.from_arrays([texts], ["text"]), "text")
        return pa.array(np.concatenate([np.zeros(0), *(model.scores(part.column("text")) for part in parts)]), pa.float64())

    return score(F.coalesce(text.cast("string"), F.lit("")))


def document_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality score of every document and whether it was kept from the training."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    model = train_quality_model(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return (docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), quality_score(F.col("text"), model).alias("score"))
            .withColumn("predicted", (F.col("score") >= ACCEPT_FROM).cast("int")))
