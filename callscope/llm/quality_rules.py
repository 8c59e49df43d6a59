"""Judge texts by simple counts and by how far they diverge from their language.

A first pass averages, per language, how texts spread over character classes and over
common function words.  A second pass measures each text's Jensen-Shannon distance to both
references.  How far the words may be off follows from the references: no further than other
languages, or text without any common word, are from the text's own language.  Texts too
short for a stable histogram are judged by the counts alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from callscope.llm.words import Words, line_hashes, mix, split_words, text_slices, window_hashes
from callscope.session import fresh_scratch_path, materialize

MIN_WORDS = 10
REPEAT_WINDOW = 5
MAX_REPEAT_PERCENT = 20
#: Texts with fewer words are not compared with their language.
MIN_HISTOGRAM_WORDS = 50
MAX_CHARACTER_DISTANCE = 0.3
#: References whose words are nearer than this don't tell two languages apart.
LEAST_LANGUAGE_DISTANCE = 0.3
#: Only languages with so many longer texts are compared with others, the most frequent ones first.
MIN_LANGUAGE_TEXTS = 20
MAX_LANGUAGES = 200

SYMBOLS = b"#*$%&|<>"
PUNCTUATION = b".,;:!?'\"()-"
#: The most common function words of English, German, French and Spanish.
COMMON_WORDS = """
    the be to of and a in that have it for not on with as you do at this but by from is was are or an
    der die das und ist in den von zu mit sich des auf für nicht ein eine als auch es an dem im
    le la les de des du et à un une que en est pour dans ce il qui ne sur pas plus par au
    el los las que y en un una por con no se su para es al lo como más del sus
""".split()

CHARACTER_CLASSES = np.full(256, 6, np.uint8)  # control characters
CHARACTER_CLASSES[[0x20, *range(0x09, 0x0E)]] = 0
CHARACTER_CLASSES[0x21:0x7F] = 5
CHARACTER_CLASSES[list(PUNCTUATION)] = 4
CHARACTER_CLASSES[ord("0"):ord("9") + 1] = 3
CHARACTER_CLASSES[ord("A"):ord("Z") + 1] = 2
CHARACTER_CLASSES[ord("a"):ord("z") + 1] = 1
CHARACTER_CLASSES[0xC0:] = 1  # the first byte of a letter outside ASCII, mostly
CHARACTER_CLASSES[0x80:0xC0] = 7  # its other bytes, which don't count
N_CLASSES = 7
N_CHARACTER_BINS = N_CLASSES + 1  # symbols have a bin of their own
_IS_SYMBOL = np.isin(np.arange(256), list(SYMBOLS))
_common = sorted(set(COMMON_WORDS))
_common_hashes = split_words(pa.array(_common)).hashes()
_common_order = np.argsort(_common_hashes)
N_COMMON = len(_common) + 2  # the last two bins hold words of symbols only and all others

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def _per_text(owner: np.ndarray, texts: int) -> np.ndarray:
    return np.bincount(owner, minlength=texts)


def repeats(words: Words, size: int) -> np.ndarray:
    """Whether each word is inside a window of ``size`` words that its text holds twice or more."""
    found, at = window_hashes(words.hashes(), words.first, size)
    owner = words.owner()
    _, which, times = np.unique(mix(found + owner[at].astype(np.uint64)), return_inverse=True, return_counts=True)
    again = at[times[which] > 1]
    cover = np.zeros(len(owner) + size + 1, np.int64)
    cover[again] += 1
    cover[again + size] -= 1
    return np.cumsum(cover)[:len(owner)] > 0


def base_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    words, n = split_words(texts), len(texts)
    owner = np.repeat(np.arange(n), np.diff(words.offsets))
    inside = (CHARACTER_CLASSES[words.data] != 0) & (CHARACTER_CLASSES[words.data] != 7)
    lines, line_owner = line_hashes(words)
    distinct = np.unique(np.stack([line_owner.astype(np.uint64), lines]), axis=1)[0] if len(lines) else lines
    return {
        "n_words": words.counts(),
        "word_chars": _per_text(owner[inside], n),
        "n_symbols": _per_text(owner[np.isin(words.data, list(SYMBOLS))], n),
        "n_dup_lines": _per_text(line_owner, n) - _per_text(distinct.astype(np.int64), n),
        "n_repeat_words": _per_text(words.owner()[repeats(words, REPEAT_WINDOW)], n),
    }


def common_word_places(hashes: np.ndarray) -> np.ndarray:
    """Place of each word among the common ones, or the last bin."""
    place = np.searchsorted(_common_hashes, hashes, sorter=_common_order)
    place = _common_order[np.minimum(place, len(_common) - 1)]
    place[_common_hashes[place] != hashes] = N_COMMON - 1
    return place


def histograms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Shares of the character classes and of the common words, symbols and other words in each text."""
    words, n = split_words(texts, fold_case=True), len(texts)
    raw = split_words(texts).data
    owner = np.repeat(np.arange(n), np.diff(words.offsets))
    symbol = _IS_SYMBOL[raw]
    chars = np.bincount(owner * 9 + np.where(symbol, 8, CHARACTER_CLASSES[raw]), minlength=9 * n).reshape(n, 9)
    chars = np.delete(chars, 7, axis=1)
    place = common_word_places(words.hashes())
    symbols = np.concatenate([[0], np.cumsum(symbol)])
    place[symbols[words.ends] - symbols[words.starts] == words.ends - words.starts] = N_COMMON - 2
    common = np.bincount(words.owner() * N_COMMON + place, minlength=N_COMMON * n).reshape(n, N_COMMON)
    return tuple(x / np.maximum(x.sum(axis=1, keepdims=True), 1) for x in (chars, common))


def js_distance(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """Jensen-Shannon distance of the rows of two matrices, from 0 to 1."""
    middle = (p + q) / 2
    with np.errstate(divide="ignore", invalid="ignore"):
        parts = sum(np.where(x > 0, x * np.log2(x / middle), 0).sum(axis=1) for x in (p, q))
    return np.sqrt(np.clip(parts / 2, 0, 1))


def language_references(docs: DataFrame) -> DataFrame:
    """(lang, n, reference): mean shares of every histogram bin over the language's n longer texts."""
    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                shares = np.hstack(histograms(part.column("text")))
                enough = split_words(part.column("text")).counts() >= MIN_HISTOGRAM_WORDS
                langs = np.array(part.column("lang").to_pylist(), object)
                names = sorted(set(langs[enough]))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(names, pa.string()),
                     pa.array([shares[enough & (langs == x)].sum(axis=0).tolist() for x in names], pa.list_(pa.float64())),
                     pa.array([int((enough & (langs == x)).sum()) for x in names], pa.int64())], ["lang", "total", "n"])

    sums = docs.select("lang", "text").mapInArrow(totals, "lang string, total array<double>, n long")
    return (sums.select("lang", "n", F.posexplode("total").alias("bin", "x")).groupBy("lang", "bin")
            .agg((F.sum("x") / F.sum("n")).alias("share"), F.sum("n").alias("n"))
            .groupBy("lang").agg(F.array_sort(F.collect_list(F.struct("bin", "share"))).alias("bins"), F.max("n").alias("n"))
            .select("lang", "n", F.col("bins.share").alias("reference")))


NO_RIVAL = np.full(N_COMMON, np.nan)


def word_limit(own: np.ndarray, others: np.ndarray) -> tuple[float, np.ndarray]:
    """How far from a language's words a text may be, and the words of the most similar other language.

    Texts are compared with that language directly.  The limit is the distance to the next
    one, or to text without common words, if less.
    """
    outside = np.vstack([np.eye(N_COMMON)[-1:], others])
    apart = js_distance(np.broadcast_to(own, outside.shape), outside)
    apart[apart < LEAST_LANGUAGE_DISTANCE] = np.inf
    rival, nearest = NO_RIVAL, 1 + int(np.argmin(apart[1:])) if len(others) else 0
    if nearest and apart[nearest] < np.inf:
        rival, apart[nearest] = outside[nearest], np.inf
    # Slightly less, as a text without common words lies on the limit itself.
    return min(1.0, apart.min() - 1e-6), rival


def with_word_limits(references: DataFrame) -> DataFrame:
    """(lang, reference), each reference followed by the words of the most similar language and the limit."""
    known = (references.where(f"lang != '' and n >= {MIN_LANGUAGE_TEXTS}").orderBy(F.desc("n"), "lang")
             .limit(MAX_LANGUAGES).collect())
    names, words = [r.lang for r in known], np.array([r.reference[N_CHARACTER_BINS:] for r in known]).reshape(-1, N_COMMON)

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for lang, own in zip(batch.column("lang").to_pylist(), batch.column("reference").to_pylist()):
                # Texts of no stated language may be in any.
                limit, rival = (word_limit(np.array(own[N_CHARACTER_BINS:]), words[[x != lang for x in names]]) if lang
                                else (1.0, NO_RIVAL))
                rows.append([*own, *rival.tolist(), limit])
            yield pa.RecordBatch.from_arrays([batch.column("lang"), pa.array(rows, pa.list_(pa.float64()))], ["lang", "reference"])

    return references.select("lang", "reference").mapInArrow(extend, "lang string, reference array<double>")


_MEASURES = StructType([StructField(x, LongType()) for x in COUNTS]
                       + [StructField(x, DoubleType()) for x in ("char_distance", "word_distance", "word_limit")])


@F.arrow_udf(_MEASURES)
def _measure(texts: pa.Array, references: pa.Array) -> pa.Array:
    columns = {field.name: [] for field in _MEASURES}
    for part in text_slices(pa.RecordBatch.from_arrays([texts, references], ["text", "reference"]), "text"):
        own = part.column("text")
        counts = base_counts(own)
        shares = histograms(own)
        known = [i for i, n in enumerate(counts["n_words"]) if n >= MIN_HISTOGRAM_WORDS and part.column("reference")[i].is_valid]
        against = np.array([part.column("reference")[i].values.to_numpy() for i in known]).reshape(len(known), N_CHARACTER_BINS + 2 * N_COMMON + 1)
        chars, words, rival, limit = np.split(against, np.cumsum([N_CHARACTER_BINS, N_COMMON, N_COMMON]), axis=1)
        for name in ("char_distance", "word_distance", "word_limit"):
            counts[name] = np.full(len(own), np.nan)
        if known:
            counts["char_distance"][known] = js_distance(shares[0][known], chars)
            counts["word_distance"][known] = js_distance(shares[1][known], words)
            counts["word_limit"][known] = np.fmin(js_distance(shares[1][known], rival), limit[:, 0])
        for name, values in counts.items():
            columns[name].append(values)
    return pa.StructArray.from_arrays(
        [pa.array(np.concatenate(columns[f.name]) if columns[f.name] else [], pa.float64() if f.dataType == DoubleType() else pa.int64(), from_pandas=True)
         for f in _MEASURES], _MEASURES.names)


def judge_texts(docs: DataFrame) -> DataFrame:
    """(row, measures, base_failed, kept): each input row as a struct beside its verdict.

    Needs the columns text and lang; others pass through inside ``row``.  A null text is
    empty and fails for its length.  A null lang is a language of its own.  Distances are
    null for texts under MIN_HISTOGRAM_WORDS words, which the base rules judge alone.
    """
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"),
                       F.coalesce("text", F.lit("")).alias("text"), F.coalesce("lang", F.lit("")).alias("lang"))
    # Stored first, so that its size is known and a small table goes to the texts, not they to it.
    references = materialize(language_references(rows), fresh_scratch_path(docs.sparkSession, "language-references"))
    judged = (rows.join(with_word_limits(references), "lang", "left")
              .select("row", _measure("text", "reference").alias("measures")))
    failed: Column = F.expr(f"measures.n_words < {MIN_WORDS} or "
                            f"100 * measures.n_repeat_words > {MAX_REPEAT_PERCENT} * measures.n_words")
    typical = F.expr(f"coalesce(measures.char_distance <= {MAX_CHARACTER_DISTANCE} "
                     "and measures.word_distance <= measures.word_limit, true)")
    return judged.withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & typical)


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts, distances and verdict of every document."""
    judged = judge_texts(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return judged.select("row.doc_id", *(f"measures.{x}" for x in COUNTS), "base_failed", "kept",
                         "measures.char_distance", "measures.word_distance")
