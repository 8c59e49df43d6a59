"""Quartile bucket digests of texts, and how alike two digests are.

Every run of three bytes of a text counts in one of ``BUCKETS`` buckets.  The digest tells
for each bucket which quartile of the text's bucket counts it falls in (two bits), after
two hex digits for the text's length on a logarithmic scale.  A changed passage moves few
buckets by a quartile or two, so the summed distance of two digests is bounded and grows
with the share of text that differs.  Texts that use few different triplets leave most
buckets at zero and so stay near each other.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType

from callscope.llm.words import buffer_of, text_slices

BUCKETS = 512
LENGTH_STEPS = 32  # length differences count up to this many steps of an eighth of a doubling


def triplet_buckets(data: np.ndarray) -> np.ndarray:
    """Bucket of each run of three bytes."""
    a, b, c = (data[i:len(data) - 2 + i].astype(np.uint32) for i in range(3))
    code = (a << np.uint32(16) | b << np.uint32(8) | c) * np.uint32(0x9E3779B1)
    code ^= code >> np.uint32(15)
    return code * np.uint32(0x85EBCA77) >> np.uint32(23)


def digests(texts: pa.Array) -> list[str]:
    data, offsets = buffer_of(texts)
    sizes = np.diff(offsets)
    counts = np.zeros((len(sizes), BUCKETS), np.int64)
    if len(data) > 2:
        owner = np.repeat(np.arange(len(sizes)), sizes)
        whole = owner[2:] == owner[:-2]
        cells = owner[:-2] * BUCKETS + triplet_buckets(data)
        counts = np.bincount(cells[whole], minlength=counts.size).reshape(counts.shape)
    ranked = np.sort(counts, axis=1)
    levels = sum((counts > ranked[:, [BUCKETS * k // 4 - 1]]).astype(np.uint8) for k in (1, 2, 3))
    packed = levels[:, ::4] << 6 | levels[:, 1::4] << 4 | levels[:, 2::4] << 2 | levels[:, 3::4]
    lengths = np.round(8 * np.log2(1 + sizes)).astype(np.uint8)
    return [row.tobytes().hex() for row in np.column_stack([lengths, packed])]


def likenesses(left: list[str], right: list[str]) -> np.ndarray:
    """1 for equal digests, falling to 0 for the largest difference possible."""
    a, b = (np.frombuffer(bytes.fromhex("".join(x)), np.uint8).reshape(len(x), -1).astype(np.int16) for x in (left, right))
    apart = sum(np.abs((a[:, 1:] >> k & 3) - (b[:, 1:] >> k & 3)).sum(axis=1) for k in (0, 2, 4, 6))
    return 1 - (apart + np.minimum(np.abs(a[:, 0] - b[:, 0]), LENGTH_STEPS)) / (3 * BUCKETS + LENGTH_STEPS)


@F.arrow_udf(StringType())
def _fingerprint(texts: pa.Array) -> pa.Array:
    batch = pa.RecordBatch.from_arrays([texts], ["text"])
    return pa.array([x for part in text_slices(batch, "text") for x in digests(part.column("text"))], pa.string())


@F.arrow_udf(DoubleType())
def _likeness(left: pa.Array, right: pa.Array) -> pa.Array:
    return pa.array(likenesses(left.to_pylist(), right.to_pylist()), pa.float64())


def fingerprint(text: Column) -> Column:
    """The digest of a text column; null counts as empty, equal texts have equal digests."""
    return _fingerprint(F.coalesce(text.cast("string"), F.lit("")))


def likeness(left: Column, right: Column) -> Column:
    """How alike two digests are, from 0 to 1; a null digest counts as an empty text's."""
    empty = F.lit(digests(pa.array([""]))[0])
    return _likeness(F.coalesce(left, empty), F.coalesce(right, empty))
