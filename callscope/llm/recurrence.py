"""Find which word windows of a corpus occur in more than one place.

Texts are packed once into stored chunks.  Each chunk sends the sorted 64-bit hashes of
its windows, cut by hash range, to the ranges' tasks; a range counts the chunks that hold
each hash and answers every chunk.  A chunk names a hash once however often it holds it,
so a passage that a third of all texts share costs no range more than one entry a chunk,
and ranges stay even whatever the texts are.

A chunk is cut into MOST_PARTS parts at most.  Where the corpus needs more ranges, blocks of
chunks merge their hashes per part first, and each merged list is cut further.  So rows
never shrink to a few hashes, and the cost per chunk doesn't grow with the corpus.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callscope.llm.words import text_slices

#: Bytes of text in a chunk, and of all texts for each hash range.
CHUNK_TEXT = 1 << 19
RANGE_TEXT = 16 << 20
#: Parts that a list of hashes is cut into.
MOST_PARTS = 2048

#: Number of chunks that a byte stands for: exact up to 64, then in steps of a quarter doubling.
HOLDERS = np.concatenate([np.arange(65), np.round(64 * 2 ** (np.arange(1, 191) / 4))]).astype(np.int64)

CHUNK_SCHEMA = "chunk long, packed binary, bytes long"
WindowHashes = Callable[[pa.Array], np.ndarray]


def pack_rows(rows: pa.RecordBatch) -> bytes:
    """Rows as one compressed Arrow stream, a third of the size of their text."""
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, rows.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
        out.write_batch(rows)
    return sink.getvalue().to_pybytes()


def unpack_rows(packed: pa.Scalar) -> pa.RecordBatch:
    return pa.ipc.open_stream(packed.as_buffer()).read_next_batch()


def pack_texts(docs: DataFrame, path: str) -> DataFrame:
    """(doc_id, text) rows packed into a table of chunks at ``path``; null texts are empty."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            for part in text_slices(batch, "text", CHUNK_TEXT):
                part = part.set_column(1, "text", part.column("text").fill_null(""))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([number]), pa.array([pack_rows(part)]), pa.array([part.nbytes])], ["chunk", "packed", "bytes"])
                number += 1

    (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(pack, CHUNK_SCHEMA)
     .write.option("compression", "none").parquet(path))
    return docs.sparkSession.read.schema(CHUNK_SCHEMA).parquet(path)


def pack_hashes(ordered: np.ndarray) -> bytes:
    """Sorted hashes as the byte planes of their differences, whose upper planes compress away."""
    steps = np.diff(ordered, prepend=np.uint64(0))
    return np.ascontiguousarray(steps.view(np.uint8).reshape(-1, 8).T).tobytes()


def unpack_hashes(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(packed, np.uint8).reshape(8, -1)
    return np.cumsum(np.ascontiguousarray(planes.T).view(np.uint64).ravel(), dtype=np.uint64)


def chunks_holding(packed: list[bytes], held: list[bytes] | None = None) -> list[np.ndarray]:
    """For each hash of each duplicate-free list, the place in HOLDERS of the number of chunks that hold it.

    A list counts as one chunk, or as many as ``held`` says for each of its hashes.
    """
    ends = np.cumsum([len(x) // 8 for x in packed])
    every = np.empty(ends[-1], np.uint64)
    for end, own in zip(ends, packed):
        every[end - len(own) // 8:end] = unpack_hashes(own)
    order = np.argsort(every, kind="stable")
    ranked = every[order]
    heads = np.flatnonzero(np.concatenate([[True], ranked[1:] != ranked[:-1]]))
    sizes = np.diff(np.append(heads, len(ranked)))
    chunks = sizes if held is None else np.add.reduceat(np.frombuffer(b"".join(held), np.int32)[order].astype(np.int64), heads)
    counts = np.empty(len(every), np.uint8)
    counts[order] = np.repeat((np.searchsorted(HOLDERS, chunks, "right") - 1).astype(np.uint8), sizes)
    return np.split(counts, ends[:-1])


def cut(ordered: np.ndarray, low: int, width: int, parts: int) -> list[tuple[int, slice]]:
    """Places of the sorted hashes in each non-empty part; part i begins at low + i * width."""
    edges = np.array([min(low + i * width, 2**64 - 1) for i in range(1, parts)], np.uint64)
    bounds = [0, *np.searchsorted(ordered, edges).tolist(), len(ordered)]
    return [(i, slice(start, stop)) for i, (start, stop) in enumerate(zip(bounds, bounds[1:])) if stop > start]


def count_lists(group: pa.Table) -> pa.Table:
    """Counts for all lists of one range of hashes."""
    held = group.column("held").to_pylist() if "held" in group.column_names else None
    counts = chunks_holding(group.column("packed").to_pylist(), held)
    return group.select([c for c in group.column_names if c not in ("packed", "held")]).append_column(
        "counts", pa.array([x.tobytes() for x in counts], pa.binary()))


def count_in_blocks(pieces: DataFrame, width: int, finer: int, blocks: int) -> DataFrame:
    """(part, chunk, counts) for pieces (part, chunk, packed) whose parts are cut into ``finer`` ranges."""
    step = width // finer + 1
    pieces = pieces.withColumn("block", F.expr(f"cast(pmod(xxhash64(chunk), {blocks}) as int)"))

    def merge(group: pa.Table) -> pa.Table:
        part, block = (group.column(c)[0].as_py() for c in ("part", "block"))
        merged, held = np.unique(np.concatenate([unpack_hashes(x) for x in group.column("packed").to_pylist()]), return_counts=True)
        own = cut(merged, part * width, step, finer)
        return pa.table({"fine": pa.array([part * finer + i for i, _ in own], pa.int64()),
                         "part": pa.array([part] * len(own), pa.int32()), "block": pa.array([block] * len(own), pa.int32()),
                         "packed": pa.array([pack_hashes(merged[x]) for _, x in own], pa.binary()),
                         "held": pa.array([held[x].astype(np.int32).tobytes() for _, x in own], pa.binary())})

    def answer(left: pa.Table, right: pa.Table) -> pa.Table:
        own = [unpack_hashes(x) for x in left.column("packed").to_pylist()]
        counts = np.frombuffer(b"".join(x for _, x in sorted(zip(right.column("fine").to_pylist(), right.column("counts").to_pylist()))), np.uint8)
        merged = np.unique(np.concatenate(own))
        return pa.table({"part": left.column("part"), "chunk": left.column("chunk"),
                         "counts": pa.array([counts[np.searchsorted(merged, x)].tobytes() for x in own], pa.binary())})

    counted = (pieces.groupBy("block", "part").applyInArrow(merge, "fine long, part int, block int, packed binary, held binary")
               .groupBy("fine").applyInArrow(count_lists, "fine long, part int, block int, counts binary"))
    return (pieces.groupBy("block", "part").cogroup(counted.groupBy("block", "part"))
            .applyInArrow(answer, "part int, chunk long, counts binary"))


def with_recurrence(chunks: DataFrame, hashes: WindowHashes,
                    finish: Callable[[pa.Array, pa.Array, np.ndarray], pa.Table], schema: str,
                    range_text: int = RANGE_TEXT, most_parts: int = MOST_PARTS) -> DataFrame:
    """Apply ``finish(doc_ids, texts, holders)`` to every chunk.

    ``hashes`` lists a chunk's window hashes.  ``holders`` has, for each distinct one in
    ascending order, the number of chunks that hold it (beyond 64 to the nearest of HOLDERS below).
    """
    total, n_chunks = chunks.agg(F.sum("bytes"), F.count("*")).first()
    ranges = max(1, math.ceil((total or 0) / range_text))
    finer = math.ceil(ranges / most_parts)
    parts = math.ceil(ranges / finer)
    width = 2**64 // parts + 1

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                ordered = np.unique(hashes(unpack_rows(batch.column("packed")[row]).column("text")))
                own = cut(ordered, 0, width, parts)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([i for i, _ in own], pa.int32()),
                     pa.array([batch.column("chunk")[row].as_py()] * len(own), pa.int64()),
                     pa.array([pack_hashes(ordered[x]) for _, x in own], pa.binary())], ["part", "chunk", "packed"])

    def join(left: pa.Table, right: pa.Table) -> pa.Table:
        answers = sorted(zip(right.column("part").to_pylist(), right.column("counts").to_pylist()))
        holders = HOLDERS[np.frombuffer(b"".join(x for _, x in answers), np.uint8)]
        rows = unpack_rows(left.column("packed")[0])
        return finish(rows.column("doc_id"), rows.column("text"), holders)

    pieces = chunks.select("chunk", "packed").mapInArrow(send, "part int, chunk long, packed binary")
    answers = (pieces.groupBy("part").applyInArrow(count_lists, "part int, chunk long, counts binary") if finer == 1
               else count_in_blocks(pieces, width, finer, math.ceil(n_chunks / parts)))
    return (chunks.select("chunk", "packed").groupBy("chunk")
            .cogroup(answers.groupBy("chunk")).applyInArrow(join, schema))
