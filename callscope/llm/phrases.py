"""Remove passages that repeat across or within documents.

Recurring windows are confirmed over the whole corpus first.  Every chunk of documents
then compiles its confirmed passages into one Aho-Corasick automaton and streams all its
documents through it to locate each occurrence; the automata are shards by chunk, so
their size is bounded and no document meets phrases that it can't hold.
"""

from __future__ import annotations

from itertools import compress

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callscope.llm.recurrence import pack_texts, with_recurrence
from callscope.llm.words import split_words, window_hashes
from callscope.session import fresh_scratch_path

WINDOW_WORDS = 35


def passage_windows(recurring: np.ndarray, at: np.ndarray, size: int) -> np.ndarray:
    """First words of windows that together cover what all recurring windows cover.

    Of each run of consecutive recurring windows these are the first, every ``size``-th
    after it and the last.
    """
    starts = at[recurring]
    if not len(starts):
        return starts
    opens = np.concatenate([[True], np.diff(starts) != 1])
    run_start = starts[opens][np.cumsum(opens) - 1]
    return starts[((starts - run_start) % size == 0) | np.append(opens[1:], True)]


def occurrences(automaton: ahocorasick.Automaton, text: str, word_ends: np.ndarray) -> np.ndarray:
    """Index of the last word of every phrase found in ``text`` (words, each followed by a space)."""
    found = np.fromiter((end for end, _ in automaton.iter(text)), np.int64)
    return np.searchsorted(word_ends, found - 1)


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Drop every word inside a run of ``window`` words that also starts anywhere else.

    Windows are judged on the input, so all copies of a passage go.  Returns per row of
    ``docs`` (doc_id, text): doc_id, n_words, n_removed, kept (words joined by one space).
    A text that is null, empty or shorter than the window keeps its words; repeated rows
    are copies of one another; further columns are ignored.
    """
    def hashes(texts: pa.Array) -> np.ndarray:
        words = split_words(texts)
        return window_hashes(words.hashes(), words.first, window)[0]

    def finish(ids: pa.Array, texts: pa.Array, holders: np.ndarray) -> pa.Table:
        words = split_words(texts)
        found, at = window_hashes(words.hashes(), words.first, window)
        _, which, here = np.unique(found, return_inverse=True, return_counts=True)
        passages = passage_windows(((holders > 1) | (here > 1))[which], at, window)
        split = [text.encode().split() for text in texts.to_pylist()]
        owner = np.searchsorted(words.first, passages, "right") - 1
        automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        for doc, start in zip(owner.tolist(), (passages - words.first[owner]).tolist()):
            automaton.add_word(" " + b" ".join(split[doc][start:start + window]).decode("latin-1") + " ")
        automaton.make_automaton()
        removed, kept = [], []
        for own in split:
            gone = np.zeros(len(own) + 1, np.int32)
            if len(automaton) and len(own) >= window:
                ends = np.cumsum([len(word) + 1 for word in own])
                last = occurrences(automaton, f" {b' '.join(own).decode('latin-1')} ", ends)
                np.add.at(gone, last - window + 1, 1)
                np.add.at(gone, last + 1, -1)
            stays = np.cumsum(gone)[:-1] == 0
            removed.append(len(own) - int(stays.sum()))
            kept.append(b" ".join(compress(own, stays.tolist()) if removed[-1] else own).decode())
        return pa.table({"doc_id": ids, "n_words": pa.array(words.counts(), pa.int64()),
                         "n_removed": pa.array(removed, pa.int64()), "kept": pa.array(kept, pa.string())})

    chunks = pack_texts(docs, fresh_scratch_path(docs.sparkSession, "text-chunks"))
    return with_recurrence(chunks, hashes, finish, "doc_id long, n_words long, n_removed long, kept string")


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: its words, how many belong to repeated passages, and the digest of the rest."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return remove_repeated_passages(docs).select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
