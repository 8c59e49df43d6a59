"""Encode texts into the piece ids of a SentencePiece model and decode them, as a stream.

The encoder is a Viterbi pass with one surviving path per position: the backpointer of a
position is the piece that ends there and follows the path before it.  In a byte-pair model
scores rank merges and don't add up, so a piece may follow another only where merging the
two by rank leaves them as they are; exactly one piece per position does, and the path
equals the model's own encoding.  Only paths through the last few positions, as many as the
longest piece has characters, can go on, so ids are committed up to the last boundary that
all of these share and memory stays small in a text of any length.

No piece goes on across the start of a word, where all paths thus meet.  The distinct short
words of many texts therefore take the pass side by side, one column of characters after
the other, and each text is put together from its words.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from callscope.llm.words import _range_hashes as range_hashes
from callscope.llm.words import mix, text_slices

SPACE = "▁"
SHORT, SIDE_BY_SIDE = 32, 1 << 14  # characters of a word, and words, in one pass
PAIRS = 1 << 19  # pairs of pieces that a worker remembers, at nine bytes each
SLICE_BYTES = 1 << 21
LARGE = float("inf")


def _characters(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """A code for each character of all words in a row, and where each word starts and the last one ends."""
    codes = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).astype(np.uint64)
    return mix(codes + np.uint64(1)), np.concatenate([[0], np.cumsum(np.fromiter(map(len, words), np.int64, len(words)))])


class PieceModel:
    """The vocabulary of a byte-pair SentencePiece model with byte fallback."""

    def __init__(self, serialized: bytes):
        model = SentencePieceProcessor(model_proto=serialized)
        every = range(model.get_piece_size())
        text = [bytes([int(model.id_to_piece(i)[1:-1], 16)]) if model.is_byte(i)
                else b"" if model.is_control(i) or model.is_unknown(i)
                else model.id_to_piece(i).replace(SPACE, " ").encode() for i in every]
        self.text = pa.array(text, pa.large_binary())
        self.bytes = {text[i][0]: i for i in every if model.is_byte(i)}
        # The mark becomes a plain space, which keeps most strings at a byte a character.
        self.ids = {model.id_to_piece(i).replace(SPACE, " "): i for i in every
                    if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))}
        self.score = {piece: model.get_score(i) for piece, i in self.ids.items()}
        self.longest = max(map(len, self.ids))
        self.automaton = ahocorasick.Automaton()
        for piece in self.ids:
            self.automaton.add_word(piece, (piece, len(piece)))
        self.automaton.make_automaton()
        # The parts at either edge of a piece as its merges are undone, the piece itself
        # first, each with the worst rank met until it stood.
        self.first, self.last = {}, {}
        for piece in sorted(self.ids, key=len):
            self._take_apart(piece)
        self.words = re.compile(" +[^ ]*")
        if any(" " in piece.lstrip(" ") for piece in self.ids):
            raise ValueError("a piece reaches across the start of a word")
        # Pieces by hash, with a table of bits that rules most other strings out at once.
        # ASCII characters without a piece, such as line ends, count as pieces of one byte.
        bare = {chr(byte): i for byte, i in self.bytes.items() if byte < 0x80 and chr(byte) not in self.ids}
        self.pieces = [*self.ids, *bare]
        codes, first = _characters(self.pieces)
        hashes = range_hashes(codes, first[:-1], first[1:])
        self.by_hash = np.argsort(hashes)
        self.hashes, self.hinted = hashes[self.by_hash], np.zeros(1 << 20, bool)
        self.hinted[hashes & np.uint64(len(self.hinted) - 1)] = True
        self.real_ids = np.array([*self.ids.values(), *bare.values()], np.int32)
        self.pairs, self.allowed = np.full(PAIRS, -1), np.zeros(PAIRS, bool)

    def _merge(self, parts: list[str], edge: int = 0) -> list[str]:
        """Merge ``parts`` by rank, leftmost first, until two or none can merge or a merge
        would cross ``edge`` (a place between parts)."""
        ranks = [self.score.get(a + b, -LARGE) for a, b in zip(parts, parts[1:])]
        while (len(parts) > 2 or edge) and ranks and (best := max(ranks)) > -LARGE:
            at = ranks.index(best)
            if at + 1 == edge:
                return []
            edge -= at < edge
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
            del ranks[at]
            for i in (at - 1, at):
                if 0 <= i < len(ranks):
                    ranks[i] = self.score.get(parts[i] + parts[i + 1], -LARGE)
        return parts

    def _take_apart(self, piece: str) -> None:
        parts, formed, first, last = self._merge([*piece]), -LARGE, (), ()
        if len(parts) == 2:
            first, last = (edges.get(part, ((part, -LARGE),)) for edges, part in zip((self.first, self.last), parts))
            formed = max(-self.score[piece], *(self.first.get(part, ((part, -LARGE),))[0][1] for part in parts))
        self.first[piece], self.last[piece] = ((piece, formed), *first), ((piece, formed), *last)

    def _follows(self, left: str, right: str) -> bool:
        """Whether merging by rank, leftmost first, leaves ``left`` and ``right`` whole.

        Undoes the merges beside the edge, latest first.  Two parts that meet there must
        not form a piece of their own before one of them goes into the larger part known
        to follow.  Where the order is a matter of place, all merges are replayed.
        """
        if not (left in self.last and right in self.first):
            return True
        score, lasts, firsts, until = self.score, iter(self.last[left]), iter(self.first[right]), LARGE
        (a, of_a), (b, of_b) = next(lasts), next(firsts)
        while True:
            rank = score.get(a + b)
            if rank is not None:
                crossed = max(-rank, of_a, of_b)
                if crossed < until:
                    return False
                if crossed == until:
                    break
            if of_a > of_b:
                until = of_a
                a, of_a = next(lasts)
            elif of_b > of_a:
                until = of_b
                b, of_b = next(firsts)
            elif of_a == -LARGE:
                return True
            else:
                break
        return len(self._merge([*left, *right], len(left))) == 2

    def _all_follow(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """``_follows`` for many pairs of places in ``pieces``."""
        pairs = left * len(self.pieces) + right
        slots = (pairs * 0x9E3779B1 >> 7) % PAIRS
        result, new = self.allowed[slots], self.pairs[slots] != pairs
        if new.any():
            found, which = np.unique(pairs[new], return_inverse=True)
            fresh = np.array([self._follows(self.pieces[a], self.pieces[b]) for a, b in zip(*(x.tolist() for x in np.divmod(found, len(self.pieces))))])
            result[new] = fresh[which]
            slots = (found * 0x9E3779B1 >> 7) % PAIRS
            self.pairs[slots] = found
            self.allowed[slots] = fresh[np.searchsorted(found, self.pairs[slots])]
        return result

    def segment_all(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of many short words, one word after the other, and how many each has; none
        for a word with a character that is no piece."""
        codes, first = _characters(words)
        column = np.arange(len(codes)) - np.repeat(first[:-1], np.diff(first))
        ending = np.full((min(self.longest, int(column.max()) + 1) + 1, len(codes)), -1, np.int32)  # by size and place
        for size in range(1, len(ending)):
            ends = np.flatnonzero(column >= size - 1)
            hashes = range_hashes(codes, ends - size + 1, ends + 1)
            hinted = self.hinted[hashes & np.uint64(len(self.hinted) - 1)]
            ends, hashes = ends[hinted], hashes[hinted]
            at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
            same = self.hashes[at] == hashes
            ending[size, ends[same]] = self.by_hash[at[same]]
        whole = np.minimum.reduceat(ending[1], first[:-1]) >= 0
        last, sizes = np.full(len(codes), -1), np.ones(len(codes), np.int64)
        known = np.repeat(whole, np.diff(first))
        for place in range(int(column.max()) + 1):
            open_ = np.flatnonzero((column == place) & known)
            for size in range(min(place + 1, len(ending) - 1), 0, -1):
                some = np.flatnonzero(ending[size, open_] >= 0)
                ends = open_[some]
                pieces = ending[size, ends].astype(np.int64)
                fits = self._all_follow(last[ends - size], pieces) if size <= place else np.ones(len(ends), bool)
                last[ends[fits]], sizes[ends[fits]] = pieces[fits], size
                open_ = np.delete(open_, some[fits])
        # Walk back from the last character of every word.
        own, ends, steps = np.flatnonzero(whole), first[1:][whole] - 1, []
        while len(own):
            steps.append((own, last[ends]))
            ends = ends - sizes[ends]
            inside = ends >= first[own]
            own, ends = own[inside], ends[inside]
        counts = np.zeros(len(words), np.int64)
        for own, _ in steps:
            counts[own] += 1
        begins, ids = np.cumsum(counts) - counts, np.zeros(counts.sum(), np.int32)
        for back, (own, pieces) in enumerate(steps, 1):
            ids[begins[own] + counts[own] - back] = self.real_ids[pieces]
        return ids, counts

    def segment(self, text: str) -> list[str]:
        """The pieces of ``text`` in order; characters without a piece come alone."""
        # Committed pieces and characters, and the piece that ends at each place from there on.
        path, done, ends, ready, window = [], 0, [""], 1, 4 * self.longest
        follows = lru_cache(1 << 12)(self._follows)
        for last, (piece, size) in self.automaton.iter(text):  # by place, the longest first
            place = last + 1 - done
            if place < ready:
                continue
            if place > ready:
                ends += text[done + ready - 1:last]
                ready = place
            if size > place or not follows(ends[place - size], piece):
                continue
            ends.append(piece)
            ready += 1
            if place >= window:
                common = self._boundaries(ends, place)
                for back in range(1, self.longest):
                    common &= self._boundaries(ends, place - back)
                cut = max(common)
                path += self._path(ends, cut)
                done, ends, ready = done + cut, ends[cut:], ready - cut
                window = max(4 * self.longest, ready + self.longest)
        ends += text[done + len(ends) - 1:]
        return path + self._path(ends, len(ends) - 1)

    @staticmethod
    def _boundaries(ends: list[str], place: int) -> set[int]:
        found = {0}
        while place > 0:
            found.add(place)
            place -= len(ends[place])
        return found

    @staticmethod
    def _path(ends: list[str], place: int) -> list[str]:
        path = []
        while place > 0:
            path.append(ends[place])
            place -= len(ends[place])
        return path[::-1]

    def _word_ids(self, word: str) -> tuple[int, ...]:
        found = []
        for piece in self.segment(word):
            found += [self.ids[piece]] if piece in self.ids else [self.bytes[x] for x in piece.encode()]
        return tuple(found)

    def encode_all(self, texts: list[str]) -> pa.ListArray:
        """Ids of every text."""
        split = [self.words.findall(" " + text.replace(SPACE, " ")) if text else [] for text in texts]
        coded = pa.array([word for words in split for word in words], pa.large_string()).dictionary_encode()
        words, which = coded.dictionary.to_pylist(), coded.indices.to_numpy()
        found, done = [np.zeros(0, np.int32)], 0
        begins, counts = np.zeros(len(words), np.int64), np.zeros(len(words), np.int64)
        short = np.array([i for i, word in enumerate(words) if len(word) <= SHORT], np.int64)
        for start in range(0, len(short), SIDE_BY_SIDE):
            some = short[start:start + SIDE_BY_SIDE]
            ids, n = self.segment_all([words[i] for i in some])
            begins[some], counts[some], done = done + np.cumsum(n) - n, n, done + len(ids)
            found.append(ids)
        for i in np.flatnonzero(counts == 0):
            found.append(np.array(self._word_ids(words[i]), np.int32))
            begins[i], counts[i], done = done, len(found[-1]), done + len(found[-1])
        # Each text takes the ids of its words from there.
        sizes = counts[which]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        taken = np.arange(ends[-1]) + np.repeat(begins[which] - ends[:-1], sizes)
        borders = np.concatenate([[0], np.cumsum([len(own) for own in split], dtype=np.int64)])
        return pa.ListArray.from_arrays(pa.array(ends[borders], pa.int32()), pa.array(np.concatenate(found)[taken]))

    def encode(self, text: str) -> list[int]:
        return self.encode_all([text])[0].as_py()

    def decode_all(self, ids: pa.ListArray) -> list[str]:
        """The text of each list of ids; it equals the encoded text unless that has the mark for spaces."""
        found = self.text.take(ids.flatten())
        _, offsets, data = found.buffers()
        ends = np.frombuffer(offsets, np.int64)[found.offset:][ids.offsets.to_numpy() - ids.offsets[0].as_py()].tolist()
        data = data.to_pybytes() if data else b""
        return [data[start + 1:end].decode("utf-8", "replace") for start, end in zip(ends, ends[1:])]

    def decode(self, ids: list[int]) -> str:
        return self.decode_all(pa.array([ids], pa.list_(pa.int32())))[0]


@lru_cache(2)
def load_model(serialized: bytes) -> PieceModel:
    """A worker's copy of the model, kept from task to task."""
    return PieceModel(serialized)


def model_bytes(path: str | None = None) -> bytes:
    """The model file, read once where the job starts; by default the one in TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def encode_texts(docs: DataFrame, model: bytes) -> DataFrame:
    """(doc_id, ids, round_trip) per row: piece ids, and whether they decode to the text.

    A null or empty text has no ids.  Repeated rows and null doc_ids stay; further columns
    are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = load_model(shared.value)
        for batch in batches:
            for part in text_slices(batch, "text", SLICE_BYTES):
                texts = [text or "" for text in part.column("text").to_pylist()]
                ids = pieces.encode_all(texts)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), ids,
                     pa.array([own == text for own, text in zip(pieces.decode_all(ids), texts)], pa.bool_())],
                    ["doc_id", "ids", "round_trip"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        encode, "doc_id long, ids array<int>, round_trip boolean")


def document_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Piece ids of every document."""
    encoded = encode_texts(spark.read.parquet(f"{sf_dir}/documents.parquet"), model_bytes())
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_ids"), "ids", "round_trip")
