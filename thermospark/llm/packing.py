"""Best-fit packing of tokenized documents into sequences of a fixed length.

Sorted by size, documents and gaps form runs of equal sizes, at most one run per
token count. The packing repeats one bulk sweep over these runs, from the largest
size down: every document is matched with its successor, the smallest gap that
still holds it, and where several want the same gap, their rank in the run
decides. Then the gaps shrink and the next sweep begins. A run takes as much
work as a single document, so a sweep's cost does not depend on the number of
documents. Every document then finds its own place by its size and rank.
"""

from __future__ import annotations

import sys
import types
import unicodedata
import zlib
from array import array
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from .frames import stored
from .words import HashNumbers, WordHasher, Words, text_blocks

SEPARATOR = 0  # the id after each document
_PUNCTUATION = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"


class ChunkVocabulary:
    """Token ids of white-space separated chunks, each distinct chunk tokenized once.

    Valid for byte-level tokenizers that fold case, drop white space and never
    join text across it. About ``limit`` chunks are remembered, for as long as
    the Python worker lives.
    """

    def __init__(self, path: str, limit: int = 400_000) -> None:
        from tokenizers import Tokenizer

        with open(path, encoding="utf-8") as file:
            self.tokenizer = Tokenizer.from_str(file.read())
        self.hasher, self.limit = WordHasher(chunks=True), limit
        # Byte-level vocabularies write bytes that are not printable as the characters from 256 on.
        plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
        self.visible = {b: 256 + i for i, b in enumerate(b for b in range(256) if b not in plain)}
        self.clear()

    @staticmethod
    def of_worker(path: str) -> ChunkVocabulary:
        """This worker process's vocabulary for a tokenizer file; later tasks find it again."""
        kept = sys.modules.setdefault("thermospark_worker_state", types.ModuleType("thermospark_worker_state"))
        if getattr(kept, "path", None) != path:
            kept.path, kept.vocabulary = path, ChunkVocabulary(path)
        return kept.vocabulary

    def clear(self) -> None:
        self.stems: dict[str, bytes] = {}  # ids as 32-bit numbers, which take a fraction of a list's memory
        self.numbers = HashNumbers(self.limit)
        self.ids = np.zeros(0, np.uint32)
        self.ends = np.zeros(1, np.int64)  # chunk i: ids[ends[i - 1]:ends[i]]

    def whole(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def stem(self, word: str) -> bytes:
        """Ids of a word or a run of punctuation."""
        ids = self.stems.get(word)
        if ids is None:
            if word.isalpha() and (word.isascii() or word.islower() and unicodedata.is_normalized("NFC", word)):
                seen = word if word.isascii() else word.encode().decode("latin-1").translate(self.visible)
                ids = [token.id for token in self.tokenizer.model.tokenize(seen)]
            else:
                ids = self.whole(word)
            ids = self.stems[word] = array("I", ids).tobytes()
        return ids

    def chunk(self, chunk: str) -> bytes:
        """Ids of a chunk; closing punctuation after a letter is looked up apart, as it is tokenized apart."""
        if chunk.isascii():
            chunk = chunk.lower()
        stem = chunk.rstrip(_PUNCTUATION)
        if stem and stem != chunk and stem[-1].isalnum() and ord(stem[-1]) < 0x250:
            return self.stem(stem) + self.stem(chunk[len(stem) :])
        return self.stem(chunk)

    def add(self, words: Words, unseen: np.ndarray) -> None:
        hashes, first = np.unique(words.hashes[unseen], return_index=True)
        at = unseen[first]
        data = words.data.tobytes()
        found = [self.chunk(data[a:b].decode()) for a, b in zip(words.starts[at].tolist(), words.ends[at].tolist(), strict=True)]
        sizes = np.fromiter(map(len, found), np.int64, len(found)) // 4
        self.numbers.add(hashes, np.arange(len(found), dtype=np.int32) + len(self.ends))
        self.ids = np.concatenate([self.ids, np.frombuffer(b"".join(found), np.uint32)])
        self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(sizes)])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All texts' ids, each text followed by the separator, and where each text's ids begin."""
        special = np.flatnonzero(pc.fill_null(pc.match_substring(texts, "<|"), False).to_numpy(zero_copy_only=False))
        if len(special):  # may name special tokens, which are looked for before anything else
            named = [self.whole(texts[i].as_py()) for i in special.tolist()]
            texts = pc.if_else(pc.match_substring(texts, "<|"), "", texts)
        if len(self.ends) > self.limit:
            self.clear()
        words = self.hasher(texts)
        numbers = self.numbers.find(words.hashes)
        unseen = np.flatnonzero(numbers == 0)
        if len(unseen):
            self.add(words, unseen)
            numbers[unseen] = self.numbers.find(words.hashes[unseen])
        first = self.ends[numbers - 1]
        sizes = self.ends[numbers] - first
        total = np.concatenate([[0], np.cumsum(sizes)])
        ends = total[words.first]
        flat = self.ids[np.arange(total[-1]) + np.repeat(first - total[:-1], sizes)]
        if len(special):
            flat = np.insert(flat, np.repeat(ends[special], [len(x) for x in named]), list(chain.from_iterable(named)))
            more = np.zeros(len(texts), np.int64)
            more[special] = [len(x) for x in named]
            ends = ends + np.concatenate([[0], np.cumsum(more)])
        begin = ends + np.arange(len(ends))
        out = np.full(begin[-1], SEPARATOR, "<u4")
        out[np.arange(len(flat)) + np.repeat(np.arange(len(texts)), np.diff(ends))] = flat
        return out, begin


def pieces(documents: DataFrame, tokenizer_file: str, capacity: int, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """Every document's ids, cut where they exceed ``capacity``: one row per piece, with its task and rank by length there."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, task = ChunkVocabulary.of_worker(tokenizer_file), TaskContext.get().partitionId()
        seen = np.zeros(capacity + 1, np.int64)
        for batch in batches:
            ids = batch.column(0)
            for row, block in text_blocks(batch.column(1), 1 << 20):
                tokens, begin = vocabulary.encode(block)
                count = -(-np.diff(begin) // capacity)
                document = np.repeat(np.arange(len(block)), count)
                number = np.arange(len(document)) - np.repeat(np.cumsum(count) - count, count)
                start = number * capacity
                length = np.minimum(np.diff(begin)[document] - start, capacity)
                at = begin[document] + start
                view = memoryview(tokens).cast("B")
                check = [zlib.crc32(view[4 * a : 4 * (a + n)]) for a, n in zip(at.tolist(), length.tolist(), strict=True)]
                order = np.argsort(length, kind="stable")
                runs = np.bincount(length, minlength=capacity + 1)
                rank = np.empty(len(length), np.int64)
                rank[order] = np.arange(len(length)) - np.repeat(np.cumsum(runs) - runs, runs)
                rank += seen[length]
                seen += runs
                yield pa.RecordBatch.from_arrays(
                    [ids.take(pa.array(document + row)), pa.array(number.astype(np.int32)), pa.array(start), pa.array(length),
                     pa.array(check, pa.int64()), pa.array(np.full(len(document), task, np.int32)), pa.array(rank)],
                    ["doc_id", "piece", "start", "length", "ids_crc32", "task", "rank"],
                )

    rows = documents.select(F.col(doc_id).cast("long"), F.col(text).cast("string"))
    return rows.mapInArrow(cut, "doc_id long, piece int, start long, length long, ids_crc32 long, task int, rank long")


@dataclass(frozen=True)
class Places:
    """Where pieces go: those of ``length`` with ranks from ``rank`` on fill sequences from ``sequence`` on, at ``offset``."""

    length: np.ndarray
    rank: np.ndarray
    sequence: np.ndarray
    offset: np.ndarray
    sequences: int

    def find(self, length: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = np.searchsorted(self.length << 44 | self.rank, length << 44 | rank, side="right") - 1
        return self.sequence[at] + rank - self.rank[at], self.offset[at]


def best_fit(counts: dict[int, int], capacity: int) -> Places:
    """Pack ``counts[length]`` pieces of each length into sequences of ``capacity`` by repeated bulk sweeps."""
    left = {length: n for length, n in sorted(counts.items(), reverse=True) if n}
    placed = dict.fromkeys(left, 0)
    gaps: list[tuple[int, int, int]] = []  # size, first sequence, sequences
    found: list[tuple[int, int, int, int]] = []
    sequences = 0
    while left:
        smallest = min(left)
        gaps = sorted((g for g in gaps if g[0] >= smallest), reverse=True)
        if not gaps:  # as many new sequences as the rest needs at least
            new = -(-sum(length * n for length, n in left.items()) // capacity)
            gaps = [(capacity, sequences, new)]
            sequences += new
        stack, shrunk, following = [], [], 0
        for length in list(left):
            while following < len(gaps) and gaps[following][0] >= length:
                stack.append(gaps[following])
                following += 1
            while stack and left[length]:
                size, sequence, n = stack.pop()
                taken = min(n, left[length])
                found.append((length, placed[length], sequence, capacity - size))
                placed[length] += taken
                left[length] -= taken
                shrunk.append((size - length, sequence, taken))
                if n > taken:
                    stack.append((size, sequence + taken, n - taken))
            if not left[length]:
                del left[length]
        gaps = shrunk + stack + gaps[following:]
    table = np.array(sorted(found), np.int64).reshape(-1, 4)
    return Places(table[:, 0], table[:, 1], table[:, 2], table[:, 3], sequences)


def pack(documents: DataFrame, tokenizer_file: str, capacity: int = 2048, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """Pack whole documents into sequences of at most ``capacity`` ids.

    A document's ids end with one separator id, so a null or empty text gives a
    piece of length 1. Only documents longer than ``capacity`` are cut. Repeated
    rows are packed as often as they occur. Returns one row per piece: doc_id,
    piece, start, length, ids_crc32, sequence_id and offset. ``tokenizer_file``
    must be readable on every executor.
    """
    cut = stored(pieces(documents, tokenizer_file, capacity, text, doc_id), "pieces")
    runs = cut.groupBy("task", "length").agg(F.count(F.lit(1)).alias("n"))
    before = F.sum("n").over(W.partitionBy("length").orderBy("task").rowsBetween(W.unboundedPreceding, -1))
    bases = runs.select("task", "length", F.coalesce(before, F.lit(0)).alias("base"))
    counts = {r["length"]: r["n"] for r in runs.groupBy("length").agg(F.sum("n").alias("n")).collect()}  # capacity rows at most
    places = best_fit(counts, capacity)

    @F.arrow_udf("sequence_id long, offset long")
    def place(length: pa.Array, rank: pa.Array) -> pa.Array:
        sequence, offset = places.find(length.to_numpy(), rank.to_numpy())
        return pa.StructArray.from_arrays([pa.array(sequence), pa.array(offset)], ["sequence_id", "offset"])

    ranked = cut.join(bases, ["task", "length"]).withColumn("rank", F.col("rank") + F.col("base"))
    return ranked.withColumn("place", place.asNondeterministic()("length", "rank")).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "place.sequence_id", "place.offset"
    )
