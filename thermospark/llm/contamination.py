"""Documents that contain benchmark items.

Windows as long as an item slide over each document; a document shorter than the
item is one window. A window and an item are
compared by SimHash: fingerprints within ``RADIUS`` bits share a block that
differs in one bit at most, so an index over blocks finds every such pair. Exact
weighted similarity of their five-word shingles then decides. Windows that hold
no shingle of any item of their length have similarity 0 and get no fingerprint.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .words import U64, WordHasher, Words, mix, shingles, text_blocks

BITS = 256
BLOCKS = BITS // 8  # of one byte
RADIUS = 2 * BLOCKS - 1  # then some block differs in at most one bit; texts of similarity 0.8 lie about 39 bits apart
_POPCOUNT = np.array([bin(i).count("1") for i in range(256)], np.uint8)
_FILTER_BITS = 22
SHORT = (3, 4)  # words of an item with less than one shingle that are enough to tell it


def signs(hashes: np.ndarray) -> np.ndarray:
    """+1 or -1 for each of ``BITS`` bits of each shingle."""
    wide = np.stack([mix(hashes, 20 + i) for i in range(BITS // 64)], axis=1)
    return np.unpackbits(wide.view(np.uint8), axis=1).astype(np.int32) * 2 - 1


def window_fingerprints(hashes: np.ndarray, size: int) -> np.ndarray:
    """SimHash fingerprints, as bytes, of every window of ``size`` shingles."""
    total = np.concatenate([np.zeros((1, BITS), np.int32), np.cumsum(signs(hashes), axis=0)])
    return np.packbits(total[size:] - total[:-size] > 0, axis=1)


@dataclass
class Items:
    """Benchmark items by length in shingles, with their fingerprints and the block index."""

    ids: list[int | None]
    bags: list[np.ndarray]
    by_size: dict[int, np.ndarray]
    words: np.ndarray
    prints: np.ndarray
    files: dict[int, np.ndarray]  # by length: for each block and value, which items are filed there
    shingles: np.ndarray  # distinct, ascending
    sizes: list[np.ndarray]  # for each of them, the lengths of the items that hold it
    filter: np.ndarray
    short: dict[int, dict[int, list[int]]]  # items of three or four words, by length and hash

    @staticmethod
    def read(ids: list[int | None], texts: list[str]) -> Items:
        words = WordHasher()(pa.array(texts, pa.string()))
        runs, first = shingles(words)
        bags = [np.sort(runs[a:b]) for a, b in zip(first[:-1], first[1:], strict=True)]
        length = np.diff(first)
        by_size = {int(n): np.flatnonzero(length == n) for n in np.unique(length) if n}
        prints = np.zeros((len(bags), BITS // 8), np.uint8)
        for i, (a, n) in enumerate(zip(first[:-1], length, strict=True)):
            if n:
                prints[i] = window_fingerprints(runs[a : a + n], int(n))[0]
        values = np.arange(256, dtype=np.uint8)
        files = {n: _POPCOUNT[values[None, :, None] ^ prints[at].T[:, None, :]] <= 1 for n, at in by_size.items()}
        known, at = np.unique(runs, return_inverse=True)
        order = np.argsort(at, kind="stable")
        sizes = np.split(np.repeat(length, length)[order], np.cumsum(np.bincount(at, minlength=len(known)))[:-1]) if len(known) else []
        hit = np.zeros(1 << _FILTER_BITS, bool)
        hit[(known >> U64(64 - _FILTER_BITS)).astype(np.int64)] = True
        short: dict[int, dict[int, list[int]]] = {}
        for i, size in enumerate(np.diff(words.first).tolist()):
            if size in SHORT:
                short.setdefault(size, {}).setdefault(int(runs[first[i]]), []).append(i)
        return Items(ids, bags, by_size, np.diff(words.first), prints, files, known, [np.unique(s) for s in sizes], hit, short)

    def near(self, size: int, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of window and item within ``RADIUS`` bits, by way of the blocks they share."""
        items = self.by_size[size]
        shared = np.zeros((len(windows), len(items)), bool)
        for block, files in enumerate(self.files[size]):
            shared |= files[windows[:, block]]
        w, i = np.nonzero(shared)
        apart = _POPCOUNT[windows[w] ^ self.prints[items[i]]].sum(axis=1, dtype=np.int64)
        return w[apart <= RADIUS], items[i[apart <= RADIUS]]

    def search(self, hashes: np.ndarray, hits: np.ndarray, similarity: float) -> dict[int, tuple[float, int]]:
        """The best window of each item found in one document: similarity and first word.

        ``hits`` are the places of shingles that items hold.
        """
        best: dict[int, tuple[float, int]] = {}
        wanted: dict[int, list[int]] = {}
        for place, at in zip(hits.tolist(), np.searchsorted(self.shingles, hashes[hits]).tolist(), strict=True):
            for size in self.sizes[at].tolist():
                wanted.setdefault(size, []).append(place)
        for size, places in wanted.items():
            span = min(size, len(hashes))
            if span / size < similarity:  # too short to be similar
                continue
            # A similar window holds most of an item's shingles, repeats included.
            held = np.zeros(len(hashes) + 1, np.int64)
            held[np.array(places) + 1] = 1
            held = np.cumsum(held)
            starts = np.flatnonzero(held[span:] - held[:-span] > 0)
            for region in np.split(starts, np.flatnonzero(np.diff(starts) > 1) + 1):
                for part in np.array_split(region, -(-len(region) // 4096)):
                    begin = int(part[0])
                    prints = window_fingerprints(hashes[begin : int(part[-1]) + span], span)
                    for w, item in zip(*(x.tolist() for x in self.near(size, prints)), strict=True):
                        score = weighted_jaccard(np.sort(hashes[begin + w : begin + w + span]), self.bags[item])
                        if score >= similarity and score > best.get(item, (0.0,))[0]:
                            best[item] = (score, begin + w)
        return best


    def search_short(self, words: Words) -> Iterator[tuple[int, int, int]]:
        """Text, item and first word of the first place of each item of three or four words."""
        for size, held in self.short.items():
            runs, first = shingles(words, size)
            hits = np.flatnonzero(np.isin(runs, np.array(list(held), U64)))
            texts = np.searchsorted(first, hits, side="right") - 1
            done = set()
            for hit, text in zip(hits.tolist(), texts.tolist(), strict=True):
                if words.first[text + 1] - words.first[text] > size and (text, int(runs[hit])) not in done:  # else found as a whole text
                    done.add((text, int(runs[hit])))
                    yield from ((text, item, hit - int(first[text])) for item in held[int(runs[hit])])


def weighted_jaccard(a: np.ndarray, b: np.ndarray) -> float:
    """Similarity of two ascending lists, repeats counted."""
    x, n = np.unique(a, return_counts=True)
    y, m = np.unique(b, return_counts=True)
    _, i, j = np.intersect1d(x, y, assume_unique=True, return_indices=True)
    common = int(np.minimum(n[i], m[j]).sum())
    return common / (len(a) + len(b) - common) if common else 0.0


def contaminated(
    documents: DataFrame, benchmark: DataFrame, text: str = "text", doc_id: str = "doc_id", item_id: str = "item_id",
    similarity: float = 0.8, items_per_pass: int = 5_000,
) -> DataFrame:
    """Every document with a benchmark item in it: doc_id, item_id, similarity, first_word and words.

    One row per document and item, for the item's best window (the first of
    equals); ``words`` is that window's length. Case and punctuation do not count. An item of three
    or four words is found where all of them stand in a row, a shorter one only in
    a document that consists of it. Null and empty texts match nothing; items
    without id are searched for too. Benchmarks beyond ``items_per_pass`` items are searched for in
    several passes over the documents, so no task holds more than that.
    """
    spark = documents.sparkSession
    rows = documents.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
    given = benchmark.select(F.col(item_id).cast("long").alias("item_id"), F.col("text").cast("string").alias("text"))
    given = given.where(F.col("text").isNotNull()).distinct()
    passes = max(1, -(-given.count() // items_per_pass))
    schema = "doc_id long, item_id long, similarity double, first_word int, words int"
    found = spark.createDataFrame([], schema)
    for number in range(passes):
        chosen = given.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == number).toArrow().sort_by("item_id")
        items = spark.sparkContext.broadcast((chosen["item_id"].to_pylist(), chosen["text"].to_pylist()))

        def search(batches: Iterator[pa.RecordBatch], items=items) -> Iterator[pa.RecordBatch]:
            hasher, items = WordHasher(), Items.read(*items.value)
            for batch in batches:
                out = []
                for row, block in text_blocks(batch.column("text")):
                    words = hasher(block)
                    runs, first = shingles(words)
                    length = np.diff(words.first)
                    maybe = np.flatnonzero(items.filter[(runs >> U64(64 - _FILTER_BITS)).astype(np.int64)])
                    hits = maybe[np.isin(runs[maybe], items.shingles)]
                    of = np.searchsorted(first, hits, side="right") - 1
                    for t in np.unique(of).tolist():
                        own = slice(first[t], first[t + 1])
                        for item, (score, at) in items.search(runs[own], hits[of == t] - first[t], similarity).items():
                            out.append((batch.column("doc_id")[row + t].as_py(), items.ids[item], score, at, min(items.words[item], length[t]).item()))
                    for t, item, at in items.search_short(words):
                        out.append((batch.column("doc_id")[row + t].as_py(), items.ids[item], 1.0, at, items.words[item].item()))
                columns = list(zip(*out, strict=True)) if out else [[]] * 5
                kinds = (pa.int64(), pa.int64(), pa.float64(), pa.int32(), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["doc_id", "item_id", "similarity", "first_word", "words"]
                )

        found = found.unionByName(rows.mapInArrow(search, schema))
    return found.distinct()
