"""Removal of passages that repeat across documents, by sliding spans of sentences.

From every sentence on, the shortest run of at least two sentences and
``MIN_WORDS`` words is hashed. A sentence of ``LONG`` words or more is also hashed
alone, and cut into parts before words that their own hash selects, so that equal
passages have equal parts wherever they stand; runs of parts with ``MIN_WORDS``
words are hashed too. All runs of the corpus are joined by hash; where a
run occurs more than once, its first occurrence stays and the words under every
other one are removed, with the rest of their sentence's punctuation.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .frames import row_key, stored
from .words import U64, WordHasher, Words, mix, powers, text_blocks

MIN_SENTENCES, MIN_WORDS, LONG = 2, 20, 25
PART_WORDS = 8  # on average
_STOP = np.array([chr(b) in ".!?" for b in range(256)])
_SPACE = np.array([chr(b) in " \t\n\v\f\r" for b in range(256)])


def sentence_ends(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Positions after each sentence: a line's end, a stop before white space, or the text's end."""
    n = len(data)
    after = np.ones(n, bool)
    after[:-1] = _SPACE[data[1:]]
    last = offsets[1:][np.diff(offsets) > 0] - 1
    end = (_STOP[data] & after) | (data == 10)
    end[last] = True
    return np.flatnonzero(end) + 1


def part_runs(words: Words, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First word and word after the last of all runs inside long sentences; sentence i begins with word ``bounds[i]``."""
    long = np.flatnonzero(np.diff(bounds) >= LONG)
    cut = words.hashes % U64(PART_WORDS) == 0
    cut[bounds[:-1]] = True
    edges = np.append(np.flatnonzero(cut), len(cut))
    low, high = bounds[long], bounds[long + 1]
    of = np.searchsorted(low, edges[:-1], side="right") - 1
    inside = of >= 0
    inside[inside] = edges[:-1][inside] < high[of[inside]]
    begin, end, of = edges[:-1][inside], edges[1:][inside], of[inside]
    # The shortest run from every part on, and the shortest one up to every part.
    stop = edges[np.minimum(np.searchsorted(edges, begin + MIN_WORDS), len(edges) - 1)]
    start = edges[np.maximum(np.searchsorted(edges, end - MIN_WORDS, side="right") - 1, 0)]
    ahead, back = (stop <= high[of]) & (stop - begin >= MIN_WORDS), (start >= low[of]) & (end - start >= MIN_WORDS)
    return np.concatenate([low, begin[ahead], start[back]]), np.concatenate([high, stop[ahead], end[back]])


def spans(texts: pa.Array, hasher: WordHasher) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Of every run: its text, first word, word after the last, and hash. Words are numbered in their text."""
    words = hasher(texts)
    ends = sentence_ends(words.data, words.offsets)
    sentence = np.searchsorted(ends, words.starts, side="right")  # of each word, numbered through the block
    starts = np.flatnonzero(np.diff(sentence, prepend=-1))  # first word of each sentence that has words
    text = np.searchsorted(words.first, starts, side="right") - 1
    bounds = np.append(starts, len(sentence))
    k = len(starts)
    stop = np.maximum(np.searchsorted(bounds, starts + MIN_WORDS), np.arange(k) + MIN_SENTENCES)  # sentence after the run
    fits = stop <= k
    fits[fits] &= text[stop[fits] - 1] == text[fits]
    first, stop = np.flatnonzero(fits), stop[fits]
    up, down = hasher.up[: len(sentence) + 1], hasher.down
    if len(sentence) >= len(hasher.up):
        up, down = powers(0x9E3779B97F4A7C15, len(sentence) + 1), powers(pow(0x9E3779B97F4A7C15, -1, 2**64), len(sentence) + 1)
    total = np.concatenate([[U64(0)], np.cumsum(words.hashes * up[: len(sentence)])])
    runs = np.concatenate([[bounds[first], bounds[stop]], part_runs(words, bounds)], axis=1)
    a, b = np.unique(runs.astype(np.int64), axis=1) if len(first) < runs.shape[1] else runs
    hashes = mix((total[b] - total[a]) * down[a] + (b - a).astype(U64), 15)
    of = np.searchsorted(words.first, a, side="right") - 1
    return of, a - words.first[of], b - words.first[of], hashes


def _spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hasher = WordHasher()
    for batch in batches:
        for row, block in text_blocks(batch.column("text")):
            text, first, stop, hashes = spans(block, hasher)
            yield pa.RecordBatch.from_arrays(
                [pa.array(hashes.view(np.int64)), batch.column("doc_id").take(pa.array(text + row)), batch.column("key").take(pa.array(text + row)),
                 pa.array(first.astype(np.int32)), pa.array(stop.astype(np.int32))],
                ["span", "doc_id", "key", "first", "stop"],
            )


def without_runs(text: str, runs: list[tuple[int, int]], hasher: WordHasher) -> str:
    """``text`` without the words from ``first`` to before ``stop`` of each run; whole sentences go with their punctuation."""
    words = hasher(pa.array([text]), fold=False)
    ends = sentence_ends(words.data, words.offsets)
    sentence = np.searchsorted(ends, words.starts, side="right")
    edge = np.diff(sentence, prepend=-1, append=-1) != 0  # before each word, and after the last: a sentence begins or ends
    raw, kept, at = words.data.tobytes(), [], 0
    for first, stop in sorted(runs):
        begin = (int(ends[sentence[first] - 1]) if sentence[first] else 0) if edge[first] else int(words.starts[first])
        kept.append(raw[at : max(at, begin)])
        at = max(at, int(ends[sentence[stop - 1]] if edge[stop] else words.starts[stop]))
    return b"".join([*kept, raw[at:]]).decode().strip()


def remove_repeats(documents: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """``documents`` with repeated passages removed from ``text``, and all other columns as they were.

    Documents come first in order of their ids (null before all), and passages
    in order of their place. Case and punctuation do not count. Texts without a
    repeated run stay as they are, null and empty ones too; a text that only
    repeats others becomes empty. Rows equal in id and text are one document and
    keep the same text.
    """
    key = row_key(F.col(doc_id), F.col(text))
    rows = documents.select(F.col(doc_id).cast("long").alias("doc_id"), key.alias("key"), F.col(text).alias("text"))
    schema = "span long, doc_id long, key long, first int, stop int"
    found = rows.where(F.col("text").isNotNull()).mapInArrow(_spans, schema)
    places = found.groupBy("span").agg(F.min(F.struct("doc_id", "key", "first", "stop")).alias("head"), F.count(F.lit(1)).alias("n"))
    places = stored(places.where("n > 1").select("span", "head"), "repeated-spans")  # so that Spark can split the join of a hot span
    # A run that overlaps its own first occurrence is part of what stays.
    again = found.join(places, "span").where((F.col("key") != F.col("head.key")) | (F.col("first") >= F.col("head.stop")))
    runs = again.groupBy("key").agg(F.collect_set(F.struct("first", "stop")).alias("runs"))

    @F.arrow_udf("string")
    def cut(texts: pa.Array, removed: pa.Array) -> pa.Array:
        out, hasher = [], WordHasher()
        for text, spans_ in zip(texts.to_pylist(), removed, strict=True):
            out.append(None if text is None else without_runs(text, [(r["first"], r["stop"]) for r in spans_.as_py()], hasher))
        return pa.array(out, pa.string())

    names = documents.columns
    whole = F.struct(*(F.col(f"`{c}`") for c in names)).alias("row")
    old = F.col("row")[text]
    # Only texts with something to remove go through Python.
    joined = documents.select(key.alias("key"), whole).join(runs, "key", "left")
    joined = joined.withColumn("cut", cut.asNondeterministic()(F.when(F.col("runs").isNotNull(), old), "runs"))
    return joined.select(*(F.coalesce("cut", old).alias(c) if c == text else F.col("row")[c].alias(c) for c in names))
