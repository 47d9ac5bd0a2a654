"""Language identification by rank-order profiles.

A profile is the list of a text's most frequent character n-grams (one to three
characters), most frequent first. A document gets the language whose profile is
nearest by out-of-place distance: the sum, over the document's n-grams, of how
far their ranks lie apart; an n-gram that a profile lacks counts as the profile's
length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .frames import sampled
from .words import text_blocks, utf8_bytes

UNKNOWN = "und"
BINS = 1 << 15  # n-grams are counted by hash
LENGTHS = 3
_MULTIPLIERS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D], np.uint32)


@dataclass(frozen=True)
class Profiles:
    """Languages and, for each, the rank of every n-gram (``length`` where the profile lacks it)."""

    languages: list[str]
    ranks: np.ndarray
    length: int


class NgramCounter:
    """Counts the n-grams of texts: letters in lower case, anything between words as one space."""

    def __init__(self) -> None:
        self.letter = np.fromiter((chr(c).isalpha() for c in range(0x30000)), bool, 0x30000)

    def __call__(self, texts: pa.Array) -> Iterator[np.ndarray | None]:
        """Counts by hash for each text; None for a text without letters."""
        data, offsets = utf8_bytes(pc.utf8_lower(texts))
        lead = (data & 0xC0) != 0x80
        begin = np.concatenate([[0], np.cumsum(lead)])[offsets]
        chars = np.frombuffer(data.tobytes().decode("utf-8", "replace").encode("utf-32-le", "replace"), np.uint32)
        letter = self.letter[np.minimum(chars, len(self.letter) - 1)]
        chars = np.where(letter, chars, np.uint32(32))
        keep = letter.copy()
        keep[1:] |= letter[:-1]
        inner = begin[(begin > 0) & (begin < len(chars))]
        keep[inner] = letter[inner]
        kept = np.concatenate([[0], np.cumsum(keep)])[begin]
        chars = chars[keep]
        for a, b in zip(kept[:-1], kept[1:], strict=True):
            yield self.count(chars[a:b]) if b > a else None

    def count(self, chars: np.ndarray) -> np.ndarray:
        padded = np.concatenate([[np.uint32(32)], chars, [np.uint32(32)]]).astype(np.uint32)
        counts, code = np.zeros(BINS, np.int64), np.zeros(len(padded), np.uint32)
        for n in range(LENGTHS):
            code = code[: len(padded) - n] * np.uint32(31) + padded[n:] * _MULTIPLIERS[0]
            mixed = (code ^ (code >> np.uint32(15))) * _MULTIPLIERS[n]
            counts += np.bincount(mixed >> np.uint32(17), minlength=BINS)
        return counts


def most_frequent(counts: np.ndarray, length: int) -> np.ndarray:
    """The hashes of the most frequent n-grams, most frequent first; ties by hash."""
    present = np.flatnonzero(counts)
    order = np.argsort(-counts[present], kind="stable")[:length]
    return present[order]


def learn_profiles(
    documents: DataFrame, text: str = "text", lang: str = "lang", doc_id: str = "doc_id",
    length: int = 400, sample_per_language: int = 400,
) -> Profiles:
    """Profiles of every language named in ``lang``, from about ``sample_per_language`` whole texts each.

    Rows without text or language are left out. The sample is picked by a hash
    of the id, so a larger corpus costs no more to learn from.
    """
    rows = documents.select(F.col(doc_id).alias("id"), F.col(text).alias("text"), F.col(lang).alias("lang"))
    rows = rows.where(F.col("text").isNotNull() & F.col("lang").isNotNull())
    totals = {r["lang"]: r["n"] for r in rows.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).collect()}
    if not totals:
        return Profiles([], np.zeros((0, BINS), np.int64), length)
    total = F.create_map(*[F.lit(part) for pair in sorted(totals.items()) for part in pair])[F.col("lang")]
    picked = sampled(rows, F.col("id"), sample_per_language, total)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter, sums = NgramCounter(), {}
        for batch in batches:
            languages = batch.column("lang").to_pylist()
            for row, block in text_blocks(batch.column("text")):
                for i, counts in enumerate(counter(block), row):
                    if counts is not None:
                        sums[languages[i]] = sums.get(languages[i], 0) + counts / counts.sum()
        for language, total in sums.items():
            at = np.flatnonzero(total)
            yield pa.RecordBatch.from_pydict({"lang": [language] * len(at), "bin": at.astype(np.int32), "n": total[at]})

    counts = (
        picked.mapInArrow(counted, "lang string, bin int, n double")
        .groupBy("lang", "bin").agg(F.sum("n").alias("n")).toPandas()  # languages x BINS rows at most
    )
    languages = sorted(counts["lang"].unique())
    ranks = np.full((len(languages), BINS), length, np.int64)
    for i, name in enumerate(languages):
        own = counts[counts["lang"] == name]
        total = np.zeros(BINS)
        total[own["bin"]] = own["n"].round(9)
        top = most_frequent(total, length)
        ranks[i, top] = np.arange(len(top))
    return Profiles(languages, ranks, length)


def language(text: Column, profiles: Profiles) -> Column:
    """Struct of ``lang`` and ``score`` for a text column.

    The score compares the nearest profile with the next: 0.5 when both are
    equally far, towards 1 the clearer the choice. A text that is null or has
    no letter gets ``und`` and 0, and so does every text when no language was
    learned. Ties go to the language that sorts first.
    """

    @F.arrow_udf("lang string, score double")
    def nearest(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = NgramCounter()
        for texts in batches:
            names, scores = [], []
            for _, block in text_blocks(texts):
                for counts in counter(block):
                    if counts is None or not profiles.languages:
                        names.append(UNKNOWN)
                        scores.append(0.0)
                        continue
                    top = most_frequent(counts, profiles.length)
                    apart = np.abs(profiles.ranks[:, top] - np.arange(len(top))).sum(axis=1)
                    best, *rest = np.sort(apart)[:2].tolist()
                    names.append(profiles.languages[int(apart.argmin())])
                    scores.append(rest[0] / (best + rest[0]) if rest and rest[0] else 1.0 if not rest else 0.5)
            yield pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["lang", "score"])

    return nearest.asNondeterministic()(text)  # so that Spark runs it once a row, not once a field
