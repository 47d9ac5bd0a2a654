"""Text quality scores from a factorisation machine.

The machine reads hashed words, structure statistics and metadata as one sparse
vector x and adds to a linear model a low-rank weight for every pair of
features. All pairs together cost linear time, because

    sum over i < j of <v_i, v_j> x_i x_j = 1/2 sum over f of ((sum_i v_if x_i)^2 - sum_i v_if^2 x_i^2)
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .frames import sampled
from .words import WordHasher, text_blocks, utf8_bytes

WORD_BINS = 4096
STEPS = 24  # bins of each statistic
STATISTICS = 10  # the last one is the metadata column
FEATURES = WORD_BINS + STATISTICS * STEPS


def _in_pairs(*kinds: str) -> np.ndarray:
    """Byte classes as two 32-bit counters in one integer, so that one running sum counts both."""
    first, second = (np.array([chr(b) in kind for b in range(256)], np.uint64) for kind in kinds)
    return first | second << np.uint64(32)


_UPPER_DIGIT = _in_pairs("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789")
_STOPS_SYMBOLS = _in_pairs(".,;:!?'\"()-", "#$%&*+/<=>@[\\]^_`{|}~")


@dataclass
class Sparse:
    """Feature values row by row; row i holds entries ``first[i]`` to ``first[i + 1]``."""

    columns: np.ndarray
    values: np.ndarray
    first: np.ndarray


def features(texts: pa.Array, extra: np.ndarray, hasher: WordHasher) -> Sparse:
    """Hashed words (damped counts, unit length) and one bin of each statistic."""
    words, rows = hasher(texts), len(texts)
    data, offsets = utf8_bytes(texts)
    size = np.maximum(np.diff(offsets), 1)
    counters = []
    for table in (_UPPER_DIGIT, _STOPS_SYMBOLS):
        total = np.diff(np.concatenate([[np.uint64(0)], np.cumsum(table[data])])[offsets])
        counters += [total & np.uint64(0xFFFFFFFF), total >> np.uint64(32)]
    of = words.text_of_word()
    number = np.diff(words.first)
    keys, counts = np.unique(of * WORD_BINS + (words.hashes >> np.uint64(52)).astype(np.int64), return_counts=True)
    row = keys // WORD_BINS
    distinct = np.bincount(row, minlength=rows)
    top = np.zeros(rows)
    np.maximum.at(top, row, counts)
    again = np.zeros(len(of), bool)
    again[1:] = (words.hashes[1:] == words.hashes[:-1]) & (of[1:] == of[:-1])
    some = np.maximum(number, 1)
    shares = [
        *(5 * c / size for c in counters),
        top / some,
        np.bincount(of, again, rows) / some,
        np.bincount(of, words.ends - words.starts, rows) / some / 20,
        distinct / np.minimum(some, WORD_BINS),
        np.log2(1 + number) / 20,
        np.log2(1 + np.maximum(np.nan_to_num(extra), 0)) / 24,
    ]
    bins = np.stack([np.clip(np.sqrt(s) * STEPS, 0, STEPS - 1).astype(np.int64) for s in shares], axis=1)
    values = 1 + np.log(counts)
    values /= np.sqrt(np.bincount(row, values**2, rows))[row]
    columns = np.concatenate([keys % WORD_BINS, (bins + WORD_BINS + np.arange(STATISTICS) * STEPS).ravel()])
    order = np.argsort(np.concatenate([row, np.repeat(np.arange(rows), STATISTICS)]), kind="stable")
    values = np.concatenate([values, np.full(rows * STATISTICS, 0.5)])
    return Sparse(columns[order], values[order], np.concatenate([[0], np.cumsum(distinct + STATISTICS)]))


@dataclass
class FactorisationMachine:
    bias: float
    weights: np.ndarray  # one per feature
    factors: np.ndarray  # a few per feature

    def probability(self, x: Sparse) -> np.ndarray:
        """Probability of label 1 for each row, in time linear in the entries."""
        v = self.factors[x.columns] * x.values[:, None]
        at = x.first[:-1]
        pairs = np.add.reduceat(v, at) ** 2 - np.add.reduceat(v**2, at)
        linear = np.add.reduceat(self.weights[x.columns] * x.values, at)
        return 1 / (1 + np.exp(-np.clip(self.bias + linear + pairs.sum(axis=1) / 2, -30, 30)))


def fit(x: Sparse, labels: np.ndarray, rank: int = 8, epochs: int = 12, batch: int = 128, rate: float = 0.02) -> FactorisationMachine:
    """Logistic loss, Adam steps over small dense batches; the same rows give the same machine."""
    rng = np.random.default_rng(7)
    share = np.clip(labels.mean(), 0.01, 0.99)
    theta = np.concatenate([np.zeros((FEATURES, 1)), rng.normal(0, 0.02, (FEATURES, rank))], axis=1)
    bias, mean, square, step = float(np.log(share / (1 - share))), np.zeros_like(theta), np.zeros_like(theta), 0
    for _ in range(epochs):
        order = rng.permutation(len(labels))
        for chosen in np.array_split(order, max(1, len(order) // batch)):
            dense = np.zeros((len(chosen), FEATURES))
            for i, r in enumerate(chosen):
                at = slice(x.first[r], x.first[r + 1])
                dense[i, x.columns[at]] = x.values[at]
            sums = dense @ theta[:, 1:]
            score = bias + dense @ theta[:, 0] + (sums**2 - dense**2 @ theta[:, 1:] ** 2).sum(axis=1) / 2
            error = (1 / (1 + np.exp(-np.clip(score, -30, 30))) - labels[chosen]) / len(chosen)
            slope = np.empty_like(theta)
            slope[:, 0] = dense.T @ error
            slope[:, 1:] = dense.T @ (error[:, None] * sums) - (dense**2).T @ error[:, None] * theta[:, 1:]
            slope += 1e-5 * theta
            step += 1
            mean = 0.9 * mean + 0.1 * slope
            square = 0.999 * square + 0.001 * slope**2
            theta -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
            bias -= rate * error.sum()
    return FactorisationMachine(bias, theta[:, 0].copy(), theta[:, 1:].copy())


def learn_quality(
    documents: DataFrame, labels: DataFrame, text: str = "text", metadata: str = "n_chars", doc_id: str = "doc_id",
    label: str = "quality", sample_rows: int = 6000,
) -> FactorisationMachine:
    """Fit the machine on about ``sample_rows`` labelled documents, picked by a hash of the id.

    Labels join on the id; rows without id or label are left out, and of several
    labels for an id the largest counts. Without any labelled document every
    text scores 0.5.
    """
    marks = labels.where(F.col(doc_id).isNotNull() & F.col(label).isNotNull())
    marks = marks.groupBy(F.col(doc_id).alias("id")).agg(F.max(label).cast("double").alias("label"))
    marks = sampled(marks, F.col("id"), sample_rows, marks.count())
    rows = documents.select(F.col(doc_id).alias("id"), F.col(text).alias("text"), F.col(metadata).cast("double").alias("extra"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in batches:
            extra = batch.column("extra").to_numpy(zero_copy_only=False)
            for row, block in text_blocks(batch.column("text")):
                x = features(block, extra[row : row + len(block)], hasher)
                first = pa.array(x.first, pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").slice(row, len(block)), batch.column("label").slice(row, len(block)),
                     pa.ListArray.from_arrays(first, pa.array(x.columns, pa.int32())),
                     pa.ListArray.from_arrays(first, pa.array(x.values, pa.float32()))],
                    ["id", "label", "columns", "values"],
                )

    found = rows.join(marks, "id").select(F.col("id").cast("long").alias("id"), "label", "text", "extra").mapInArrow(
        read, "id long, label double, columns array<int>, values array<float>"
    ).toArrow().sort_by("id")
    if not len(found):
        return FactorisationMachine(0.0, np.zeros(FEATURES), np.zeros((FEATURES, 1)))
    columns, values = found["columns"].combine_chunks(), found["values"].combine_chunks()
    x = Sparse(columns.flatten().to_numpy(), values.flatten().to_numpy().astype(float),
               np.concatenate([[0], np.cumsum(columns.value_lengths().to_numpy())]))
    return fit(x, found["label"].to_numpy())


def quality_score(text: Column, metadata: Column, machine: FactorisationMachine) -> Column:
    """Probability that a text has label 1. A null text counts as empty, null metadata as 0."""

    @F.arrow_udf("double")
    def score(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        hasher = WordHasher()
        for texts, extra in batches:
            extra = extra.to_numpy(zero_copy_only=False)
            found = [machine.probability(features(b, extra[r : r + len(b)], hasher)) for r, b in text_blocks(texts)]
            yield pa.array(np.concatenate(found) if found else np.empty(0), pa.float64())

    return score.asNondeterministic()(text, metadata.cast("double"))
