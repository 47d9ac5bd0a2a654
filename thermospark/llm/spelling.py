"""Spelling variants: groups words that differ by one letter under their most frequent form.

All words stand in two tries, one read forwards and one backwards, whose nodes
are numbered. A word with the letter at position i skipped is then a pair of
integers, the node of what comes before i and the node of what comes after it.
Two words meet in such a pair exactly if they differ in that one letter, and a
word meets a shorter one in it exactly if the shorter one lacks that letter. One
join on pairs thus finds all neighbours and nothing else.

The tries are never held as a whole. Words are range-sorted, so each part of the
order holds complete branches; only the branches of the first word of each part
can reach over several parts, and these get their numbers in advance.
"""

from __future__ import annotations

import itertools
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .frames import stored

SKIPPED, SKIPPED_TWIN, WHOLE = 0, 1, 2  # a letter left out; the second of two equal letters left out; nothing left out
NOBODY = np.iinfo(np.int64).max


def edge_numbers(firsts: list[str]) -> list[np.ndarray]:
    """Negative node numbers for every beginning of the given ascending words; shared beginnings share them."""
    out, last, used = [], "", 0
    for word in firsts:
        shared = len(os.path.commonprefix([last, word])) + 1 if out else 0
        own = -np.arange(used + 1, used + len(word) + 2 - shared, dtype=np.int64)
        out.append(np.concatenate([out[-1][:shared], own]) if out else own)
        last, used = word, used + len(own)
    return out


def trie_nodes(words: list[str], start: int, edges: dict[int, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Node numbers of every beginning of ascending distinct words, the empty one first, and where each word's begin.

    New nodes are numbered from ``start``. ``edges`` holds the given numbers of
    some rows' beginnings, which other words with these beginnings take over.
    """
    letters = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32)
    size = np.array([len(w) for w in words])
    first = np.concatenate([[0], np.cumsum(size + 1)])
    begin = first[:-1] - np.arange(len(words))
    out = np.empty(first[-1], np.int64)
    rows, shared, depth = np.arange(len(words)), np.arange(len(words)) > 0, 0
    while len(rows):
        # A beginning is new where the word before it, which has it or sorts before it, has another one.
        number = start + np.cumsum(~shared)
        start = int(number[-1])
        for row, known in edges.items():
            if depth < len(known):
                number[number == number[np.searchsorted(rows, row)]] = known[depth]
        out[first[rows] + depth] = number
        longer = size[rows] > depth
        before = np.concatenate([[False], longer[:-1]]) & shared
        rows, shared = rows[longer], before[longer]
        letter = letters[begin[rows] + depth]
        shared[1:] &= letter[1:] == letter[:-1]
        depth += 1
    return out, first


def with_nodes(words: DataFrame, column: str, backwards: bool = False, words_per_part: int = 50_000) -> DataFrame:
    """``words`` with a list of its trie nodes in ``column``: one number per beginning, or per ending if ``backwards``."""
    parts = max(1, -(-words.count() // words_per_part))
    key = F.reverse("word") if backwards else F.col("word")
    placed = stored(words.withColumn("key", key).repartitionByRange(parts, "key").withColumn("part", F.spark_partition_id()), "ordered-words")
    heads = placed.groupBy("part").agg(F.min("key").alias("head")).orderBy("part").collect()  # one word per part
    numbers = edge_numbers([r["head"] for r in heads])
    following = [*((r["head"], own) for r, own in zip(heads[1:], numbers[1:], strict=True)), (None, None)]
    edges = {r["part"]: (numbers[i], *following[i]) for i, r in enumerate(heads)}
    shared = words.sparkSession.sparkContext.broadcast(edges)

    def number(part: tuple[pa.Scalar], rows: pa.Table) -> pa.Table:
        own, after, next_ = shared.value[part[0].as_py()]
        rows = rows.take(pc.sort_indices(rows["key"]))
        keys = rows["key"].to_pylist()
        known = {0: own} if after is None else {0: own, len(keys): next_}
        nodes, first = trie_nodes(keys if after is None else [*keys, after], part[0].as_py() << 40, known)
        first = first[: len(keys) + 1]
        lists = pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(nodes[: first[-1]]))
        return rows.drop_columns(["key", "part"]).append_column(column, lists)

    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in words.schema)
    return placed.groupBy("part").applyInArrow(number, f"{fields}, {column} array<bigint>")


def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every pair of nodes that a word stands in: ``p``, ``s``, the word's ``id`` and what was left out, ``kind``."""
    for batch in batches:
        words = batch.column("word").to_pylist()
        letters = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32)
        before, after = (batch.column(side).flatten().to_numpy() for side in ("before", "after"))
        size = np.array([len(w) for w in words], np.int64)
        end = np.cumsum(size + 1)  # where the nodes of each word end
        row = np.repeat(np.arange(len(words)), size + 1)
        at = np.arange(len(row)) - (end - size - 1)[row]  # letters before the place
        rest = end[row] - 1 - at  # the node of all letters from the place on
        inner = at < size[row]
        of, place = row[inner], np.arange(len(letters))
        twin = np.zeros(len(letters), bool)
        twin[1:] = (letters[1:] == letters[:-1]) & (at[inner][1:] > 0)
        ids = batch.column("id").to_numpy()
        p, s, word = np.concatenate([before[inner], before]), np.concatenate([after[rest[inner] - 1], after[rest]]), np.concatenate([ids[of], ids[row]])
        kind = np.concatenate([np.where(twin, SKIPPED_TWIN, SKIPPED)[place], np.full(len(row), WHOLE)]).astype(np.int8)
        for i in range(0, len(p), 100_000):
            part = slice(i, i + 100_000)
            yield pa.RecordBatch.from_arrays([pa.array(x[part]) for x in (p, s, word, kind)], ["p", "s", "id", "kind"])


def meetings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows sorted by pair, each word with company: its ``id``, the number of near words there and the ``best`` of them.

    A pair can go on in the next batch, so each batch's last pair waits for it.
    """
    names, held = ("p", "s", "id", "kind"), None
    for batch in itertools.chain(batches, [None]):
        if batch is not None:
            new = [batch.column(name).to_numpy() for name in names]
            held = new if held is None else [np.concatenate(x) for x in zip(held, new, strict=True)]
        if held is None or not len(held[0]):
            continue
        p, s, ids, kind = held
        begin = np.flatnonzero(np.concatenate([[True], (p[1:] != p[:-1]) | (s[1:] != s[:-1])]))
        done = len(p) if batch is None else int(begin[-1])
        held = [x[done:] for x in held]
        begin = begin[begin < done]
        if not len(begin):
            continue
        ids, kind, count = ids[:done], kind[:done], np.diff(np.append(begin, done))
        group = np.repeat(np.arange(len(begin)), count)
        some = (count > 1)[group]
        ids, kind, count = ids[some], kind[some], count[count > 1]
        if not len(ids):
            continue
        begin, group = np.cumsum(count) - count, np.repeat(np.arange(len(count)), count)
        lowest = lambda chosen: np.minimum.reduceat(np.where(chosen, ids, NOBODY), begin)[group]
        skips = kind != WHOLE
        first, whole, single = lowest(skips), lowest(~skips), lowest(kind == SKIPPED)
        second = lowest(skips & (ids != first))
        other = np.where(ids == first, second, first)
        best = np.where(kind == WHOLE, single, np.where(kind == SKIPPED, np.minimum(other, whole), other))
        n = np.where(kind == WHOLE, np.add.reduceat(kind == SKIPPED, begin, dtype=np.int64)[group],
                     np.add.reduceat(skips, begin, dtype=np.int64)[group] - 1 + ((kind == SKIPPED) & (whole != NOBODY)))
        near = n > 0
        yield pa.RecordBatch.from_arrays([pa.array(x[near]) for x in (ids, n, best)], ["id", "n", "best"])


def neighbours(words: DataFrame) -> DataFrame:
    """For each word with near words: its ``id``, their number ``n_near``, and the smallest id among them, ``best``.

    Two near words meet in one pair only: of several equal letters in a row, the
    first stands for all when a letter is missing. A pair fixes all letters but
    one, so it holds no more words than there are letters.
    """
    nodes = with_nodes(with_nodes(words.select("word", "id"), "before"), "after", backwards=True)
    sorted_places = nodes.mapInArrow(places, "p long, s long, id long, kind byte").repartition("p", "s").sortWithinPartitions("p", "s")
    met = sorted_places.mapInArrow(meetings, "id long, n long, best long")
    return met.groupBy("id").agg(F.sum("n").alias("n_near"), F.min("best").alias("best"))


def roots(forms: DataFrame) -> DataFrame:
    """The last form that each ``word`` leads to, from ``word`` and ``form``; every pass doubles the steps taken."""
    found = stored(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        ahead = found.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if found.join(ahead, "root", "left_semi").isEmpty():
            return found
        found = stored(found.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "roots")


def spelling_forms(occurrences: DataFrame, word: str = "word", min_letters: int = 5, min_count: int = 3, times: int = 2) -> DataFrame:
    """The usual form of every word, from a table with one row per occurrence.

    Words of fewer than ``min_letters`` letters or ``min_count`` occurrences are
    left out, and so is null. Near words differ by exactly one inserted, deleted
    or replaced letter. A word's ``form`` is its most frequent near word (ties:
    the first in code-point order) if that occurs at least ``times`` as often,
    else null. ``root`` follows forms to the last one. Also returned: ``n``,
    ``n_near`` and the form's ``form_n``. A table without such words gives no rows.
    """
    given = occurrences.select(F.col(word).cast("string").alias("word")).where(F.length("word") >= min_letters)
    counted = given.groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_count)
    # Ids ascend from the most frequent word to the rarest, so the smaller id is the better form.
    words = stored(counted.orderBy(F.desc("n"), "word").withColumn("id", F.monotonically_increasing_id()), "words")
    best = words.select(F.col("id").alias("best"), F.col("word").alias("form"), F.col("n").alias("form_n"))
    near = neighbours(words).join(best, "best")
    taken = F.col("form_n") >= times * F.col("n")
    judged = stored(words.join(near, "id", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0).cast("bigint")).alias("n_near"),
        F.when(taken, F.col("form")).alias("form"), F.when(taken, F.col("form_n")).alias("form_n")), "forms")
    last = roots(judged.where(F.col("form").isNotNull()))
    return judged.join(last, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def words_in(documents: DataFrame, text: str = "text") -> DataFrame:
    """One row for every run of Latin letters (A to Z and U+00C0 to U+00FF) in a text, in the column ``word``.

    A-Z become small letters; all others, accented capitals included, stay as
    they are. The columns of ``documents`` other than ``text`` are kept. Null has no words.
    """
    small = F.translate(F.col(text).cast("string"), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    runs = F.split(small, "[^a-zÀ-ÿ]+")
    return documents.select(*(c for c in documents.columns if c not in (text, "word")), F.explode(runs).alias("word")).where("word != ''")
