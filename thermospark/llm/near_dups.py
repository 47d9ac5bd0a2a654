"""Near-duplicate groups with DartMinHash over weighted five-word shingles.

A shingle that occurs c times owns a region of weight c. Hashed darts fall into
every region at random times, one per unit of weight and time on average, and
each dart aims at one coordinate of the signature. The earliest dart per
coordinate stays. Two texts agree in a coordinate as often as their weighted
Jaccard similarity says. Only darts thrown before a time limit are made, so a
text costs its length plus a fixed number of darts.

Bands of the signature propose pairs, exact similarity confirms them, and linked
texts form groups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType

from .components import connected
from .frames import row_key, stored
from .words import U64, WordHasher, mix, powers, shingles, text_blocks

BANDS, ROWS = 25, 5  # finds a pair of similarity 0.8 with probability 0.9999
_DARTS = BANDS * ROWS * (np.log(BANDS * ROWS) + 2)  # enough to hit every coordinate of most texts
_NONE = U64(2**64 - 1)
FIRST_SLOTS, MORE_SLOTS = 2, 32  # texts of a bucket that the first round compares with the others, and the factor for each later round


def signatures(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """DartMinHash signatures, one row per text; text i owns ``hashes[first[i]:first[i + 1]]``, repeats included.

    An entry holds the time of the earliest dart and some of its hash. Texts without shingles keep empty entries.
    """
    k, texts = BANDS * ROWS, len(first) - 1
    out = np.full((texts, k), _NONE)
    weight = np.diff(first)
    text = np.repeat(np.arange(texts), weight)
    # The second time a shingle occurs in a text, it stands for its second unit of weight, and so on.
    own = hashes + mix(np.arange(texts), 4)[text]
    order = np.argsort(own)
    h, t, own = hashes[order], text[order], own[order]
    new = np.ones(len(h), bool)
    new[1:] = own[1:] != own[:-1]
    begin = np.flatnonzero(new)
    copy = np.arange(len(h)) - np.repeat(begin, np.diff(np.append(begin, len(h))))
    regions = np.where(copy > 0, mix(h + copy.astype(U64) * U64(0x9E3779B97F4A7C15), 5), h)
    limit = _DARTS / np.maximum(weight, 1)
    open_ = np.flatnonzero(weight > 0)
    while len(open_):  # a second, longer throw for the few texts with a coordinate that no dart hit
        chosen = np.isin(t, open_) if len(open_) < texts else slice(None)
        dart, of = regions[chosen], t[chosen]
        soon = mix(dart, 11) >> U64(11) >= (np.exp(-limit) * 2.0**53).astype(U64)[of]  # spares most logarithms below
        dart, of = dart[soon], of[soon]
        time = np.zeros(len(dart))
        while len(dart):
            dart = mix(dart, 11)
            time = time - np.log(((dart >> U64(11)).astype(np.float64) + 0.5) * 2.0**-53)
            alive = time < limit[of]
            dart, of, time = dart[alive], of[alive], time[alive]
            aim = mix(dart, 12)
            # Times order as their bit patterns do; the low bits tell darts apart.
            entry = (time.astype(np.float32).view(np.uint32).astype(U64) << U64(32)) | (aim >> U64(32))
            np.minimum.at(out.reshape(-1), of * k + (aim % U64(k)).astype(np.int64), entry)
        open_ = open_[(out[open_] == _NONE).any(axis=1)]
        limit[open_] *= 2
    return out


def bands(signature: np.ndarray) -> np.ndarray:
    """One hash per band; equal hashes mean that all rows of the band agree."""
    scale = powers(0xD6E8FEB86659FD93, ROWS + 1)[1:]
    joined = (signature.reshape(-1, BANDS, ROWS) * scale).sum(axis=2, dtype=U64)
    return mix(joined + np.arange(BANDS, dtype=U64), 13)


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each text: a hash of its whole word sequence and its bands."""
    hasher = WordHasher()
    for batch in batches:
        for row, block in text_blocks(batch.column("text"), 2 << 20):
            words = hasher(block)
            runs, first = shingles(words)
            number = np.diff(words.first)
            scale = hasher.up[: int(number.max(initial=0)) + 1]
            at = np.arange(len(words.hashes)) - np.repeat(words.first[:-1], number)
            total = np.concatenate([[U64(0)], np.cumsum(words.hashes * scale[at])])[words.first]
            content = mix(np.diff(total) + number.astype(U64), 14).view(np.int64)
            found = bands(signatures(runs, first)).view(np.int64)
            some = number > 0
            lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(some * BANDS)]), pa.int32()), pa.array(found[some].ravel()))
            yield pa.RecordBatch.from_arrays(
                [batch.column("key").slice(row, len(block)), batch.column("doc_id").slice(row, len(block)), pa.array(content), lists],
                ["key", "doc_id", "content", "bands"],
            )


@F.arrow_udf(ArrayType(IntegerType()))
def _shingle_hashes(texts: pa.Array) -> pa.Array:
    """32-bit hashes of a text's shingles in ascending order, repeats included."""
    hasher, values, ends = WordHasher(), [], [0]
    for _, block in text_blocks(texts):
        runs, first = shingles(hasher(block))
        runs = (runs >> U64(32)).astype(np.uint32).view(np.int32)
        order = np.lexsort((runs, np.repeat(np.arange(len(block)), np.diff(first))))
        values.append(runs[order])
        ends += (first[1:] + ends[-1]).tolist()
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(values) if values else [], pa.int32()))


@F.arrow_udf(DoubleType())
def _similarity(left: pa.Array, right: pa.Array) -> pa.Array:
    """Weighted Jaccard similarity of two ascending lists."""
    out = []
    for a, b in zip(left, right, strict=True):
        a, b = (np.asarray(x.values) for x in (a, b))
        both = np.concatenate([a, b])
        both.sort(kind="stable")
        values, counts = np.unique(a, return_counts=True)
        others, more = np.unique(b, return_counts=True)
        _, i, j = np.intersect1d(values, others, assume_unique=True, return_indices=True)
        common = int(np.minimum(counts[i], more[j]).sum())
        out.append(common / max(len(both) - common, 1))
    return pa.array(out, pa.float64())


def _similar(pairs: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """Those pairs ``a``, ``b`` whose texts are similar enough."""
    compared = pairs.join(texts.select(F.col("content").alias("a"), F.col("shingles").alias("x")), "a").join(
        texts.select(F.col("content").alias("b"), F.col("shingles").alias("y")), "b"
    )
    sizes = F.least(F.size("x"), F.size("y")) >= similarity * F.greatest(F.size("x"), F.size("y"))
    scored = compared.where(sizes).select("a", "b", _similarity.asNondeterministic()("x", "y").alias("s"))
    return scored.where(F.col("s") >= similarity).select("a", "b")


def _open_buckets(places: DataFrame) -> DataFrame:
    """The rows of buckets that still hold texts of more than one group, with the bucket's number of texts as ``held``."""
    apart = places.groupBy("band").agg(F.min("root").alias("low"), F.max("root").alias("high"), F.count(F.lit(1)).alias("held"))
    return stored(places.drop("held").join(apart.where("low < high").select("band", "held"), "band"), "left")


def _hopeful(left: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """``left`` without the texts that cannot be similar enough to any other text of their bucket.

    Shingles that no other remaining text has are never common to two texts. Of
    texts with n shingles, c of them shared with any other text, two have at most
    min(c, c') in common, and need ``share * (n + n')``.
    """
    share = similarity / (1 + similarity) - 1e-9
    words = texts.join(left.select("content").distinct(), "content", "left_semi").select("content", F.explode("shingles").alias("shingle"))
    owners = words.groupBy("shingle").agg(F.min("content").alias("content"), F.max("content").alias("last"), F.count(F.lit(1)).alias("times"))
    own = owners.where("content = last").groupBy("content").agg(F.sum("times").alias("own"))
    rest = stored(left.join(own, "content", "left").withColumn("shared", F.col("n") - F.coalesce("own", F.lit(0))).drop("own"), "rest")
    best = rest.groupBy("band").agg(F.min("n").alias("least"), F.max(F.col("shared") - share * F.col("n")).alias("spare"))
    fits = (F.col("shared") >= share * (F.col("n") + F.col("least"))) & (F.col("spare") >= share * F.col("n"))
    return rest.join(best, "band").where(fits).drop("least", "spare")


def _linked(places: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """Groups of linked texts, as ``node`` and ``root``, from the texts (``content``) of each bucket (``band``).

    In every round some texts of each bucket are compared with all others there
    that are not in their group yet, and then leave the bucket. So do texts too
    different from all that are left. A bucket is done when one group holds the
    rest, so each pair in it was compared, is linked through others, or cannot
    be similar. Texts with the largest ``reach`` go first: an original meets
    more texts than its edited copies do, and joins them at once. Rounds cost
    time however little is left, so each one takes many times more texts of a
    bucket than the last, and all of them where the bucket is small enough.
    """
    spark = places.sparkSession
    share = similarity / (1 + similarity) - 1e-9
    groups = spark.createDataFrame([], "node long, root long")
    sizes = texts.select("content", F.size("shingles").alias("n"), F.size("shingles").alias("shared"))
    left, slots = stored(places.join(sizes, "content").withColumn("root", F.col("content")), "left"), FIRST_SLOTS
    while not left.isEmpty():
        # One text of each slot, so that no task has to rank a whole bucket.
        slot = F.when(F.col("held") <= slots, F.col("content")).otherwise(F.pmod(F.xxhash64("content", F.lit(slots)), F.lit(slots))).alias("slot")
        best = F.max_by(F.struct("content", "root", "n", "shared", "bands"), F.struct("reach", "content")).alias("best")
        picked = left.groupBy("band", slot).agg(best).select("band", "best.*").toDF("band", "pick", "other", "m", "known", "theirs")
        picked = stored(picked, "picked")
        close = F.least("shared", "known") >= share * (F.col("n") + F.col("m"))
        # Two texts meet in several buckets; the first of these has to compare them, in the round that picks one of them.
        first = F.array_min(F.array_intersect("bands", "theirs")) == F.col("band")
        met = left.join(picked, "band").where((F.col("root") != F.col("other")) & close & first)
        pairs = met.select(F.least("content", "pick").alias("a"), F.greatest("content", "pick").alias("b")).distinct()
        groups = connected(groups.toDF("a", "b").unionByName(_similar(pairs, texts, similarity)))
        rest = left.join(picked.select("band", F.col("pick").alias("content")), ["band", "content"], "left_anti").drop("root")
        rest = rest.join(groups.withColumnRenamed("node", "content"), "content", "left").withColumn("root", F.coalesce("root", "content"))
        left, slots = _open_buckets(stored(rest, "rest")), slots * MORE_SLOTS
        if not left.isEmpty():
            left = _open_buckets(_hopeful(left, texts, similarity))
    return groups


def near_duplicates(documents: DataFrame, text: str = "text", doc_id: str = "doc_id", similarity: float = 0.8) -> DataFrame:
    """The group of every document: columns ``key``, ``doc_id``, ``group_id`` and ``keep``.

    Texts are linked when their weighted Jaccard similarity over runs of five
    words reaches ``similarity``; linked texts, directly or through others, share
    a group. A group is named after its smallest id. ``keep`` marks one document
    of each group. Case and punctuation do not count. Texts without any word
    (null and empty ones too) are never duplicates. ``key`` identifies a row by
    id and text; rows equal in both are one document here.
    """
    rows = documents.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
    rows = rows.withColumn("key", document_key(F.col("doc_id"), F.col("text")))
    sketched = rows.select("key", "doc_id", "text").mapInArrow(_sketch, "key long, doc_id long, content long, bands array<long>")
    # A text is known by its content; wordless ones by their row.
    content = F.when(F.size("bands") > 0, F.col("content")).otherwise(F.col("key")).alias("content")
    sketches = stored(sketched.select("key", "doc_id", content, "bands"), "sketches")
    first = stored(sketches.groupBy("content").agg(F.min_by("bands", "key").alias("bands"), F.min("key").alias("key")), "texts")
    places = first.select("content", F.explode("bands").alias("band"))
    shared = places.groupBy("band").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    places = stored(places.join(shared.withColumnRenamed("n", "held"), "band"), "places")
    reach = stored(places.groupBy("content").agg(F.sum("held").alias("reach"), F.collect_list("band").alias("bands")), "reach")
    held = first.join(reach, "content", "left_semi").select("key", "content")
    texts = rows.join(held, "key").groupBy("content").agg(F.min("text").alias("text"))
    texts = stored(texts.select("content", _shingle_hashes("text").alias("shingles")), "shingles")
    groups = _linked(places.join(reach, "content").select("content", "band", "held", "reach", "bands"), texts, similarity)
    known = sketches.select("key", "doc_id", "content").distinct()
    members = known.join(groups.select(F.col("node").alias("content"), "root"), "content", "left")
    named = stored(members.select("key", "doc_id", F.coalesce("root", "content").alias("root")), "members")
    heads = named.groupBy("root").agg(F.min(F.struct(F.col("doc_id").isNull().alias("x"), "doc_id", "key")).alias("head"))
    return named.join(heads, "root").select(
        "key", "doc_id", F.col("head.doc_id").alias("group_id"), (F.col("head.key") == F.col("key")).alias("keep")
    )


def document_key(doc_id: Column, text: Column) -> Column:
    return row_key(doc_id.cast("long"), text.cast("string"))
