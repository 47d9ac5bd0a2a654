"""Nearest neighbours by cosine with a permutation index.

A vector is represented by the order of its nearest pivots. It is posted in the
inverted files of its first few pivots; a query reads the files of its own first
pivots, ranks what it finds there by footrule distance between the two orders,
and reranks the best by exact cosine.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from .frames import sampled, stored


def usable_vectors(vectors: DataFrame, vec_id: str, embedding: str) -> DataFrame:
    """Ids and vectors, without vectors that are null, zero or hold null or non-finite components."""
    rows = vectors.select(F.col(vec_id).cast("long").alias("vec_id"), F.col(embedding).alias("v"))
    finite = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return rows.where(F.col("vec_id").isNotNull() & F.col("v").isNotNull() & finite & F.exists("v", lambda x: x != 0))


def units(rows: pd.Series) -> np.ndarray:
    found = np.stack(rows.to_numpy()).astype(np.float64)
    return found / np.linalg.norm(found / np.abs(found).max(axis=1, keepdims=True), axis=1, keepdims=True) / np.abs(found).max(axis=1, keepdims=True)


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, neighbours: int = 5, vec_id: str = "vec_id", embedding: str = "embedding",
    pivots: int = 128, posted: int = 4, probed: int = 32, order: int = 32, reranked: float = 0.5, rows_per_file: int = 20_000,
) -> DataFrame:
    """The ``neighbours`` nearest vectors of every query by cosine, without the query's own id.

    All vectors have the same length. Returns query_id, rank from 1, vec_id and
    score; ties go to the smaller id. Equal vectors are indexed once, with as
    many of their smallest ids as a query can need, so thousands of copies cost
    one entry. Pivots are distinct vectors picked by a hash. Files longer than
    ``rows_per_file`` are split over several tasks. Of each part, the share
    ``reranked`` with the smallest footrule distances is compared exactly; being a
    share, it finds as much in a large table as in a small one.
    """
    spark = vectors.sparkSession
    usable = usable_vectors(vectors, vec_id, embedding)
    ranked = W.partitionBy("key", "part").orderBy("vec_id")
    few = usable.select("vec_id", "v", F.xxhash64("v").alias("key"), F.pmod(F.xxhash64("vec_id"), F.lit(64)).alias("part"))
    few = few.withColumn("n", F.row_number().over(ranked)).where(F.col("n") <= neighbours + 1)
    distinct = few.groupBy("v").agg(F.slice(F.sort_array(F.collect_set("vec_id")), 1, neighbours + 1).alias("ids"))
    index = stored(distinct, "distinct-vectors")
    total = index.count()
    schema = "query_id long, rank int, vec_id long, score double"
    if not total:
        return spark.createDataFrame([], schema)
    centres = sampled(index, F.col("v"), 8 * pivots, total).orderBy(F.xxhash64("v", F.lit(3))).limit(pivots).toPandas()
    centres = units(centres["v"]) if len(centres) else units(index.limit(pivots).toPandas()["v"])
    depth, near = min(order, len(centres)), min(posted, len(centres))

    def orders(v: pd.Series) -> np.ndarray:
        return np.argsort(-(units(v) @ centres.T), axis=1, kind="stable")[:, :depth].astype(np.int32)

    @F.pandas_udf("array<int>")
    def permutation(v: pd.Series) -> pd.Series:
        return pd.Series(list(orders(v)))

    parts = max(1, -(-total * near // (len(centres) * rows_per_file)))
    files = index.withColumn("order", permutation("v")).withColumn("part", F.pmod(F.xxhash64("v"), F.lit(parts)))
    files = files.select("ids", "v", "order", "part", F.explode(F.slice("order", 1, near)).alias("pivot"))
    asked = usable_vectors(queries, vec_id, embedding).dropDuplicates(["vec_id"]).withColumn("order", permutation("v"))
    asked = asked.select(
        "vec_id", "v", "order", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long"))).alias("part"), F.col("order").alias("o")
    ).select("vec_id", "v", "order", "part", F.explode(F.slice("o", 1, min(probed, len(centres)))).alias("pivot"))

    def search(held: pd.DataFrame, asking: pd.DataFrame) -> pd.DataFrame:
        if not len(held) or not len(asking):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        vectors_, out = units(held["v"]), []
        place = np.full((len(held), len(centres)), depth, np.int16)  # where each pivot stands in a vector's order
        np.put_along_axis(place, np.stack(held["order"].to_numpy()), np.arange(depth, dtype=np.int16)[None, :], axis=1)
        ids = held["ids"].to_numpy()
        some = max(int(len(held) * reranked), 50)
        for query, v, own in zip(asking["vec_id"], units(asking["v"]), asking["order"], strict=True):
            footrule = np.abs(place[:, own] - np.arange(depth, dtype=np.int16)).sum(axis=1)
            best = np.argpartition(footrule, some)[:some] if len(held) > some else np.arange(len(held))
            cosine = vectors_[best] @ v
            limit = np.sort(cosine)[-min(len(best), neighbours + 1)] - 1e-12
            out += [(query, i, c) for at, c in zip(best[cosine >= limit], cosine[cosine >= limit], strict=True) for i in ids[at] if i != query]
        return pd.DataFrame(out, columns=["query_id", "vec_id", "score"])

    found = files.groupBy("pivot", "part").cogroup(asked.groupBy("pivot", "part")).applyInPandas(
        search, "query_id long, vec_id long, score double"
    ).groupBy("query_id", "vec_id").agg(F.max(F.round("score", 14)).alias("score"))
    by_score = W.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= neighbours).select(
        "query_id", F.col("rank").cast("int"), "vec_id", "score"
    )
