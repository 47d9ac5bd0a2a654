"""Centroid clustering with the dimensions spread over shards, in exact integer arithmetic.

Vectors are cut into blocks of columns. A task that holds blocks adds up their
squared distances to the same columns of every centroid; the sums of a vector's
blocks give its distances, and the smallest names its cluster. Then every shard
moves its own columns of the centroids. No task needs whole vectors or whole
centroids, so neither their length nor their number is bounded by one task's memory.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .frames import stored


def whole_numbers(vector: Column, dimensions: int, scale: int) -> Column:
    """``floor(scale * x)`` of every component, or null for a vector of another length or with a null or non-finite component."""
    limit = int((2**62 / dimensions) ** 0.5) // 2  # so that squared distances fit in 64 bits
    usable = (F.size(vector) == dimensions) & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    scaled = F.transform(vector, lambda x: F.greatest(F.lit(-limit), F.least(F.lit(limit), F.floor(F.lit(float(scale)) * x.cast("double")))).cast("int"))
    return F.when(usable, scaled)


def distances(blocks: DataFrame, centroids: np.ndarray, width: int) -> DataFrame:
    """The nearest centroid of every row: ``row``, ``vec_id``, ``cluster`` (ties: the smallest number) and squared ``distance``."""
    names = [f"d{i}" for i in range(len(centroids))]

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            number = batch.column("block").to_numpy()
            for block in np.unique(number):
                rows = batch.filter(pa.array(number == block))
                own = centroids[:, block * width : (block + 1) * width]  # this shard's columns
                x = rows.column("part").flatten().to_numpy().astype(np.int64).reshape(len(rows), -1)
                apart = [((x - centre) ** 2).sum(axis=1) for centre in own]
                yield pa.RecordBatch.from_arrays([rows.column("row"), rows.column("vec_id"), *map(pa.array, apart)], ["row", "vec_id", *names])

    sums = blocks.mapInArrow(partial, f"row long, vec_id long, {', '.join(f'{name} long' for name in names)}")
    sums = sums.groupBy("row", "vec_id").agg(*(F.sum(name).alias(name) for name in names))
    nearest = F.least(*names) if len(names) > 1 else F.col(names[0])
    found = sums.select("row", "vec_id", nearest.alias("distance"), F.array(*names).alias("all"))
    return found.select("row", "vec_id", (F.array_position("all", F.col("distance")) - 1).cast("int").alias("cluster"), "distance")


def moved(blocks: DataFrame, assigned: DataFrame, centroids: np.ndarray, width: int) -> np.ndarray:
    """The centroids with every component replaced by its cluster's exact ``floor(sum / count)``; empty clusters keep theirs."""
    columns = blocks.select("row", "block", F.posexplode("part").alias("at", "x")).join(assigned.select("row", "cluster"), "row")
    sums = columns.groupBy("cluster", "block", "at").agg(F.sum("x").alias("total"), F.count(F.lit(1)).alias("n"))
    out = centroids.copy()
    for r in sums.collect():  # one row per component of a centroid
        out[r["cluster"], r["block"] * width + r["at"]] = r["total"] // r["n"]
    return out


def cluster_vectors(
    vectors: DataFrame, clusters: int = 40, rounds: int = 5, seed: int = 2, vec_id: str = "vec_id", embedding: str = "embedding",
    dimensions: int = 64, scale: int = 256, width: int = 32,
) -> DataFrame:
    """The cluster of every vector after ``rounds`` rounds of Lloyd's algorithm, the same on every run.

    Components count as ``floor(scale * x)``; those too large for exact 64-bit
    distances count as the largest that fits (millions at least). The first centroids
    are the vectors with the smallest SHA-256 of ``<seed>:<id>``, in that order.
    Ties go to the smaller cluster number. Returned: ``vec_id``, ``cluster``,
    squared ``distance``, its sums ``cluster_inertia`` and ``inertia``, and
    ``centroid_sha256``, the hash of the final centroid's components as text.

    Vectors that are null, of another length, or hold null or non-finite
    components are left out. Repeated rows each keep a row. A row without id is
    never a first centroid. Sums beyond 64 bits are null. Fewer usable vectors than ``clusters`` give fewer
    clusters, and none give an empty result.
    """
    spark = vectors.sparkSession
    whole = whole_numbers(F.col(embedding), dimensions, scale)
    rows = vectors.select(F.col(vec_id).cast("long").alias("vec_id"), whole.alias("v")).where(F.col("v").isNotNull())
    parts = F.array(*(F.struct(F.lit(i).alias("block"), F.slice("v", i * width + 1, width).alias("part")) for i in range(-(-dimensions // width))))
    rows = stored(rows.withColumn("row", F.monotonically_increasing_id()), "whole-vectors")
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    chosen = rows.where(F.col("vec_id").isNotNull()).orderBy(order, "v").limit(clusters).select("v").collect()
    if not chosen:
        return spark.createDataFrame([], "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string")
    centroids = np.array([r["v"] for r in chosen], np.int64)
    blocks = stored(rows.select("row", "vec_id", F.inline(parts)), "column-blocks")
    for _ in range(rounds):
        centroids = moved(blocks, distances(blocks, centroids, width), centroids, width)
    final = stored(distances(blocks, centroids, width), "clusters")
    totals = {r["cluster"]: r["total"] for r in final.groupBy("cluster").agg(F.try_sum("distance").alias("total")).collect()}
    texts = [hashlib.sha256(",".join(map(str, centre)).encode()).hexdigest() for centre in centroids.tolist()]
    known = spark.createDataFrame([(i, total, texts[i]) for i, total in totals.items()], "cluster int, cluster_inertia long, centroid_sha256 string")
    whole_sum = sum(totals.values()) if None not in totals.values() else 2**63
    return final.join(F.broadcast(known), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", F.lit(whole_sum if whole_sum < 2**63 else None).cast("long").alias("inertia"), "centroid_sha256"
    )
