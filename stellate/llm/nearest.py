"""Exact top-k search by inner product with a pivot-distance index.

Every vector is filed under its nearest pivot and its distance from it, in rings around
the pivot.  For a query at distance d from a pivot, the triangle inequality says how near
a vector of a ring can be, and so how high its inner product can get.  Each query first
looks into the rings with the highest bounds; its k-th best score there rules out most
others, and only rings that could still hold a better vector are searched.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stellate.llm.shared import settled

PIVOTS = 16
RINGS = 16
#: Vectors that place the pivots and the borders of the rings; all vectors are indexed.
SAMPLE_ROWS = 4096
#: Vectors that a query's first look covers, for each of the k it needs.
FIRST_LOOK = 10
LEAST_BLOCK, MOST_BLOCK = 256, 1 << 15


def matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Rows of equally long lists as a matrix of doubles."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)


def distances(rows: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Euclidean distance of each row from each pivot."""
    return np.sqrt(np.maximum(0, (rows**2).sum(1)[:, None] + (pivots**2).sum(1) - 2 * rows @ pivots.T))


@dataclass
class Rings:
    """Pivots, the outer borders of their rings, and what each ring holds."""

    pivots: np.ndarray
    borders: np.ndarray  # pivots x (RINGS - 1)
    nearest: np.ndarray | None = None
    farthest: np.ndarray | None = None
    longest: np.ndarray | None = None
    rows: np.ndarray | None = None

    def locate(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ring of each vector and its distance from that ring's pivot."""
        apart = distances(vectors, self.pivots)
        pivot = apart.argmin(1)
        distance = apart[np.arange(len(vectors)), pivot]
        return pivot * RINGS + (distance[:, None] > self.borders[pivot]).sum(1), distance

    def highest_scores(self, queries: np.ndarray) -> np.ndarray:
        """An upper bound on the inner product of each query with the vectors of each ring.

        |q - x| is at least the gap between q's distance and the ring, and
        2 q.x = |q|^2 + |x|^2 - |q - x|^2.
        """
        away = np.repeat(distances(queries, self.pivots), RINGS, axis=1)
        gap = np.maximum(0, np.maximum(away - self.farthest, self.nearest - away))
        bound = ((queries**2).sum(1)[:, None] + self.longest**2 - gap**2) / 2
        return np.where(self.rows > 0, bound + 1e-6 * (1 + np.abs(bound)), -np.inf)


def place_rings(sample: np.ndarray) -> Rings:
    """Pivots far apart from each other, and borders that cut their sample rows into equal rings."""
    chosen = [0]
    apart = distances(sample, sample[:1])[:, 0]
    while len(chosen) < min(PIVOTS, len(sample)):
        chosen.append(int(apart.argmax()))
        apart = np.minimum(apart, distances(sample, sample[chosen[-1:]])[:, 0])
    pivots = sample[chosen]
    away = distances(sample, pivots)
    own = away.argmin(1)
    cuts = np.linspace(0, 1, RINGS + 1)[1:-1]
    return Rings(pivots, np.array([np.quantile(away[own == p, p], cuts) if (own == p).any() else cuts for p in range(len(pivots))]))


def best_of(queries: pa.Table, vectors: pa.Table, k: int) -> pa.Table:
    """The k best vectors of a block for each query of a block, at least as good as its floor."""
    if not len(queries) or not len(vectors):
        return pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()), "score": pa.array([], pa.int64())})
    order = np.argsort(vectors["vec_id"].to_numpy(), kind="stable")
    ids, asked = vectors["vec_id"].to_numpy()[order], queries["query_id"].to_numpy()
    left, right = matrix(queries["asked"]), matrix(vectors["vector"])[order]
    if np.abs(left).max() * np.abs(right).max() * left.shape[1] >= 2**53:  # doubles would round
        left, right = left.astype(np.int64), right.astype(np.int64)
    scores = (left @ right.T).astype(np.int64)
    usable = (scores >= queries["floor"].to_numpy()[:, None]) & (ids != asked[:, None])
    scores[~usable] = np.iinfo(np.int64).min
    top = np.argsort(-scores.astype(np.float64), axis=1, kind="stable")[:, :k] if left.dtype == np.float64 else np.argsort(~scores, axis=1, kind="stable")[:, :k]
    kept = np.take_along_axis(usable, top, 1)
    return pa.table({
        "query_id": np.repeat(asked, kept.sum(1)),
        "vec_id": ids[top][kept],
        "score": np.take_along_axis(scores, top, 1)[kept],
    })


def search(queries: DataFrame, vectors: DataFrame, k: int) -> DataFrame:
    """The k vectors with the highest inner product for each query, ties to the smaller id.

    ``queries`` has query_id and vector, ``vectors`` has vec_id and vector; vectors are
    arrays of whole numbers.  A query is not compared with the vector of its own id.
    Null vectors, vectors with a null component, and vectors of another length than most
    are left out.  Returns query_id, rank (from 1), vec_id and score; a query with fewer
    than k candidates gets all of them, and empty tables give an empty result.
    """
    kinds = "query_id long, vec_id long, score long"
    common = vectors.agg(F.mode(F.size("vector"))).first()[0]

    def sound(df: DataFrame) -> DataFrame:
        return df.where((F.size("vector") == F.lit(common)) & ~F.exists("vector", lambda x: x.isNull()))

    vectors, queries = sound(vectors), sound(queries).select("query_id", F.col("vector").alias("asked"))
    sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_ROWS).select("vector").toArrow()
    if not len(sample):
        return queries.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    rings = place_rings(np.unique(matrix(sample["vector"]), axis=0))

    def located(batch: pa.Array) -> pa.Array:
        ring, distance = rings.locate(matrix(batch))
        return pa.StructArray.from_arrays([pa.array(ring.astype(np.int32)), pa.array(distance)], ["ring", "distance"])

    filed = settled(
        vectors.select("vec_id", "vector", F.arrow_udf(located, "struct<ring:int,distance:double>")("vector").alias("at"))
        .select("vec_id", "vector", "at.ring", "at.distance")
    )
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x))
    held = filed.groupBy("ring").agg(F.min("distance"), F.max("distance"), F.max(norm), F.count(F.lit(1))).collect()
    count = len(rings.pivots) * RINGS  # as many rows at most
    rings.nearest, rings.farthest, rings.longest, rings.rows = (np.zeros(count) for _ in range(4))
    for ring, *values in held:
        rings.nearest[ring], rings.farthest[ring], rings.longest[ring], rings.rows[ring] = values

    def look(asked: DataFrame, chosen: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> DataFrame:
        """Search the rings that ``chosen`` picks from the bounds and floors of the queries."""

        def picked(batch: pa.Array, floors: pa.Array) -> pa.Array:
            wanted = chosen(rings.highest_scores(matrix(batch)), floors.to_numpy())
            return pa.array([np.flatnonzero(row).astype(np.int32) for row in wanted], pa.list_(pa.int32()))

        spread = int(asked.sparkSession.conf.get("spark.sql.shuffle.partitions")) * 4
        size = int(min(MOST_BLOCK, max(LEAST_BLOCK, rings.rows.sum() // spread)))
        # A ring is cut into blocks of about `size` vectors, and its queries likewise; each pair of blocks is a group.
        sent = settled(asked.select(
            "query_id", "asked", "floor", F.explode(F.arrow_udf(picked, "array<int>")("asked", "floor")).alias("ring")))
        wants = dict(sent.groupBy("ring").count().collect())
        shares = [(r, int(-(-rings.rows[r] // size)), -(-n // size)) for r, n in wants.items()]
        blocks = F.broadcast(asked.sparkSession.createDataFrame(shares, "ring int, vector_blocks int, query_blocks int"))

        def dealt(df: DataFrame, key: str, own: str, other: str) -> DataFrame:
            mine = F.pmod(F.xxhash64(key), F.col(own)).cast("int").alias(own)
            return df.join(blocks, "ring").select(
                *df.columns, mine, F.explode(F.sequence(F.lit(0), F.col(other) - 1)).alias(other))

        keys = ["ring", "vector_blocks", "query_blocks"]
        return (
            dealt(sent, "query_id", "query_blocks", "vector_blocks").groupBy(*keys)
            .cogroup(dealt(filed.drop("distance"), "vec_id", "vector_blocks", "query_blocks").groupBy(*keys))
            .applyInArrow(lambda left, right: best_of(left, right, k), kinds)
        )

    def nearest_rings(bounds: np.ndarray, _: np.ndarray) -> np.ndarray:
        """Rings from the highest bound down, until they hold enough vectors."""
        order = np.argsort(-bounds, axis=1)
        before = np.cumsum(rings.rows[order], axis=1) - rings.rows[order]
        first = np.zeros(bounds.shape, bool)
        np.put_along_axis(first, order, before < FIRST_LOOK * k, 1)
        return first & (bounds > -np.inf)

    by_score = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    lowest = F.lit(np.iinfo(np.int64).min + 1)
    seen = settled(
        look(queries.select("query_id", "asked", lowest.alias("floor")), nearest_rings)
        .withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= k)
    )
    floors = seen.where(F.col("rank") == k).select("query_id", F.col("score").alias("floor"))
    known = queries.join(floors, "query_id", "left").select("query_id", "asked", F.coalesce("floor", lowest).alias("floor"))
    rest = look(known, lambda bounds, floor: (bounds >= floor[:, None]) & ~nearest_rings(bounds, floor))
    return (
        seen.select("query_id", "vec_id", "score").union(rest)
        .withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
