"""Exact ranked search for items (such as benchmark questions) among all documents.

A document's score for an item is an inner product: the weight of each term of the
item times what the term's occurrences count in the document.  Each task sorts its
documents into balls of similar ones and goes through them best first: no document of
a ball can score above the item's product with the ball's centre plus the item's
length times the ball's radius, so most balls need no look inside once an item has
its best documents.  Bounds are rounded up, and scores are computed in integers.
"""

from __future__ import annotations

import heapq
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stellate.sources.tables import scratch_root

#: Letters A-Z become lower case; ASCII characters that are no letter or digit separate terms.
TERM_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()
#: Items are searched in blocks of about this much text; their terms and weights go to every task.
BLOCK_BYTES = 200_000
#: Documents of one tree, and of one of its leaves.
TREE, LEAF = 4096, 32
NO_KEY = np.iinfo(np.int64).max


def terms(text: bytes | None) -> list[bytes]:
    """The terms of a text in UTF-8, repeats included."""
    return (text or b"").translate(TERM_BYTES).split()


def term_counts(docs: DataFrame, vocabulary: list[bytes], key: str, text: str) -> DataFrame:
    """For each document: id, n (its terms), and which terms of a vocabulary it holds how often."""
    number = {term: k for k, term in enumerate(vocabulary)}

    def count(texts: pa.Array) -> pa.Array:
        sizes, ends, held, times = [], [0], [], []
        for body in texts:
            found = terms(body.as_py())
            known = Counter(map(number.get, found))
            known.pop(None, None)
            sizes.append(len(found))
            held += known.keys()
            times += known.values()
            ends.append(len(held))
        lists = (pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(x, pa.int32())) for x in (held, times))
        return pa.StructArray.from_arrays([pa.array(sizes, pa.int64()), *lists], ["n", "terms", "times"])

    found = F.arrow_udf(count, "struct<n:bigint,terms:array<int>,times:array<int>>")(F.col(text).cast("binary"))
    return docs.select(F.col(key).cast("long").alias("id"), found.alias("found")).select("id", "found.*")


@dataclass
class Vectors:
    """Documents as sparse vectors: ``at`` and ``value`` hold the entries of document k from ``ends[k]`` on."""

    ids: np.ndarray
    ends: np.ndarray
    at: np.ndarray
    value: np.ndarray

    def take(self, rows: np.ndarray) -> Vectors:
        """These documents in this order."""
        sizes = (self.ends[1:] - self.ends[:-1])[rows]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        entries = np.repeat(self.ends[rows] - ends[:-1], sizes) + np.arange(ends[-1])
        return Vectors(self.ids[rows], ends, self.at[entries], self.value[entries])

    def products(self, dense: np.ndarray, first: int, last: int) -> np.ndarray:
        """Inner products of documents ``first`` to ``last`` with a dense vector."""
        a, b = self.ends[first], self.ends[last]
        each = self.value[a:b] * dense[self.at[a:b]]
        total = np.concatenate([each[:1] * 0, np.cumsum(each)])
        return total[self.ends[first + 1 : last + 1] - a] - total[self.ends[first:last] - a]


@dataclass
class Ball:
    """Documents ``first`` to ``last`` of a tree; none is further than ``radius`` from ``centre``."""

    first: int
    last: int
    centre: np.ndarray
    radius: float
    halves: tuple[Ball, ...] = ()


def grow(vectors: Vectors, stretch: np.ndarray) -> tuple[Vectors, list[Ball]]:
    """Sort documents into a tree of balls, the whole first; components are multiplied by ``stretch``.

    A ball is halved between the document furthest from its centre and the one
    furthest from that.
    """
    spread = Vectors(vectors.ids, vectors.ends, vectors.at, vectors.value * stretch[vectors.at])
    order, balls = np.arange(len(vectors.ids)), []
    squares = Vectors(spread.ids, spread.ends, np.zeros_like(spread.at), spread.value**2).products(np.ones(1), 0, len(order))

    def dense(row: int) -> np.ndarray:
        found = np.zeros(len(stretch))
        found[spread.at[spread.ends[row] : spread.ends[row + 1]]] = spread.value[spread.ends[row] : spread.ends[row + 1]]
        return found

    def ball(first: int, last: int) -> Ball:
        rows = order[first:last]
        own = spread.take(rows)
        centre = np.bincount(own.at, own.value, len(stretch)) / len(rows)
        far = squares[rows] - 2 * own.products(centre, 0, len(rows)) + centre @ centre
        # Differences of large squares lose digits: the radius gets room for that.
        found = Ball(first, last, centre, float(np.sqrt(max(far.max(), 0) + 1e-9 * (squares[rows].max() + 1))))
        balls.append(found)
        if len(rows) > LEAF:
            one = rows[np.argmax(far)]
            pole = dense(one)
            other = rows[np.argmax(squares[rows] - 2 * own.products(pole, 0, len(rows)))]
            side = own.products(dense(other) - pole, 0, len(rows))
            order[first:last] = rows[np.argsort(side, kind="stable")]
            middle = (first + last) // 2
            found.halves = (ball(first, middle), ball(middle, last))
        return found

    ball(0, len(order))
    return vectors.take(order), balls


class Best:
    """The ``k`` best documents so far of every item: highest score first, equal scores by smaller id."""

    def __init__(self, weights: np.ndarray, root: np.ndarray, k: int) -> None:
        """``weights``: item by term, integers; ``root``: square roots of the terms' own weights."""
        self.weights, self.root, self.k = weights, root, k
        with np.errstate(divide="ignore", invalid="ignore"):
            self.stretched = np.where(root > 0, weights / root, 0.0)
        self.length = np.sqrt((self.stretched**2).sum(axis=1))
        self.found = [np.zeros((2, 0), np.int64) for _ in weights]

    def search(self, vectors: Vectors) -> None:
        """Look through more documents."""
        tree, balls = grow(vectors, self.root)
        number = {id(ball): k for k, ball in enumerate(balls)}
        bounds = np.stack([ball.centre for ball in balls]) @ self.stretched.T
        bounds += np.outer([ball.radius for ball in balls], self.length)
        bounds = np.ceil(bounds * (1 + 1e-9)) + 1
        for item, weights in enumerate(self.weights):
            own, queue = bounds[:, item], [(-bounds[0, item], 0)]
            while queue:
                bound, k = heapq.heappop(queue)
                best = self.found[item]
                if best.shape[1] == self.k and -bound < best[0, -1]:
                    break
                if balls[k].halves:
                    for half in balls[k].halves:
                        heapq.heappush(queue, (-own[number[id(half)]], number[id(half)]))
                else:
                    self.add(item, tree.products(weights, balls[k].first, balls[k].last), tree.ids[balls[k].first : balls[k].last])

    def add(self, item: int, scores: np.ndarray, ids: np.ndarray) -> None:
        """Keep the best of old and new documents."""
        best = self.found[item]
        floor = best[0, -1] if best.shape[1] == self.k else 1
        good = scores >= max(floor, 1)
        if good.any():
            both = np.concatenate([best, np.stack([scores[good], ids[good]])], axis=1)
            self.found[item] = both[:, np.lexsort((both[1], -both[0]))[: self.k]]


def search_block(stored: DataFrame, items: list[tuple[int, Counter]], vocabulary: int, k: int) -> DataFrame:
    """The ``k`` best documents of each task for every item: item, id, score."""
    holders = stored.select(F.explode("terms").alias("term")).groupBy("term").count().collect()  # at most the vocabulary
    documents, total = stored.where("n > 0").agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(0))).first()
    held = np.zeros(vocabulary, np.int64)
    for term, count in holders:
        held[term] = count
    weight = np.floor(1000 * np.log((2 * documents + 2) / (2 * held + 1))).astype(np.int64)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = np.zeros((len(items), vocabulary), np.int64)
        for row, (_, wanted) in enumerate(items):
            weights[row, list(wanted)] = weight[list(wanted)] * list(wanted.values())
        best = Best(weights, np.sqrt(weight), k)
        for batch in batches:
            lists = batch.column("terms"), batch.column("times")
            at, times = (x.flatten().to_numpy(zero_copy_only=False).astype(np.int64) for x in lists)
            sizes = np.diff(lists[0].offsets.to_numpy())
            n = batch.column("n").to_numpy(zero_copy_only=False)
            length = np.repeat(25 + 75 * n * documents // max(total, 1), sizes)
            value = 1_000_000_000 * times // (1000 * times + 8 * length)
            ids = batch.column("id").fill_null(NO_KEY).to_numpy(zero_copy_only=False)
            vectors = Vectors(ids, np.concatenate([[0], np.cumsum(sizes)]), at, value)
            some = np.flatnonzero(sizes)
            for first in range(0, len(some), TREE):
                best.search(vectors.take(some[first : first + TREE]))
        for (number, _), (scores, ids) in zip(items, best.found, strict=True):
            keys = pa.array(ids, mask=ids == NO_KEY)
            yield pa.record_batch([pa.array([number] * len(ids), pa.int64()), keys, pa.array(scores)], ["item", "id", "score"])

    return stored.select("id", "n", "terms", "times").mapInArrow(search, "item long, id long, score long")


def blocks(items: DataFrame) -> Iterator[list[tuple[int, object, list[bytes]]]]:
    """(number, id, terms) of the items, in blocks of about `BLOCK_BYTES` of text."""
    block, size = [], 0
    for number, (item, body) in enumerate(items.toLocalIterator()):
        block.append((number, item, terms(bytes(body or b""))))
        size += len(body or b"") + 100
        if size >= BLOCK_BYTES:
            yield block
            block, size = [], 0
    if block:
        yield block


def ranked_documents(
    docs: DataFrame, items: DataFrame, k: int = 10, key: str = "doc_id", item_key: str = "item_id", text: str = "text"
) -> DataFrame:
    """The ``k`` highest-scoring documents of every item: item_key, rank (from 1), key, score.

    Documents without a common term of positive weight are no results.  Equal scores go
    by ascending key, a null key last.  Null texts have no terms.  Each row of ``items``
    is ranked for itself, also if its key is null or repeated; repeated documents are
    documents of their own.  Keys of documents are integers.
    """
    spark, item_type = docs.sparkSession, items.schema[item_key].dataType.simpleString()
    out = spark.createDataFrame([], f"{item_key} {item_type}, rank int, {key} long, score long")
    for block in blocks(items.select(item_key, F.col(text).cast("binary"))):
        vocabulary = sorted({term for _, _, found in block for term in found})
        number = {term: at for at, term in enumerate(vocabulary)}
        path = scratch_root(spark, "terms")
        term_counts(docs, vocabulary, key, text).write.parquet(path)
        wanted = [(row, Counter(map(number.get, found))) for row, _, found in block]
        found = search_block(spark.read.parquet(path), wanted, len(vocabulary), k)
        names = spark.createDataFrame([row[:2] for row in block], f"item long, {item_key} {item_type}")
        best = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("id"))
        ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).join(names, "item")
        out = out.unionByName(ranked.select(item_key, "rank", F.col("id").alias(key), "score"))
    return out
