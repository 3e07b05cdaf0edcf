"""Pack documents of many sources so that the training data keep a given mixture.

The token ids of each source form a queue, cut into packets of a fixed size.  Deficit
round-robin serves the queues: in each round, one sequence long, every queue earns its
share of the sequence as credit, sends as many packets as its credit covers and
carries the rest into the next round.  At any point of the packed data each source is
therefore within a packet of its target, however long its documents are.

How many packets a queue has sent after a number of rounds is a plain division, so the
place of every packet is known without replaying the rounds before it, and each task
places its own documents.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from math import lcm

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stellate.llm import word_bpe
from stellate.sources.tables import scratch_root

END_ID = 1
PLACED = "array<struct<start:bigint,length:bigint,ids_crc32:bigint,sequence_id:bigint,offset:bigint>>"


@dataclass(frozen=True)
class Mixture:
    """Where the tokens of each queue go.

    ``tokens`` and ``shares`` have an entry for each queue.  A sequence has ``capacity``
    tokens, a multiple of ``packet``.
    """

    tokens: tuple[int, ...]
    shares: tuple[int, ...]
    capacity: int
    packet: int

    @cached_property
    def price(self) -> int:
        """Credit that a packet costs; a round earns a queue its share times the capacity."""
        return self.packet * sum(self.shares)

    def sent(self, queue: int, rounds: int) -> int:
        """Packets of a queue that have gone after so many rounds."""
        credit = rounds * self.capacity * self.shares[queue] // self.price
        return min(credit, self.tokens[queue] // self.packet)

    def packet_place(self, queue: int, number: int) -> int:
        """How many packets of all queues go before packet ``number`` (from 0) of this one."""
        this_round = -(-(number + 1) * self.price // (self.capacity * self.shares[queue]))
        others = (self.sent(k, this_round - (k > queue)) for k in range(len(self.tokens)) if k != queue)
        return number + sum(others)

    def places(self, queue: int, start: int, end: int) -> Iterator[tuple[int, int]]:
        """(place, length) of the tokens from ``start`` to ``end`` of a queue, in their order.

        What a queue has left beyond its last full packet goes behind all packets.
        """
        full = self.tokens[queue] - self.tokens[queue] % self.packet
        while start < end:
            if start < full:
                number, inside = divmod(start, self.packet)
                length = min(end - start, self.packet - inside)
                yield self.packet_place(queue, number) * self.packet + inside, length
            else:
                length = end - start
                packets = sum(n - n % self.packet for n in self.tokens)
                yield packets + sum(n % self.packet for n in self.tokens[:queue]) + start - full, length
            start += length

    def sequence_at(self, place: int) -> tuple[int, int, int]:
        """(sequence, its first place, its length) of a place.

        All sequences are full but those at the very end: what is left there is split
        into lengths that are powers of two, which need no padding.
        """
        total = sum(self.tokens)
        sequence, first = place // self.capacity, place - place % self.capacity
        length = min(self.capacity, total - first)
        while length < self.capacity and length & (length - 1):
            part = 1 << length.bit_length() - 1
            if place < first + part:
                return sequence, first, part
            sequence, first, length = sequence + 1, first + part, length - part
        return sequence, first, length

    def pieces(self, queue: int, start: int, end: int) -> list[tuple[int, int, int, int]]:
        """(start, length, sequence, offset) of the pieces into which a document falls; starts count from 0."""
        found: list[tuple[int, int, int, int]] = []
        done = 0
        for place, length in self.places(queue, start, end):
            while length:
                sequence, first, size = self.sequence_at(place)
                here, offset = min(length, first + size - place), place - first
                if found and found[-1][2] == sequence and found[-1][3] + found[-1][1] == offset:
                    last = found.pop()
                    found.append((last[0], last[1] + here, sequence, last[3]))
                else:
                    found.append((done, here, sequence, offset))
                done, place, length = done + here, place + here, length - here
        return found


def encoded(docs: DataFrame, queues: list[str | None], tokenizer: str, key: str, text: str, source: str) -> DataFrame:
    """Ids of each document and its place in its task's share of its queue: key, queue, task, before, tokens, ids."""
    number = {name: k for k, name in enumerate(queues)}
    kind = docs.select(key).schema[0].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, words, end = TaskContext.get().partitionId(), word_bpe.load(tokenizer), END_ID.to_bytes(4, "little")
        so_far = [0] * (len(queues) + 1)
        for batch in batches:
            rows = []
            for name, body in zip(batch.column(1), batch.column(2), strict=True):
                queue, ids = number.get(name.as_py(), len(queues)), words.encode(body.as_py()) + end
                rows.append((queue, task, so_far[queue], len(ids) // 4, ids))
                so_far[queue] += len(ids) // 4
            kinds = [pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.binary()]
            columns = [pa.array(v, t) for v, t in zip(zip(*rows, strict=True), kinds, strict=True)] if rows else [
                pa.array([], t) for t in kinds]
            yield pa.record_batch([batch.column(0), *columns], ["id", "queue", "task", "before", "tokens", "ids"])

    return docs.select(F.col(key).alias("id"), source, text).mapInArrow(
        encode, f"id {kind}, queue int, task int, before long, tokens long, ids binary"
    )


def pack_mixture(
    docs: DataFrame,
    capacity: int,
    tokenizer: str,
    shares: dict[str | None, float] | None = None,
    packet: int = 256,
    most_queues: int = 255,
    key: str = "doc_id",
    text: str = "text",
    source: str = "source",
) -> DataFrame:
    """Pack every token of all documents into sequences that keep the mixture of sources.

    ``shares`` gives the target share of sources; all others are one queue with what is
    left of 1.  Without it every source keeps its share of all tokens, and the
    ``most_queues`` sources with the most documents have a queue each, the rest one
    together.  A queue that runs dry leaves its share to the others.

    Returns key, start, length, ids_crc32, doc_tokens, sequence_id and offset: one row
    for each piece of a document.  A document ends with an end id, so a null or empty
    text is one token.  A null source is a source; null and repeated keys are packed
    like others.  An empty table gives an empty one.
    """
    if capacity % packet:
        raise ValueError("a sequence must hold a whole number of packets")
    if shares is None:
        largest = docs.groupBy(source).count().orderBy(F.desc("count"), source).limit(most_queues)
        queues = [row[0] for row in largest.collect()]
    else:
        queues = list(shares)
        if min(shares.values()) <= 0 or sum(map(Fraction, shares.values())) > 1 + Fraction(1, 10**9):
            raise ValueError("shares must be above 0 and at most 1 together")
    spark, path = docs.sparkSession, scratch_root(docs.sparkSession, "mixture")
    encoded(docs, queues, tokenizer, key, text, source).write.option("compression", "zstd").parquet(path)
    stored = spark.read.parquet(path)

    by_task = stored.groupBy("queue", "task").agg(F.sum("tokens").alias("tokens"))  # a row for each task and queue
    earlier = Window.partitionBy("queue").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    starts = by_task.select("queue", "task", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)).alias("__first"))
    # As a stored table its size is known before the join, so the ids are not shuffled while it is small.
    starts.write.parquet(f"{path}-starts")
    tokens = [0] * (len(queues) + 1)
    for row in by_task.groupBy("queue").agg(F.sum("tokens")).collect():  # a row for each queue
        tokens[row[0]] = row[1]
    if shares is None:
        weights = [max(n, 1) for n in tokens]
    else:
        given = [Fraction(x).limit_denominator(10**6) for x in shares.values()]
        given.append(max(1 - sum(given), Fraction(1, 10**6)))
        scale = lcm(*(x.denominator for x in given))
        weights = [int(x * scale) for x in given]
    mixture = Mixture(tuple(tokens), tuple(weights), capacity, packet)

    def place(queue: pa.Array, start: pa.Array, ids: pa.Array) -> pa.Array:
        names = ("start", "length", "ids_crc32", "sequence_id", "offset")
        rows = []
        for number, first, body in zip(queue.to_pylist(), start.to_pylist(), ids, strict=True):
            view = memoryview(body.as_buffer())
            rows.append([
                dict(zip(names, (a, n, zlib.crc32(view[4 * a : 4 * (a + n)]), sequence, offset), strict=True))
                for a, n, sequence, offset in mixture.pieces(number, first, first + len(view) // 4)
            ])
        return pa.array(rows, pa.list_(pa.struct([(name, pa.int64()) for name in names])))

    placed = F.arrow_udf(place, PLACED)(F.col("queue"), F.col("before") + F.col("__first"), F.col("ids"))
    return (
        stored.join(spark.read.parquet(f"{path}-starts"), ["queue", "task"])
        .select(F.col("id").alias(key), F.col("tokens").alias("doc_tokens"), F.explode(placed).alias("piece"))
        .select(key, "piece.start", "piece.length", "piece.ids_crc32", "doc_tokens", "piece.sequence_id", "piece.offset")
    )
