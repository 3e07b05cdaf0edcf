"""Pack documents into training sequences of a fixed number of tokens.

Only the *lengths* decide how well documents fit together, and a sequence of
2,048 tokens knows 2,048 lengths however many documents there are.  So the plan
is made from the histogram of lengths: how many sequences to build from which
combination of lengths.  Spark then numbers the documents of each length and
looks up their places in the plan.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stellate.llm import byte_bpe
from stellate.llm.shared import ranks_within, settled

END_ID = 0
PIECES = "array<struct<piece:int,start:bigint,length:bigint,ids_crc32:bigint>>"


@dataclass(frozen=True)
class Pattern:
    """``times`` sequences that each hold these lengths, longest first."""

    lengths: tuple[int, ...]
    times: int


def exact_complement(left: np.ndarray, gap: int) -> tuple[int, ...] | None:
    """One, two or three available lengths that sum exactly to ``gap``.

    ``left[n]`` is how many documents of length n are still free.  Sums of one and
    two lengths are looked up for every possible partner at once; for three, the
    longest member is tried from long to short.
    """
    if gap < len(left) and left[gap] > 0:
        return (gap,)

    def pair(total: int, most: int) -> tuple[int, int] | None:
        high = np.arange(min(total - 1, most), (total - 1) // 2, -1)
        low = total - high
        fits = np.flatnonzero((left[high] > 0) & (left[low] > (high == low)))
        return (int(high[fits[0]]), int(low[fits[0]])) if len(fits) else None

    if found := pair(gap, gap):
        return found
    for first in range(gap - 2, (gap - 1) // 3, -1):
        if left[first] > 0:
            left[first] -= 1
            rest = pair(gap - first, first)
            left[first] += 1
            if rest:
                return (first, *rest)
    return None


def plan_sequences(counts: dict[int, int], capacity: int) -> list[Pattern]:
    """Combine lengths (1 to ``capacity``) into few sequences of at most ``capacity``.

    The longest free length opens a sequence.  Its gap is filled exactly by one, two
    or three others where the free counts allow it; otherwise the longest length
    that fits goes in (best fit) and the smaller gap is tried again.  A combination
    is repeated until one of its lengths runs out, so the number of patterns follows
    the number of lengths and not the number of documents.
    """
    left = np.zeros(capacity + 1, np.int64)
    for length, count in counts.items():
        left[length] = count
    plan = []
    longest = capacity
    while True:
        while longest and not left[longest]:
            longest -= 1
        if not longest:
            return plan
        lengths = [longest]
        left[longest] -= 1
        gap = capacity - longest
        while gap:
            if exact := exact_complement(left, gap):
                lengths += exact
                left[list(exact)] -= np.array([exact.count(n) for n in exact])  # equal members share one entry
                break
            fitting = np.flatnonzero(left[1 : gap + 1])
            if not len(fitting):
                break
            best = int(fitting[-1]) + 1
            lengths.append(best)
            left[best] -= 1
            gap -= best
        kinds = {n: lengths.count(n) for n in lengths}
        more = min(int(left[n]) // copies for n, copies in kinds.items())
        for n, copies in kinds.items():
            left[n] -= more * copies
        plan.append(Pattern(tuple(sorted(lengths, reverse=True)), 1 + more))


def pack_lengths(pieces: DataFrame, capacity: int, order: list[str], length: str = "length") -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with lengths from 1 to ``capacity``.

    Rows of a sequence lie without gaps from offset 0.  ``order`` names columns that
    tell the rows apart; rows equal in them may trade places.  Null lengths and
    lengths outside the range raise an error.  ``pieces`` is read several times, so
    it should be settled.  An empty table gives an empty one.
    """
    in_range = F.col(length).between(1, capacity)
    checked = pieces.withColumn(
        length,
        F.when(in_range, F.col(length)).otherwise(
            F.raise_error(F.lit(f"lengths must lie between 1 and {capacity}")).cast("long")
        ),
    )
    histogram = checked.groupBy(length).count().collect()  # at most `capacity` rows
    places, sequence = [], 0
    given: dict[int, int] = {}
    for pattern in plan_sequences({row[0]: row[1] for row in histogram}, capacity):
        offset = 0
        for n in dict.fromkeys(pattern.lengths):
            copies = pattern.lengths.count(n)
            first = given.get(n, 0)
            given[n] = first + copies * pattern.times
            places.append((n, first, given[n], copies, sequence, offset))
            offset += copies * n
        sequence += pattern.times
    plan = pieces.sparkSession.createDataFrame(
        places, "__length long, __first long, __end long, __copies long, __sequence long, __offset long"
    )
    turn = F.col("__rank") - F.col("__first")
    numbered = ranks_within(checked, length, order, "__rank")
    # The plan has a few rows for each length, and `capacity` bounds the lengths.
    return numbered.join(
        F.broadcast(plan),
        (F.col(length) == F.col("__length")) & (F.col("__rank") >= F.col("__first")) & (F.col("__rank") < F.col("__end")),
    ).select(
        *(numbered[name] for name in pieces.columns),
        (F.col("__sequence") + F.floor(turn / F.col("__copies"))).cast("long").alias("sequence_id"),
        (F.col("__offset") + F.pmod(turn, F.col("__copies")) * F.col(length)).cast("long").alias("offset"),
    )


def cut(ids: bytes, capacity: int) -> list[tuple[int, int, int, int]]:
    """(piece, start, length, crc32) of the pieces of one document's 32-bit ids.

    Only a document longer than ``capacity`` is cut; all its pieces but the first are full.
    """
    total = len(ids) // 4
    first = total % capacity or min(total, capacity)
    ends = range(first, total + 1, capacity)
    starts = [0, *ends][:-1]
    return [(k, a, b - a, zlib.crc32(ids[4 * a : 4 * b])) for k, (a, b) in enumerate(zip(starts, ends, strict=True))]


def token_pieces(docs: DataFrame, capacity: int, tokenizer: str, text: str = "text") -> DataFrame:
    """Cut each document's token ids, with an end id behind them, into pieces.

    Returns the columns of ``docs`` but the text, then piece, start, length and
    ids_crc32.  A null text counts as empty: one piece that holds the end id only.
    """
    end = END_ID.to_bytes(4, "little")

    def pieces(texts: pa.Array) -> pa.Array:
        encode = byte_bpe.load(tokenizer).encode
        rows = [
            [dict(zip(("piece", "start", "length", "ids_crc32"), piece, strict=True)) for piece in cut(encode(t.as_py()) + end, capacity)]
            for t in texts
        ]
        kind = pa.struct([("piece", pa.int32()), *((n, pa.int64()) for n in ("start", "length", "ids_crc32"))])
        return pa.array(rows, pa.list_(kind))

    others = [name for name in docs.columns if name != text]
    return docs.select(*others, F.explode(F.arrow_udf(pieces, PIECES)(F.col(text))).alias("__piece")).select(
        *others, "__piece.*"
    )


def pack_documents(docs: DataFrame, capacity: int, tokenizer: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Pack all documents into as few sequences of at most ``capacity`` tokens as the plan finds.

    Returns key, piece, start, length, ids_crc32, sequence_id and offset: one row for
    each piece of a document.  Null and repeated keys are packed like others.
    """
    pieces = settled(token_pieces(docs.select(key, text), capacity, tokenizer, text))
    return pack_lengths(pieces, capacity, [key, "piece", "ids_crc32"])
