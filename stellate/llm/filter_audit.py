"""What each quality filter removes, alone and together with the others.

Filters that run one after another hide each other's work: a text that three filters
would remove is counted for the first one only.  Everything about their interplay
follows from one small table: how many rows of a part fail exactly which filters.
From it come the removals of all coalitions of filters, the counts of every step in
every order, and each filter's Shapley value, its fair share of all removals.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from functools import lru_cache
from itertools import permutations
from math import comb, factorial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stellate.llm.shared import settled

STEPS = (
    "part string, filter_order string, step int, kept long, removed long, redundant long, "
    "unique_fails long, good_lost long, toxic_lost long, shapley long"
)
WHITE_SPACE = r"[\x20\x09-\x0D]+"


def text_filters(text: Column) -> dict[str, Column]:
    """Failure conditions on a non-null text: few words, repeated words, capitals, symbols."""
    words = F.filter(F.split(text, WHITE_SPACE), lambda word: word != "")
    return {
        "A": F.size(words) < 50,
        "B": 100 * F.size(F.array_distinct(words)) < 65 * F.size(words),
        "C": 100 * F.regexp_count(text, F.lit("[A-Z]")) > 5 * F.char_length(text),
        "D": text.rlike("[#$%&*|]"),
    }


def failures(docs: DataFrame, labels: DataFrame, part: str = "source", key: str = "doc_id", text: str = "text") -> DataFrame:
    """Rows of each part by the set of filters they fail: part, failed, documents, good, toxic.

    ``failed`` has bit 0 for filter A to bit 4 for filter E.  E fails for a text that
    also stands under a smaller key anywhere in the table; of rows equal in key and
    text one counts as the first.  A null text counts as empty, a null part as '', and
    a null key comes before all others.  Repeated labels of a key count once: it is
    good or toxic if any of them says so.

    Copies are never brought together: a group of equal texts shrinks to its first row
    before the shuffle, and the copies are what remains when first rows are taken off.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    tests = text_filters(F.col("__text"))
    bits = sum((F.when(failed, 1 << k).otherwise(0) for k, failed in enumerate(tests.values())), F.lit(0))
    marks = labels.groupBy(F.col(key).alias("__key")).agg(
        F.max(F.when(F.col("quality") == 1, 1).otherwise(0)).alias("good"),
        F.max(F.when(F.col("toxic") == 1, 1).otherwise(0)).alias("toxic"),
    )
    rows = (
        docs.select(F.col(key).alias("__key"), F.coalesce(part, F.lit("")).alias("part"), body.alias("__text"))
        .select("__key", "part", F.unhex(F.sha2("__text", 256)).alias("__same"), bits.alias("failed"))
        .join(marks, "__key", "left")
        .fillna(0, ["good", "toxic"])
    )
    kind, count = ["part", "failed", "good", "toxic"], F.count(F.lit(1))
    texts = settled(rows.groupBy("__same", *kind).agg(count.alias("all"), F.min("__key").alias("__key")))
    first = texts.groupBy("__same").agg(F.min(F.struct("__key", *kind)).alias("first")).select("first.*")
    firsts = first.groupBy(*kind).agg(count.alias("firsts"))
    counted = texts.groupBy(*kind).agg(F.sum("all").alias("all")).join(firsts, kind, "left")
    copy = 1 << len(tests)
    copies = F.col("all") - F.coalesce("firsts", F.lit(0))
    split = F.explode(F.array(
        F.struct(F.col("failed").alias("failed"), F.coalesce("firsts", F.lit(0)).alias("n")),
        F.struct((F.col("failed") + copy).alias("failed"), copies.alias("n")),
    ))
    return (
        counted.select("part", "good", "toxic", split.alias("of"))
        .groupBy("part", "of.failed")
        .agg(F.sum("of.n").alias("documents"), F.sum(F.col("of.n") * F.col("good")).alias("good"),
             F.sum(F.col("of.n") * F.col("toxic")).alias("toxic"))
    )


def solve(matrix: list[list[Fraction]], right: list[list[Fraction]]) -> list[list[Fraction]]:
    """The exact solution of a regular linear system for several right-hand sides."""
    rows = [[*a, *b] for a, b in zip(matrix, right, strict=True)]
    for k in range(len(rows)):
        pivot = next(i for i in range(k, len(rows)) if rows[i][k])
        rows[k], rows[pivot] = rows[pivot], rows[k]
        rows[k] = [x / rows[k][k] for x in rows[k]]
        for i, row in enumerate(rows):
            if i != k and row[k]:
                rows[i] = [x - row[k] * y for x, y in zip(row, rows[k], strict=True)]
    return [row[len(matrix):] for row in rows]


@lru_cache(maxsize=8)
def shapley_weights(filters: int) -> list[list[Fraction]]:
    """Row per filter, column per coalition: a filter's value is its row times the coalition removals.

    The values are the additive model that comes closest to the removals of all
    coalitions, weighted by the Shapley kernel, under the condition that they add up to
    the removals of all filters together.  The normal equations with that condition are
    the same for every table of removals, so they are solved once, for each coalition.
    """
    everyone = (1 << filters) - 1
    kernel = {
        s: Fraction(filters - 1, comb(filters, k) * k * (filters - k))
        for s in range(1, everyone) if (k := s.bit_count())
    }
    has = [[s >> i & 1 for s in range(everyone + 1)] for i in range(filters)]
    normal = [[2 * sum(w * has[i][s] * has[j][s] for s, w in kernel.items()) for j in range(filters)] + [Fraction(1)]
              for i in range(filters)]
    right = [[2 * kernel.get(s, Fraction(0)) * has[i][s] for s in range(everyone + 1)] for i in range(filters)]
    total = [Fraction(s == everyone) for s in range(everyone + 1)]
    return solve([*normal, [Fraction(1)] * filters + [Fraction(0)]], [*right, total])[:filters]


def coalition_removals(failed: dict[int, int], filters: int) -> list[int]:
    """For every set of filters, how many rows fail at least one of them."""
    return [sum(n for fails, n in failed.items() if fails & chosen) for chosen in range(1 << filters)]


def order_steps(names: str, documents: dict[int, int], good: dict[int, int], toxic: dict[int, int]) -> Iterator[tuple]:
    """(filter_order, step, kept, removed, redundant, unique_fails, good_lost, toxic_lost, shapley) of all orders."""
    filters, everyone = len(names), (1 << len(names)) - 1
    removed, good_lost, toxic_lost = (coalition_removals(x, filters) for x in (documents, good, toxic))
    total, orders = sum(documents.values()), factorial(filters)
    shares = [int(orders * sum(w * v for w, v in zip(row, removed, strict=True))) for row in shapley_weights(filters)]
    for order in permutations(range(filters)):
        before = 0
        for step, chosen in enumerate(order, 1):
            own = 1 << chosen
            after = before | own
            here = removed[after] - removed[before]
            yield (
                "".join(names[k] for k in order), step, total - removed[after], here, removed[own] - here,
                removed[everyone] - removed[everyone ^ own], good_lost[after] - good_lost[before],
                toxic_lost[after] - toxic_lost[before], shares[chosen],
            )
            before = after


def interactions(failed: DataFrame, names: str = "ABCDE") -> DataFrame:
    """The counts of every step of every order of the filters, for each part of `failures`.

    ``names`` has a letter per bit of ``failed``.  An empty table gives an empty one.
    """
    sets = F.collect_list(F.struct("failed", "documents", "good", "toxic"))  # at most one entry per set of filters
    parts = failed.groupBy("part").agg(sets.alias("sets"))
    columns = [field.split()[0] for field in STEPS.split(", ")]

    def steps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = [pa.string(), pa.string(), pa.int32(), *[pa.int64()] * 7]
        for batch in batches:
            for row in batch.to_pylist():
                tables = ({x["failed"]: x[name] for x in row["sets"]} for name in ("documents", "good", "toxic"))
                found = zip(*order_steps(names, *tables), strict=True)
                values = [[row["part"]] * (factorial(len(names)) * len(names)), *found]
                yield pa.record_batch([pa.array(v, t) for v, t in zip(values, kinds, strict=True)], columns)

    return parts.mapInArrow(steps, STEPS)
