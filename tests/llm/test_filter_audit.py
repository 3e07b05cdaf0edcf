"""Filter interactions against running every order of the filters, on small made-up rows."""

from __future__ import annotations

import random
import re
from fractions import Fraction
from itertools import permutations
from math import factorial

import pytest

from stellate.llm.filter_audit import coalition_removals, failures, interactions, shapley_weights


def brute_force(docs, labels):
    """Apply the filters one after another in every order; ids are unique here."""
    marks = {key: (quality == 1, toxic == 1) for key, quality, toxic in labels}
    seen, rows = set(), []
    for key, text, source in sorted(docs, key=lambda row: (row[0] is not None, row[0])):
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {
            "A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text), "D": bool(re.search(r"[#$%&*|]", text)), "E": text in seen,
        }
        seen.add(text)
        rows.append((source or "", fails, *marks.get(key, (False, False))))
    result = {}
    for part in {row[0] for row in rows}:
        own, shares = [row for row in rows if row[0] == part], dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = own
            for step, name in enumerate(order, 1):
                gone, left = [r for r in left if r[1][name]], [r for r in left if not r[1][name]]
                shares[name] += len(gone)
                result[part, "".join(order), step] = [
                    len(left), len(gone), sum(r[1][name] for r in own) - len(gone),
                    sum(r[1][name] and sum(r[1].values()) == 1 for r in own), sum(r[2] for r in gone), sum(r[3] for r in gone)]
        for (where, order, step), counts in result.items():
            if where == part:
                counts.append(shares[order[step - 1]])
    return {key: tuple(counts) for key, counts in result.items()}


def test_equals_running_all_orders(spark):
    pick = random.Random(3)
    kinds = ["stone river light", "Stone RIVER", "a#b", "é\x1cè\x85x", "one two three four five six seven"]
    texts = [" ".join(pick.choice(kinds) + (str(pick.randrange(99)) if pick.random() < 0.8 else "")
                      for _ in range(pick.choice([0, 3, 12, 60, 900]))) for _ in range(120)]
    texts += [None, "", None, " \x0b\t ", *texts[:40]]
    docs = [(k if k != 4 else None, t, pick.choice(["x", "x", "x", "y", "", None])) for k, t in enumerate(texts)]
    labels = [(k, pick.choice([0, 1, None]), pick.choice([0, 0, 1])) for k in range(0, 150, 2)]
    found = interactions(failures(
        spark.createDataFrame([(*row, "q") for row in docs], "doc_id long, text string, source string, quality string").repartition(4),
        spark.createDataFrame(labels, "doc_id long, quality int, toxic int"),
    ))
    assert {tuple(row)[:3]: tuple(row)[3:] for row in found.collect()} == brute_force(docs, labels)


def test_repeated_rows_and_labels(spark):
    docs = spark.createDataFrame([(1, "a", "x"), (1, "a", "x"), (2, "a", "x")], "doc_id long, text string, source string")
    labels = spark.createDataFrame([(1, 0, 1), (1, 1, 0)], "doc_id long, quality int, toxic int")
    found = {row.failed: (row.documents, row.good, row.toxic) for row in failures(docs, labels).collect() if row.documents}
    assert found == {1: (1, 1, 1), 17: (2, 1, 1)}


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a", "x")], "doc_id long, text string, source string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert interactions(failures(docs.limit(0), labels)).count() == 0
    assert interactions(failures(docs, labels)).count() == 600


@pytest.mark.parametrize("filters", [2, 3, 5])
def test_least_squares_gives_mean_removals_over_all_orders(filters):
    pick = random.Random(filters)
    removed = coalition_removals({k: pick.randrange(50) for k in range(1 << filters)}, filters)
    for k, row in enumerate(shapley_weights(filters)):
        gains = [removed[before | 1 << k] - removed[before] for order in permutations(range(filters))
                 for before in [sum(1 << x for x in order[: order.index(k)])]]
        assert sum(w * v for w, v in zip(row, removed, strict=True)) == Fraction(sum(gains), factorial(filters))
