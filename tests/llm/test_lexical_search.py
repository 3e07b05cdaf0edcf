"""Ranked lexical search against scoring every document, on small made-up rows."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from stellate.llm import lexical_search
from stellate.llm.lexical_search import ranked_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def counted(text):
    return Counter(TERM.findall((text or "").translate(LOWER)))


def brute_force(docs, items, k):
    """Score all documents for all items."""
    held = [(key, counted(text)) for key, text in docs if counted(text)]
    total, holders = sum(c.total() for _, c in held), Counter(term for _, c in held for term in c)
    result = []
    for item, text in items:
        scores = []
        for key, found in held:
            length = 100 - 75 + (75 * found.total() * len(held)) // total
            score = sum(
                times * math.floor(1000 * math.log((2 * len(held) + 2) / (2 * holders[term] + 1)))
                * (10**9 * found[term] // (1000 * found[term] + 8 * length))
                for term, times in counted(text).items() if found[term]
            )
            if score > 0:
                scores.append((-score, math.inf if key is None else key))
        result += [(item, rank, None if key == math.inf else key, -score)
                   for rank, (score, key) in enumerate(sorted(scores)[:k], 1)]
    return Counter(result)


@pytest.fixture(scope="module")
def tables(spark):
    pick = random.Random(5)
    words = [f"{a}{b}" for a in "river stone Light École 漢字 x".split() for b in range(12)]
    prose = [" ".join(pick.choice(words) for _ in range(pick.choice([1, 5, 30, 200]))) for _ in range(300)]
    prose += [None, "", "?!-- \n", "river1", "river1", "river1\x85stone2_LIGHT3", "stone4 " * 9000, prose[7]]
    docs = [(k if k else None, text) for k, text in enumerate(prose)]
    items = [(k, prose[30 * k]) for k in range(10)] + [(3, "Stone4 stone4 never-seen"), (None, "river1"), (99, None), (98, "")]
    return docs, items


@pytest.mark.parametrize("block_bytes", [200_000, 1])
def test_equals_brute_force(spark, tables, monkeypatch, block_bytes):
    monkeypatch.setattr(lexical_search, "BLOCK_BYTES", block_bytes)
    docs, items = tables
    items = items if block_bytes > 1 else items[8:12]
    found = ranked_documents(
        spark.createDataFrame(docs, "doc_id long, text string").repartition(3),
        spark.createDataFrame(items, "item_id long, text string"), k=7,
    )
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert Counter(map(tuple, found.collect())) == brute_force(docs, items, 7)


def test_empty_tables(spark, tables):
    docs = spark.createDataFrame(tables[0], "doc_id long, text string")
    items = spark.createDataFrame(tables[1], "item_id long, text string")
    assert ranked_documents(docs.limit(0), items).count() == ranked_documents(docs, items.limit(0)).count() == 0


def test_balls_hold_their_documents():
    import numpy as np

    pick = np.random.default_rng(1)
    sizes = pick.integers(1, 20, 500)
    ends = np.concatenate([[0], np.cumsum(sizes)])
    at = np.concatenate([pick.choice(40, n, replace=False) for n in sizes])
    vectors = lexical_search.Vectors(np.arange(500), ends, at, pick.integers(1, 10**6, ends[-1]))
    stretch = np.sqrt(pick.integers(0, 9000, 40))
    tree, balls = lexical_search.grow(vectors, stretch)
    assert sorted(tree.ids) == list(range(500))
    for ball in balls:
        for k in range(ball.first, ball.last):
            dense = np.zeros(40)
            dense[tree.at[tree.ends[k] : tree.ends[k + 1]]] = tree.value[tree.ends[k] : tree.ends[k + 1]]
            assert np.linalg.norm(dense * stretch - ball.centre) <= ball.radius
