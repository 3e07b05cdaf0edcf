"""Mixture packing against a replay of the round-robin, and an exact round trip of all ids."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from stellate.llm import word_bpe
from stellate.llm.mixture_packing import Mixture, pack_mixture

WORDS = "river Stone light, winter garden. paper don't window 42 morning".split()


def text(seed: int, words: int) -> str:
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) for _ in range(words))


def replay(mixture: Mixture) -> list[tuple[int, int]]:
    """(queue, packet) in the order in which plain deficit round-robin sends them."""
    left, credit = [n // mixture.packet for n in mixture.tokens], [0] * len(mixture.tokens)
    sent, order = [0] * len(left), []
    while any(left):
        for k in range(len(left)):
            credit[k] += mixture.capacity * mixture.shares[k]
            while left[k] and credit[k] >= mixture.packet * sum(mixture.shares):
                credit[k] -= mixture.packet * sum(mixture.shares)
                order.append((k, sent[k]))
                left[k], sent[k] = left[k] - 1, sent[k] + 1
    return order


@pytest.mark.parametrize("seed", range(20))
def test_places_equal_a_replay_of_the_rounds(seed):
    pick = random.Random(seed)
    queues = pick.randrange(1, 6)
    tokens = tuple(pick.choice([0, 1, 7, 64, pick.randrange(2000)]) for _ in range(queues))
    mixture = Mixture(tokens, tuple(pick.randrange(1, 50) for _ in tokens), 64, pick.choice([8, 16, 64]))
    assert [mixture.packet_place(*packet) for packet in replay(mixture)] == list(range(len(replay(mixture))))
    used = sorted(place for k, n in enumerate(tokens) for at, size in mixture.places(k, 0, n) for place in range(at, at + size))
    assert used == list(range(sum(tokens)))


def rows_by_sequence(rows):
    found: dict[int, list] = {}
    for row in rows:
        found.setdefault(row.sequence_id, []).append(row)
    return found


def test_every_id_lies_in_one_place_and_nothing_is_padded(spark):
    tokenizer = Tokenizer.from_file(word_bpe.default_path())
    texts = [None, "", " \n\t ", "a<|endoftext|>b \x85ΑΣ İ é é 漢字 😀", "x" * 5000, text(1, 40), text(1, 40), text(2, 9000)]
    texts += [text(k, 30 * k) for k in range(3, 40)]
    rows = [(k if k != 5 else None, t, ["big", "small", None][k % 7 % 3], 1) for k, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, tokens int").repartition(5)
    pieces = pack_mixture(docs, 2048, word_bpe.default_path()).collect()
    for group in rows_by_sequence(pieces).values():
        end = 0
        for row in sorted(group, key=lambda r: r.offset):
            assert row.offset == end
            end += row.length
        assert end == 2048 or (end < 2048 and end & (end - 1) == 0)
    for key, body, *_ in rows:
        ids = np.array([*tokenizer.encode(body or "", add_special_tokens=False).ids, 1], "<u4")
        own, end = sorted((r for r in pieces if r.doc_id == key), key=lambda r: r.start), 0
        for row in own:
            assert row.start == end and row.doc_tokens == len(ids)
            end += row.length
            assert row.ids_crc32 == zlib.crc32(ids[row.start : end].tobytes())
        assert end == len(ids)


def test_windows_keep_the_target_mixture(spark):
    rows = [(k, text(k, 200), "wanted" if k % 4 == 0 else "other") for k in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    pieces = pack_mixture(docs, 512, word_bpe.default_path(), shares={"wanted": 0.5}, packet=64).collect()
    source = {k: name for k, _, name in rows}
    wanted = total = 0
    available = sum(r.length for r in pieces if source[r.doc_id] == "wanted")
    for _, group in sorted(rows_by_sequence(pieces).items()):
        wanted += sum(r.length for r in group if source[r.doc_id] == "wanted")
        total += sum(r.length for r in group)
        if wanted < available - 64:  # until the queue runs dry
            assert abs(wanted - total / 2) <= 64


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    assert pack_mixture(docs, 2048, word_bpe.default_path()).count() == 0


def test_packets_must_fill_a_sequence(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    with pytest.raises(ValueError):
        pack_mixture(docs, 1000, word_bpe.default_path(), packet=300)
