"""SimHash fingerprints and groups of documents whose fingerprints nearly agree.

Fingerprints within three bits of each other are found through anchors.  Three
differing bits cannot put two of them into both 32-bit halves, so one half differs
in at most one bit.  In the first 31 bits of a half, the anchors are the words of the
Hamming code: every 31-bit value lies within one bit of exactly one anchor (the
covering radius), hence two halves that differ in one bit both lie within two bits of
that anchor.  Each distinct fingerprint is therefore sent to the anchors within two
bits of either half, 16 at most, and compared only with others at the same anchor.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stellate.llm.components import connected_components
from stellate.llm.shared import settled

SEED = 42
SHINGLE_WORDS = 3
MAX_BITS = 3
#: Bits of a half that the code covers, and the position (1 to 31) of each.
CODE_BITS = 31
#: Shingles hashed at once, which bounds the memory that a very long text takes.
CHUNK = 1 << 16
#: Fingerprints compared in one group; the pairs of a fuller anchor are dealt to several groups.
GROUP_ROWS = 4096
#: Groups that anchors are dealt to, for each 2^20 rows sent to anchors.
ROWS_PER_TASK = 1 << 18


def fingerprint(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash of a whole text's word shingles, repeats included.

    Words are runs without ASCII white space, A-Z lower-cased.  A text of fewer words is
    one shingle; one without words (or null) has fingerprint 0.  A bit is set if it is
    set in over half of the shingles' XXH64 hashes.
    """
    tokens = (text or "").encode("utf-8", "replace").lower().split()
    if not tokens:
        return 0
    shingles = max(1, len(tokens) - words + 1)
    ones = np.zeros(64, np.int64)
    digest, join = xxhash.xxh64_intdigest, b" ".join
    for at in range(0, shingles, CHUNK):
        part = tokens[at : at + CHUNK + words - 1]
        runs = zip(*(part[k:] for k in range(words)), strict=False) if len(tokens) >= words else [part]
        hashes = np.array([digest(join(run), SEED) for run in runs], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, np.int64)
    bits = np.packbits(ones * 2 > shingles, bitorder="little")
    return int(bits.view("<u8")[0])


def with_fingerprint(docs: DataFrame, text: str = "text", name: str = "simhash", words: int = SHINGLE_WORDS) -> DataFrame:
    """Add the SimHash of each whole text as a signed 64-bit integer."""

    def hashed(texts: pa.Array) -> pa.Array:
        return pa.array(np.array([fingerprint(t.as_py(), words) for t in texts], np.uint64).view(np.int64))

    return docs.withColumn(name, F.arrow_udf(hashed, "long")(F.col(text)))


def _anchor_masks() -> np.ndarray:
    """For each syndrome, the changes of at most two bits that lead to a code word.

    The syndrome of a value is the XOR of the positions of its set bits; code words have
    syndrome 0.  Changing bits p and q changes it by p ^ q, so a value with syndrome s
    reaches a code word by changing bit s, or both bits of a pair with p ^ q = s.
    """
    masks = np.zeros((CODE_BITS + 1, 16), np.int64)
    for s in range(1, CODE_BITS + 1):
        pairs = [(p, p ^ s) for p in range(1, CODE_BITS + 1) if p < p ^ s]
        masks[s] = [1 << (s - 1), *(1 << (p - 1) | 1 << (q - 1) for p, q in pairs)]
    return masks


ANCHOR_MASKS = _anchor_masks()


def anchors(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers and anchors of all fingerprints (int64); bit 31 of an anchor names the half."""
    rows, found = [], []
    for half in (0, 1):
        value = (prints >> (32 * half)) & ((1 << CODE_BITS) - 1)
        syndrome = np.zeros(len(prints), np.int64)
        for position in range(1, CODE_BITS + 1):
            syndrome ^= ((value >> (position - 1)) & 1) * position
        near = value[:, None] ^ ANCHOR_MASKS[syndrome]
        wanted = np.ones(near.shape, bool)
        wanted[syndrome == 0, 1:] = False  # an anchor itself: no other lies within two bits
        row, _ = np.nonzero(wanted)
        rows.append(row)
        found.append(near[wanted] | half << CODE_BITS)
    return np.concatenate(rows), np.concatenate(found)


def links_within(prints: np.ndarray, anchor: np.ndarray, side: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links that connect what lies within ``max_bits`` at each anchor, without needless ones.

    Rows are sorted by anchor.  Two rows of one anchor are compared if ``side`` is 0 for
    both or differs.  Every row is compared with the next, the next but one, and so on,
    all anchors at once; a pair that earlier links already connect adds none.
    """
    parent = np.arange(len(prints))
    links = []

    def root(x: int) -> int:
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    here, shift = np.arange(len(prints) - 1), 1
    while len(here := here[here < len(prints) - shift]):
        here = here[anchor[here] == anchor[here + shift]]
        there = here + shift
        allowed = (side[here] == 0) & (side[there] == 0) | (side[here] != side[there])
        near = np.bitwise_count((prints[here] ^ prints[there]).view(np.uint64)) <= max_bits
        close = np.flatnonzero(allowed & near)
        for a, b in zip(here[close].tolist(), there[close].tolist(), strict=True):
            a, b = root(a), root(b)
            if a != b:
                parent[max(a, b)] = min(a, b)
                links.append((int(prints[a]), int(prints[b])))
        shift += 1
    return links


def near_links(prints: DataFrame, name: str = "simhash", max_bits: int = MAX_BITS) -> DataFrame:
    """Links (src, dst) that connect all distinct fingerprints within ``max_bits`` (0 to 3).

    Not every near pair is listed: within one anchor, a pair that other links connect is
    left out, so a dense group costs as many links as it has members.
    """
    if not 0 <= max_bits <= MAX_BITS:
        raise ValueError(f"max_bits must lie between 0 and {MAX_BITS}")

    def sent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(0).to_numpy()
            rows, found = anchors(values)
            yield pa.record_batch({"anchor": found, "print": values[rows]})

    at_anchor = prints.select(name).mapInArrow(sent, "anchor long, print long")
    # An anchor with more than GROUP_ROWS fingerprints is cut into blocks; each pair of blocks is a group.
    full = (
        at_anchor.groupBy("anchor")
        .count()
        .where(F.col("count") > GROUP_ROWS)
        .select("anchor", F.ceil(F.col("count") / (GROUP_ROWS // 2)).cast("int").alias("blocks"))
    )
    block = F.pmod(F.xxhash64("print"), F.col("blocks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    dealt = (
        at_anchor.join(full, "anchor", "left")
        .withColumn("blocks", F.coalesce("blocks", F.lit(1)))
        .withColumn("block", block)
        .withColumn("other", other)
        .select(
            "anchor",
            "print",
            F.least("block", "other").alias("low"),
            F.greatest("block", "other").alias("high"),
            # 0: the group compares one block with itself; 1 and 2: the two blocks of a pair
            F.when(F.col("block") == F.col("other"), 0).when(F.col("block") < F.col("other"), 1).otherwise(2).alias("side"),
        )
    )

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Compare whole groups; rows arrive sorted, and a group may go on in the next batch."""
        rest: np.ndarray | None = None
        for batch in batches:
            new = np.stack([batch.column(k).to_numpy().astype(np.int64) for k in range(5)])
            rows = new if rest is None else np.concatenate([rest, new], axis=1)
            keys = rows[[0, 2, 3]]
            changes = np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(0))
            cut = int(changes[-1]) + 1 if len(changes) else 0
            rest = rows[:, cut:]
            if cut:
                yield linked(rows[:, :cut])
        if rest is not None and rest.shape[1]:
            yield linked(rest)

    def linked(rows: np.ndarray) -> pa.RecordBatch:
        keys = rows[[0, 2, 3]]
        group = np.concatenate([[0], np.cumsum((keys[:, 1:] != keys[:, :-1]).any(0))])
        links = np.array(links_within(rows[1], group, rows[4], max_bits), np.int64).reshape(-1, 2)
        return pa.record_batch({"src": links[:, 0], "dst": links[:, 1]})

    keys = ["anchor", "low", "high"]
    return (
        dealt.select("anchor", "print", "low", "high", "side")
        .repartition(*keys)
        .sortWithinPartitions(*keys)
        .mapInArrow(compared, "src long, dst long")
        .distinct()
    )


def near_duplicate_groups(
    docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS
) -> DataFrame:
    """Each document with its fingerprint and its group of near duplicates.

    Returns key, fingerprint (16 lower-case hex digits) and component_id: the smallest
    key that can be reached over links of at most ``max_bits`` differing bits.  Copies,
    empty and null texts share a fingerprint and so a group.  Keys are integers; rows with
    a null key get the group of their fingerprint.
    """
    hashed = settled(with_fingerprint(docs.select(key, text), text, "simhash", words).select(key, "simhash"))
    # One row for each distinct fingerprint from here on, however many copies it has.
    first = hashed.groupBy("simhash").agg(F.min(key).alias("smallest"))
    groups = connected_components(near_links(first.select("simhash"), "simhash", max_bits))
    member = F.coalesce("component", "simhash")
    labelled = first.join(groups, F.col("simhash") == F.col("node"), "left").select("simhash", "smallest", member.alias("group"))
    smallest = labelled.groupBy("group").agg(F.min("smallest").alias("component_id"))
    prints = settled(labelled.join(smallest, "group").select("simhash", "component_id"))
    return hashed.join(prints, "simhash").select(
        key, F.lpad(F.lower(F.hex("simhash")), 16, "0").alias("fingerprint"), "component_id"
    )
