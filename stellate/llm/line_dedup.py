"""Remove lines that repeat, or nearly repeat, an earlier line of the corpus.

Two lines match if the sets of their five-word shingles have a Jaccard similarity of 0.8
or more.  A line of fewer words is a single shingle, so it matches equal lines only.  The
matching lines are found with an exact set-similarity join: each line's
shingles are put in order of rarity, and only the first few, its prefix, are compared.
Lines that share no shingle of their prefixes cannot match; the length of the lines and
the positions of the shared shingle rule out most others, and the rest are verified.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stellate.llm.shared import settled

WORDS = 5
SIMILARITY = 0.8
#: Counters of shingle frequency; shingles that share one count together.
COUNTERS = 1 << 22
COUNTER_PARTS = 64
#: Bytes of text worked on at once; a longer text is taken whole.
CHUNK_BYTES = 500_000
RARITY_BITS = 6
#: Bits of the filter that tells which lines are to be verified, in maps of 2^15.
FILTER_MAPS = 2048

BASE = 0x9E3779B97F4A7C15
#: A random value for each byte; 0 marks white space.
BYTE_VALUES = np.random.default_rng(5).integers(1, 1 << 63, 256, np.uint64)
BYTE_VALUES[np.frombuffer(b" \t\n\r\v\f", np.uint8)] = 0


@lru_cache(maxsize=1)
def _powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    """BASE^i and BASE^-i modulo 2^64 for i up to ``length``."""
    inverse = pow(BASE, -1, 1 << 64)
    factors = np.ones(length + 1, np.uint64)
    powers = []
    for base in (BASE, inverse):
        factors[1:] = base
        powers.append(np.cumprod(factors, dtype=np.uint64))
    return powers[0], powers[1]


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(29))


@dataclass
class Lines:
    """Lines of several texts: the text and number of each, a hash of its words, and its shingles."""

    text: np.ndarray
    number: np.ndarray
    content: np.ndarray
    words: np.ndarray
    owner: np.ndarray  # the line of each shingle
    shingle: np.ndarray


def split_lines(data: np.ndarray, starts: np.ndarray) -> Lines:
    """Split UTF-8 texts, which begin at ``starts`` in ``data``, into lines and shingles.

    Everything is done on the bytes at once: a word's hash is the difference of two
    running sums, so no string is made for it.
    """
    size = len(data)
    forward, back = _powers(1 << max(19, size.bit_length()))
    values = BYTE_VALUES[data]
    sums = np.zeros(size + 1, np.uint64)
    np.cumsum(values * forward[:size], out=sums[1:])
    border = np.zeros(size + 1, bool)
    border[starts] = border[size] = True
    ink = values != 0
    begins = ink.copy()
    begins[1:] &= ~ink[:-1] | border[1:size]
    ends = ink.copy()
    ends[:-1] &= ~ink[1:] | border[1:size]
    begins, ends = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    words = _mixed((sums[ends] - sums[begins]) * back[begins])

    breaks = np.flatnonzero(data == 10)
    # A text begins a line, also an empty text; each line break begins another.
    line_starts = np.concatenate([starts, breaks + 1])
    text = np.concatenate([np.arange(len(starts)), np.searchsorted(starts, breaks, side="right") - 1])
    order = np.lexsort((line_starts, text))
    line_starts, text = line_starts[order], text[order]
    number = np.arange(len(text)) - np.searchsorted(text, text)
    line = np.searchsorted(line_starts, begins, side="right") - 1
    counts = np.bincount(line, minlength=len(text))
    # Words count with their place in the line, so the order matters.
    place = np.arange(len(line)) - (np.cumsum(counts) - counts)[line]
    running = np.zeros(len(words) + 1, np.uint64)
    np.cumsum(_mixed(words + place.astype(np.uint64) * np.uint64(BASE)), out=running[1:])
    last = np.cumsum(counts)
    content = _mixed(running[last] - running[last - counts])

    count = max(0, len(words) - WORDS + 1)
    mixed = np.zeros(count, np.uint64)
    for k in range(WORDS):
        mixed = _mixed((mixed ^ words[k : k + count]) * np.uint64(BASE))
    inside = line[:count] == line[WORDS - 1 :][:count]
    return Lines(text, number, content.view(np.int64), counts, line[:count][inside], mixed[inside])


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, Lines]]:
    """Keys and lines of documents (key, text), about CHUNK_BYTES at a time."""
    for batch in batches:
        column = batch.column(1).fill_null("").cast(pa.large_string())
        buffers = column.buffers()
        bounds = np.frombuffer(buffers[1], np.int64)[column.offset :][: len(column) + 1]
        data = np.frombuffer(buffers[2], np.uint8) if buffers[2] else np.zeros(0, np.uint8)
        keys, at = batch.column(0).to_numpy(), 0
        while at < len(keys):
            end = max(at + 1, int(np.searchsorted(bounds, bounds[at] + CHUNK_BYTES, side="right")) - 1)
            yield keys[at:end], split_lines(data[bounds[at] : bounds[end]], bounds[at:end] - bounds[at])
            at = end


def survey(docs: DataFrame) -> DataFrame:
    """One pass over all texts: a hash of each line's words, and how often shingles occur.

    Rows have either key, line and content, for each line that is not blank, or
    part and counts: a task's COUNTERS shingle counters in COUNTER_PARTS parts.  What a task
    reports does not depend on how common a shingle is.
    """
    width = COUNTERS // COUNTER_PARTS

    def surveyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COUNTERS, np.int64)  # mostly small numbers, so they are sent compressed
        for keys, lines in _chunks(batches):
            total += np.bincount((lines.shingle % np.uint64(COUNTERS)).astype(np.int64), minlength=COUNTERS)
            inked = lines.words > 0
            nothing = [pa.nulls(int(inked.sum()), kind) for kind in (pa.int32(), pa.binary())]
            yield pa.record_batch(
                [pa.array(keys[lines.text[inked]]), pa.array(lines.number[inked].astype(np.int32)), pa.array(lines.content[inked]), *nothing],
                ["key", "line", "content", "part", "counts"],
            )
        if total.any():
            parts = [zlib.compress(total[at : at + width].tobytes(), 1) for at in range(0, COUNTERS, width)]
            nothing = [pa.nulls(COUNTER_PARTS, kind) for kind in (pa.int64(), pa.int32(), pa.int64())]
            yield pa.record_batch(
                [*nothing, pa.array(range(COUNTER_PARTS), pa.int32()), pa.array(parts, pa.binary())],
                ["key", "line", "content", "part", "counts"],
            )

    return docs.mapInArrow(surveyed, "key long, line int, content long, part int, counts binary")


def shingle_counts(surveyed: DataFrame) -> np.ndarray:
    """The counters of all tasks added up; the driver receives COUNTERS numbers however large the corpus is."""

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, counts in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                total[part] = total.get(part, 0) + np.frombuffer(zlib.decompress(counts.as_py()), np.int64)
        sums = [counts.tobytes() for counts in total.values()]
        yield pa.record_batch({"part": pa.array(list(total), pa.int32()), "counts": pa.array(sums, pa.binary())})

    parts = surveyed.where("part IS NOT NULL").select("part", "counts").repartition(COUNTER_PARTS, "part")
    width = COUNTERS // COUNTER_PARTS
    result = np.zeros(COUNTERS, np.int64)
    for part, counts in parts.mapInArrow(summed, "part int, counts binary").collect():
        result[part * width : (part + 1) * width] = np.frombuffer(counts, np.int64)
    return result


def rarity_ranks(counts: np.ndarray) -> np.ndarray:
    """The frequency of each counter as a power of two: equal for equal counts, so the order is total."""
    return np.ceil(np.log2(np.maximum(counts, 1))).astype(np.uint8)


def _tokens(lines: Lines, chosen: np.ndarray, ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of the chosen lines, rarest first: line indexes and tokens that sort by rarity."""
    used = chosen[lines.owner]
    owner, hashes = lines.owner[used], lines.shingle[used]
    rare = ranks[(hashes % np.uint64(COUNTERS)).astype(np.int64)].astype(np.uint64)
    tokens = (rare << np.uint64(63 - RARITY_BITS)) | (hashes >> np.uint64(RARITY_BITS + 1))
    order = np.lexsort((tokens, owner))
    owner, tokens = owner[order], tokens[order]
    new = np.ones(len(owner), bool)
    new[1:] = (owner[1:] != owner[:-1]) | (tokens[1:] != tokens[:-1])
    return owner[new], tokens[new].astype(np.int64)


def prefixes(docs: DataFrame, ranks: np.ndarray, similarity: float) -> DataFrame:
    """The prefix shingles of the corpus's lines: token, place (in the line's order), size, key, line and content.

    Of equal lines a task lists the one with the smallest key, and others only before it has met that one.
    """

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, smallest = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for keys, lines in _chunks(batches):
            own = keys[lines.text]
            order = np.lexsort((lines.number, own, lines.content))
            contents, firsts = np.unique(lines.content[order], return_index=True)
            firsts = order[firsts]
            at = np.minimum(np.searchsorted(seen, contents), max(0, len(seen) - 1))
            later = (seen[at] == contents) & (smallest[at] <= own[firsts]) if len(seen) else np.zeros(len(contents), bool)
            fresh = np.zeros(len(own), bool)
            fresh[firsts[~later]] = True
            seen, smallest = np.concatenate([seen, contents[~later]]), np.concatenate([smallest, own[firsts[~later]]])
            order = np.lexsort((smallest, seen))
            seen, firsts = np.unique(seen[order], return_index=True)
            smallest = smallest[order][firsts]
            owner, tokens = _tokens(lines, fresh, ranks)
            sizes = np.bincount(owner, minlength=len(fresh))
            place = np.arange(len(owner)) - (np.cumsum(sizes) - sizes)[owner]
            size = sizes[owner]
            used = place <= size - np.ceil(similarity * size - 1e-9)
            at = owner[used]
            yield pa.record_batch({
                "token": tokens[used],
                "place": place[used].astype(np.int32),
                "size": size[used].astype(np.int32),
                "key": own[at],
                "line": lines.number[at].astype(np.int32),
                "content": lines.content[at],
            })

    return docs.mapInArrow(listed, "token long, place int, size int, key long, line int, content long")


def _filter_bits(key: Column | np.ndarray, line: Column | np.ndarray) -> Column | np.ndarray:
    """A line's bit in the filter; the same arithmetic in Spark and numpy."""
    bits = FILTER_MAPS << 15
    return (key % bits * 1_000_003 + line * 9_973) % bits


def line_filter(wanted: DataFrame) -> np.ndarray:
    """A fixed number of bits: set are those of each wanted line (key, line) and, as line -1, of its document."""
    wanted = wanted.select("key", F.explode(F.array("line", F.lit(-1))).alias("line"))
    bit = F.pmod(_filter_bits(F.col("key"), F.col("line").cast("long")), F.lit(FILTER_MAPS << 15)) + 1
    maps = wanted.select(bit.alias("bit")).groupBy(F.bitmap_bucket_number("bit").alias("map")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("bits")
    )
    found = np.zeros((FILTER_MAPS, 4096), np.uint8)
    for row in maps.collect():  # FILTER_MAPS rows of 4 KB at most
        found[row[0] - 1] = np.frombuffer(row[1], np.uint8)
    return found.reshape(-1)


def line_tokens(docs: DataFrame, wanted: np.ndarray, ranks: np.ndarray) -> DataFrame:
    """All tokens of the lines in a filter, and of some that share their bits: key, line, tokens."""

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def listed_bits(keys: np.ndarray, lines: np.ndarray | int) -> np.ndarray:
            bit = _filter_bits(keys, lines) % (FILTER_MAPS << 15)
            return (wanted[bit >> 3] >> (bit & 7).astype(np.uint8) & 1).astype(bool)

        some = (batch.filter(pa.array(listed_bits(batch.column(0).to_numpy(), -1))) for batch in batches)
        for keys, lines in _chunks(some):
            own = keys[lines.text]
            chosen = listed_bits(own, lines.number)
            owner, tokens = _tokens(lines, chosen, ranks)
            at, firsts = np.unique(owner, return_index=True)
            yield pa.record_batch({
                "key": own[at],
                "line": lines.number[at].astype(np.int32),
                "tokens": pa.ListArray.from_arrays(np.append(firsts, len(tokens)).astype(np.int32), tokens),
            })

    return docs.mapInArrow(listed, "key long, line int, tokens array<long>")


def _may_match(a: str, b: str, before: Column, similarity: float) -> Column:
    """The length and positional filters for two rows that share a prefix shingle.

    ``before`` bounds how many shingles the lines share before this one.
    """
    size_a, size_b = F.col(f"{a}.size"), F.col(f"{b}.size")
    needed = similarity / (1 + similarity) * (size_a + size_b) - 1e-6
    rest = F.least(size_a - F.col(f"{a}.place"), size_b - F.col(f"{b}.place"))
    return (F.least(size_a, size_b) >= similarity * F.greatest(size_a, size_b) - 1e-6) & (rest + before >= needed)


def repeated_lines(docs: DataFrame, key: str = "doc_id", text: str = "text", similarity: float = SIMILARITY) -> DataFrame:
    """The lines that match an earlier line: key, line (from 0), match_key, match_line and similarity.

    Earlier means a smaller key, or the same document further up.  Lines of equal words
    match whatever their length; blank lines never do.  A line is listed once, with one of the earlier
    lines that it matches.  Keys are whole numbers; rows with a null key are left out.
    Null texts have no lines.
    """
    docs = docs.where(F.col(key).isNotNull()).select(F.col(key).alias("key"), F.col(text).alias("text"))
    here = F.struct("key", "line")

    # Lines of equal words: the first of each stays.
    surveyed = settled(survey(docs))
    hashed = surveyed.where("part IS NULL").select("key", "line", "content")
    firsts = hashed.groupBy("content").agg(F.min(here).alias("first"), F.count(F.lit(1)).alias("times")).where("times > 1")
    equal = settled(
        hashed.join(firsts, "content").where(here != F.col("first"))
        .select("key", "line", F.col("first.key").alias("match_key"), F.col("first.line").alias("match_line"), F.lit(1.0).alias("similarity"))
    )

    # Near lines: rows of shingles that several different lines have in their prefixes.
    ranks = rarity_ranks(shingle_counts(surveyed))
    together = Window.partitionBy("token")
    equals = Window.partitionBy("token", "content").orderBy("key", "line")
    shared = settled(
        prefixes(docs, ranks, similarity)
        .repartition("token")  # serves both windows
        .withColumn("turn", F.row_number().over(equals))
        .where("turn = 1")
        .withColumn("lines", F.count(F.lit(1)).over(together))
        .where("lines > 1")
        .withColumn("first", F.min(F.struct("key", "line", "place", "size")).over(together))
        .drop("turn", "lines", "content")
        # Shingles of no other line are gone, so a line can share only the rows that are left before this one.
        .withColumn("before", F.row_number().over(Window.partitionBy("key", "line").orderBy("place")) - F.lit(1))
    )

    def verified(pairs: DataFrame) -> DataFrame:
        """Of pairs (key, line, match_key, match_line), those similar enough, one for each line."""
        pairs = settled(pairs)
        ends = F.explode(F.array(F.struct("key", "line"), F.struct(F.col("match_key").alias("key"), F.col("match_line").alias("line"))))
        # A bit for each wanted line, in a filter of fixed size: other lines that share a bit do no harm.
        known = settled(line_tokens(docs, line_filter(pairs.select(ends.alias("at")).select("at.*")), ranks))
        own = known.withColumnRenamed("tokens", "own")
        other = known.select(F.col("key").alias("match_key"), F.col("line").alias("match_line"), F.col("tokens").alias("other"))
        common = F.size(F.array_intersect("own", "other"))
        found = (
            pairs.join(own, ["key", "line"]).join(other, ["match_key", "match_line"])
            .withColumn("similarity", common / (F.size("own") + F.size("other") - common))
            .where(F.col("similarity") >= similarity - 1e-9)
        )
        least = F.min(F.struct("match_key", "match_line", "similarity")).alias("match")
        return found.groupBy("key", "line").agg(least).select("key", "line", "match.*")

    # Most members of a large group match the first line of the group: compare with that one first.
    near = shared.alias("a").where(here != F.struct("first.key", "first.line")).where(_may_match("a", "first", F.col("before"), similarity))
    with_first = settled(verified(
        near.select("key", "line", F.col("first.key").alias("match_key"), F.col("first.line").alias("match_line")).distinct()
    ))
    # Lines without a match so far are compared with all earlier lines that share a shingle.
    others = shared.join(with_first, ["key", "line"], "left_anti").where(here != F.struct("first.key", "first.line"))
    pairs = (
        others.alias("a").join(shared.drop("first").alias("b"), "token")
        .where((F.struct("b.key", "b.line") < F.struct("a.key", "a.line")) & (F.struct("b.key", "b.line") != F.struct("a.first.key", "a.first.line")))
        .where(_may_match("a", "b", F.least("a.before", "b.before"), similarity))
        .select("a.key", "a.line", F.col("b.key").alias("match_key"), F.col("b.line").alias("match_line"))
        .distinct()
    )
    return equal.unionByName(with_first).unionByName(verified(pairs)).withColumnRenamed("key", key)


def without_lines(docs: DataFrame, repeats: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Documents without the given lines (key, line), other columns unchanged.

    A document that loses lines and keeps only blank ones is dropped: its text stands in others.
    """
    gone = repeats.groupBy(F.col(key).alias("__key")).agg(F.collect_set("line").alias("__gone"))
    kept = F.filter(F.split(text, "\n"), lambda line, at: ~F.array_contains("__gone", at))
    return (
        docs.join(gone, F.col(key) == F.col("__key"), "left")
        .withColumn("__kept", F.when(F.col("__gone").isNotNull(), kept))
        .where(F.col("__gone").isNull() | F.exists("__kept", lambda line: line.rlike(r"\S")))
        .withColumn(text, F.when(F.col("__gone").isNull(), F.col(text)).otherwise(F.array_join("__kept", "\n")))
        .select(*docs.columns)
    )
