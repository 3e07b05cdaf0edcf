"""Document fingerprints from closed syncmers, in DataFrame functions only.

A k-mer of words is a closed syncmer if its smallest inner s-mer is its first or its
last one.  That depends on the k-mer alone: an edit elsewhere in the text cannot change
whether it is chosen, so texts that share a passage share its syncmers, at the same
distances from each other.  The fingerprint keeps all of them with these distances, and
two texts are compared by the neighbouring syncmers that both have equally far apart.

Scripts without spaces and very long words count letter by letter.  Short texts have
syncmers of letters too, since an edit leaves few of their word k-mers whole.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Words (or letters) of a k-mer and of its inner s-mers.
K, S = 5, 2
#: Texts of up to so many characters also have syncmers of letters.
SHORT_TEXT = 1000
#: A longer word counts as its letters.
LONG_WORD = 24
UNSPACED = r"[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}]"
HASH_BITS = 32
#: A distance, at most K - S, and the hash.
HEX_DIGITS = 9


def bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with the value computed once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def split_words(text: Column) -> Column:
    """What white space separates; letters of scripts without spaces and of very long words stand alone."""

    def cut(words: Column) -> Column:
        pieces = F.transform(words, lambda w: F.when(F.length(w) > LONG_WORD, F.split(w, "")).otherwise(F.array(w)))
        return F.when(F.exists(words, lambda w: F.length(w) > LONG_WORD), F.flatten(pieces)).otherwise(words)

    spaced = F.regexp_replace(F.coalesce(text, F.lit("")), UNSPACED, " $0 ")
    return bound(F.filter(F.split(spaced, r"\s+"), lambda w: w != ""), cut)


def split_letters(text: Column) -> Column:
    """The characters of a text, with one space for any white space between words."""
    line = F.trim(F.regexp_replace(F.coalesce(text, F.lit("")), r"\s+", " "))
    return F.filter(F.split(line, ""), lambda c: c != "")


def syncmers(words: Column) -> Column:
    """The closed syncmers of a whole text's words or letters: an array of (position, hash), in text order.

    Positions count from 0.  One to four words are their own single syncmer; without words there is none.
    """

    def of_words(words: Column) -> Column:
        last = F.size(words) - S
        inner = F.transform(F.sequence(F.lit(0), last), lambda i: F.xxhash64(F.get(words, i), F.get(words, i + 1)))
        short = F.transform(F.filter(F.array(words), lambda w: F.size(w) > 0), lambda w: anchor(F.lit(0), F.xxhash64(w)))
        return F.when(F.size(words) < K, short).otherwise(bound(inner, of_hashes))

    def of_hashes(inner: Column) -> Column:
        def at(i: Column, k: int) -> Column:
            return F.get(inner, i + k)

        starts = F.sequence(F.lit(0), F.size(inner) - 1 - (K - S))
        chosen = F.filter(
            starts, lambda i: F.least(at(i, 0), at(i, K - S)) <= F.least(*(at(i, k) for k in range(1, K - S)))
        )
        # Every second s-mer and the last cover all words of the k-mer.
        return F.transform(chosen, lambda i: anchor(i, F.xxhash64(at(i, 0), at(i, 2), at(i, K - S))))

    def anchor(position: Column, value: Column) -> Column:
        return F.struct(position.cast("int").alias("position"), value.alias("hash"))

    return bound(words, of_words)


def sketch(text: Column) -> Column:
    """All syncmers of a text: of its words and, for a short text, of its letters (else null).

    Each is a whole number: the distance from the syncmer before it (the first: from the
    beginning), then 32 bits of hash.
    """

    def chained(found: Column) -> Column:
        def link(one: Column, at: Column) -> Column:
            distance = one["position"] - F.coalesce(F.get(found, at - 1)["position"], F.lit(0))
            return F.shiftleft(distance.cast("long"), HASH_BITS).bitwiseOR(F.shiftrightunsigned(one["hash"], HASH_BITS))

        return F.transform(found, link)

    short = F.char_length(F.coalesce(text, F.lit(""))) <= SHORT_TEXT
    return F.struct(
        bound(syncmers(split_words(text)), chained).alias("words"),
        F.when(short, bound(syncmers(split_letters(text)), chained)).alias("letters"),
    )


def fingerprint(sketched: Column) -> Column:
    """A sketch as text: nine hexadecimal digits for each syncmer, the first its distance.

    The syncmers of a short text's letters follow those of its words after a dot, so
    everything that `likeness` compares can be read from two fingerprints.
    """

    def digits(found: Column) -> Column:
        return F.lower(F.array_join(F.transform(found, lambda x: F.lpad(F.hex(x), HEX_DIGITS, "0")), ""))

    return F.concat_ws(".", digits(sketched["words"]), digits(sketched["letters"]))


def likeness(one: Column, other: Column) -> Column:
    """The share of two sketched texts that they have in common, from 0 to 1.

    Counted are pairs of neighbouring syncmers at the same distance, repeats once.  Two
    short texts are compared by letters, others by words.  Two texts without words are alike.
    """

    def pairs(found: Column) -> Column:
        def pair(x: Column, at: Column) -> Column:
            return F.xxhash64(F.get(found, at - 1).bitwiseAND(F.lit((1 << HASH_BITS) - 1)), x)

        # The first syncmer has none before it; a lone one counts itself.
        return F.array_distinct(F.when(F.size(found) < 2, found).otherwise(F.slice(F.transform(found, pair), 2, F.size(found))))

    def shared(both: Column) -> Column:
        total = F.size(both["a"]) + F.size(both["b"])
        return F.when(total == 0, 1.0).otherwise(2.0 * F.size(F.array_intersect(both["a"], both["b"])) / total)

    def by(kind: str) -> Column:
        return bound(F.struct(pairs(one[kind]).alias("a"), pairs(other[kind]).alias("b")), shared)

    return F.when(one["letters"].isNotNull() & other["letters"].isNotNull(), by("letters")).otherwise(by("words"))


def with_follower(docs: DataFrame, key: str, derive: dict[str, Column], follow: dict[str, str]) -> DataFrame:
    """Join each row with the next one in descending order of ``key``; the first follows the last.

    ``derive`` adds columns to each row first; ``follow`` names, for columns of the next
    row, the columns they go to.  Keys are whole numbers, none null or twice.

    Rows are dealt to ranges of keys and each range is ordered apart.  The largest row of a
    range also goes to the range above it, whose last row it follows.
    """
    ranges = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cuts = docs.agg(F.percentile_approx(key, [i / ranges for i in range(1, ranges)] + [1.0], 100 * ranges)).first()[0]

    def range_of(borders: list[int]) -> Column:
        """How many borders lie below the key, by binary search."""
        steps = [1 << n for n in reversed(range(len(borders).bit_length()))]
        tops = F.array(*map(F.lit, borders)) if borders else F.array().cast("array<bigint>")
        return F.aggregate(
            F.array(*map(F.lit, steps)) if steps else F.array().cast("array<int>"),
            F.lit(0),
            lambda below, step: F.when(F.get(tops, below + step - 1) < F.col(key), below + step).otherwise(below),
        )

    first = range_of(sorted(set(cuts or [])))
    tops = sorted(row[0] for row in docs.groupBy(first.alias("range")).agg(F.max(key).alias("top")).select("top").collect())
    own = range_of(tops)
    above = F.pmod(F.col("range") + 1, F.lit(max(1, len(tops))))
    is_top = F.col(key).isin(tops) if len(tops) <= 64 else F.array_contains(F.array(*map(F.lit, tops)), F.col(key))
    places = F.array(F.struct(F.col("range"), F.lit(False).alias("guest")))
    guests = F.array(F.struct(above.cast("int").alias("range"), F.lit(True).alias("guest")))
    dealt = (
        docs.withColumn("range", own)
        .withColumn("__place", F.explode(F.when(is_top, F.concat(places, guests)).otherwise(places)))
        .withColumn("__range", F.col("__place.range"))
        .withColumn("__guest", F.col("__place.guest"))
        .drop("range", "__place")
        .repartition("__range")
        .withColumns(derive)
    )
    order = Window.partitionBy("__range").orderBy("__guest", F.desc(key))
    return (
        dealt.withColumns({new: F.lead(old).over(order) for old, new in follow.items()})
        .where(~F.col("__guest"))
        .drop("__range", "__guest")
    )
