"""Token ids of a corpus as ORC files, written and read in document order.

ORC suits token ids: its integer run-length encoding packs them at their own bit
width, each stripe can be read by another task, and row indexes and Bloom filters
on the document id let a reader skip stripes without the documents it looks for.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stellate.llm import byte_bpe

END_ID = 0
STRIPE_BYTES = 32 << 20


def write_tokens(docs: DataFrame, path: str, tokenizer: str, key: str = "doc_id", text: str = "text") -> None:
    """Encode whole texts and write key, n_tokens and ids to new ORC files at ``path``.

    Files hold ascending, separate ranges of keys and are sorted by key; null keys come
    first.  Each document ends with id 0, so a null or empty text is stored as [0].
    """

    def encoded(texts: pa.Array) -> pa.Array:
        encode, end = byte_bpe.load(tokenizer).encode, END_ID.to_bytes(4, "little")
        ids = [encode(t.as_py()) + end for t in texts]
        offsets = np.concatenate([[0], np.cumsum([len(x) // 4 for x in ids])]).astype(np.int32)
        return pa.ListArray.from_arrays(offsets, pa.array(np.frombuffer(b"".join(ids), np.int32)))

    # Ranges are dealt before encoding, so texts move and each text is encoded once.
    ordered = docs.select(key, text).repartitionByRange(F.col(key).asc_nulls_first())
    ids = ordered.select(key, F.arrow_udf(encoded, "array<int>")(F.col(text)).alias("ids"))
    (
        ids.select(key, F.size("ids").alias("n_tokens"), "ids")
        .sortWithinPartitions(F.col(key).asc_nulls_first())
        .write.option("orc.stripe.size", STRIPE_BYTES)
        .option("orc.create.index", "true")
        .option("orc.bloom.filter.columns", key)
        .option("compression", "zstd")
        .orc(path)
    )


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """The stored documents; filters on the key skip stripes by their indexes and Bloom filters."""
    return spark.read.orc(path)


def read_text(tokens: DataFrame, tokenizer: str) -> DataFrame:
    """Add the ``text`` that the stored ids stand for."""

    def decoded(ids: pa.Array) -> pa.Array:
        decode = byte_bpe.load(tokenizer).decode
        return pa.array([decode(np.array(x.as_py()[:-1], "<u4").tobytes()) for x in ids], pa.string())

    return tokens.withColumn("text", F.arrow_udf(decoded, "string")(F.col("ids")))


def stored_layout(spark: SparkSession, path: str, key: str = "doc_id") -> DataFrame:
    """Where each stored document lies: key, start, n_tokens, ids_crc32.

    ``start`` counts the ids of all documents before it in key order; ``ids_crc32`` is
    computed from its ids as little-endian unsigned 32-bit integers.
    """

    def checksum(ids: pa.Array) -> pa.Array:
        bounds, values = ids.offsets.to_numpy(), ids.values.to_numpy()
        return pa.array([zlib.crc32(values[a:b].tobytes()) for a, b in zip(bounds, bounds[1:], strict=False)], pa.int64())

    stored = read_tokens(spark, path).select(
        key,
        F.col("n_tokens").cast("long").alias("n_tokens"),
        F.arrow_udf(checksum, "long")(F.col("ids")).alias("ids_crc32"),
        F.col("_metadata.file_path").alias("__file"),
    )
    # Files are ordered by their keys: add up whole files first (a row for each), then inside each file.
    files = read_tokens(spark, path).groupBy(F.col("_metadata.file_path").alias("__file")).agg(
        F.min(F.struct(F.col(key).isNotNull().alias("known"), F.col(key).alias("key"))).alias("__first"),
        F.sum("n_tokens").alias("__tokens"),
    )
    earlier = Window.orderBy("__first", "__file").rowsBetween(Window.unboundedPreceding, -1)
    starts = files.select("__file", F.coalesce(F.sum("__tokens").over(earlier), F.lit(0)).alias("__start"))
    inside = (
        Window.partitionBy("__file")
        .orderBy(F.col(key).asc_nulls_first(), "ids_crc32")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return stored.join(starts, "__file").select(
        key,
        (F.col("__start") + F.coalesce(F.sum("n_tokens").over(inside), F.lit(0))).alias("start"),
        "n_tokens",
        "ids_crc32",
    )
