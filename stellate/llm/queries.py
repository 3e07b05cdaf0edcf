"""Queries over an archive folder that apply the corpus operators to whole tables.

Each takes (spark, root), where root holds the Parquet tables documents, labels,
benchmark, pages and embeddings, and returns a DataFrame.  Tokenizer files are read from the folder in
TOKENIZER_DIR.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stellate.llm import byte_bpe, syncmers, word_bpe
from stellate.llm.filter_audit import failures, interactions
from stellate.llm.html_text import extracted
from stellate.llm.language import predicted, train
from stellate.llm.lexical_search import ranked_documents
from stellate.llm.line_dedup import repeated_lines
from stellate.llm.mixture_packing import pack_mixture
from stellate.llm.nearest import search
from stellate.llm.packing import pack_documents
from stellate.llm.shared import table
from stellate.llm.simhash import near_duplicate_groups
from stellate.llm.subword_samples import segmentations
from stellate.llm.syncmers import with_follower
from stellate.llm.token_counts import context_totals, length_histogram
from stellate.llm.token_store import stored_layout, write_tokens
from stellate.sources.tables import scratch_root

SEQUENCE_TOKENS = 2048


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 2,048 tokens."""
    return pack_documents(table(spark, root, "documents"), SEQUENCE_TOKENS, byte_bpe.default_path())


def token_count_totals(spark: SparkSession, root: str) -> DataFrame:
    """Documents and tokens of the corpus above and below every context limit."""
    return context_totals(length_histogram(table(spark, root, "documents"), byte_bpe.default_path()))


def token_file_layout(spark: SparkSession, root: str) -> DataFrame:
    """Write the corpus as token-id files and report, from the files, where each document lies."""
    path = scratch_root(spark, "tokens")
    write_tokens(table(spark, root, "documents"), path, byte_bpe.default_path())
    return stored_layout(spark, path)


def simhash_groups(spark: SparkSession, root: str) -> DataFrame:
    """SimHash of three-word shingles of every document, and groups linked by at most 3 differing bits."""
    return near_duplicate_groups(table(spark, root, "documents"), words=3, max_bits=3)


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learned from labelled documents outside the held-out quarter."""
    docs = table(spark, root, "documents")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) == 2
    model = train(docs.where(~held_out))
    return docs.select(
        "doc_id", held_out.alias("held_out"), predicted(model, F.col("text")).alias("found")
    ).select(
        "doc_id", "held_out", F.col("found.language").alias("lang_pred"), F.col("found.score").alias("score"),
        F.col("found.rejected").alias("rejected"),
    )


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page."""
    return table(spark, root, "pages").select("page_id", "url", extracted(F.col("html")).alias("text")).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 vectors with the highest inner product for every 20th vector, in steps of 1/64."""
    rows = table(spark, root, "embeddings")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(64 * x.cast("double")))
    vectors = rows.where(finite).select("vec_id", whole.alias("vector"))
    queries = vectors.where(F.col("vec_id") % 20 == 0).withColumnRenamed("vec_id", "query_id")
    return search(queries, vectors, k=20)


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Syncmer fingerprints of every document, compared with an edited copy and with the next document.

    The edited copy has the last half of its characters replaced by the beginning of the
    next document, in descending order of doc_id.
    """
    docs = table(spark, root, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    pairs = with_follower(
        docs, "doc_id", {"sketch": syncmers.sketch(F.col("text"))}, {"text": "next_text", "sketch": "next_sketch"}
    ).withColumn("n_chars", F.char_length("text").cast("long"))
    replaced = F.floor(F.col("n_chars") / 2).cast("int")
    kept = F.substring("text", F.lit(1), F.col("n_chars").cast("int") - replaced)
    edited = pairs.withColumn("edited", F.concat(kept, F.substring("next_text", F.lit(1), replaced)))
    return edited.withColumn("edited_sketch", syncmers.sketch(F.col("edited"))).select(
        "doc_id",
        "n_chars",
        F.sha2("edited", 256).alias("edited_sha256"),
        syncmers.fingerprint(F.col("sketch")).alias("fingerprint"),
        syncmers.fingerprint(F.col("edited_sketch")).alias("edited_fingerprint"),
        syncmers.likeness(F.col("sketch"), F.col("edited_sketch")).alias("near_edited"),
        syncmers.likeness(F.col("sketch"), F.col("next_sketch")).alias("near_next"),
    )


def sampled_segmentations(spark: SparkSession, root: str) -> DataFrame:
    """Two distinct random segmentations of every document, as SentencePiece ids."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return segmentations(table(spark, root, "documents"), model, count=2)


def repeated_document_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every line of the documents that repeats or nearly repeats an earlier one, and that line."""
    return repeated_lines(table(spark, root, "documents"))


def mixed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Training sequences of 2,048 tokens that keep the corpus's mixture of sources."""
    return pack_mixture(table(spark, root, "documents"), SEQUENCE_TOKENS, word_bpe.default_path())


def benchmark_matches(spark: SparkSession, root: str) -> DataFrame:
    """The ten documents that share most with each benchmark item, to look for leaked test data."""
    return ranked_documents(table(spark, root, "documents"), table(spark, root, "benchmark"), k=10)


def filter_interactions(spark: SparkSession, root: str) -> DataFrame:
    """What five quality filters remove from each source, at every step of every order."""
    return interactions(failures(table(spark, root, "documents"), table(spark, root, "labels")))
