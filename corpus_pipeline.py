"""Prepare a document table for training: from raw texts to packed sequences.

Run it on an archive folder that holds documents.parquet (doc_id, text, lang, ...):

    TOKENIZER_DIR=<folder> python corpus_pipeline.py <archive folder> <output folder>
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stellate.llm import byte_bpe
from stellate.llm.language import predicted, train
from stellate.llm.line_dedup import repeated_lines, without_lines
from stellate.llm.packing import pack_documents
from stellate.llm.shared import table
from stellate.llm.simhash import near_duplicate_groups
from stellate.sources.tables import scratch_root

SEQUENCE_TOKENS = 2048


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose language is recognised; those without letters or of an unknown language go."""
    model = train(docs)
    found = predicted(model, F.col("text"))
    return docs.withColumn("__found", found).where(~F.col("__found.rejected")).drop("__found")


def new_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take out lines that repeat an earlier line; a document without any other line goes."""
    return without_lines(docs, repeated_lines(docs)).withColumn("n_chars", F.char_length("text").cast("long"))


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of documents whose SimHash fingerprints nearly agree, keep the one with the smallest id.

    Documents without an id all stay: none of them can be told from its copies.
    """
    groups = near_duplicate_groups(docs, words=3, max_bits=3)
    kept = docs.join(groups.where("doc_id = component_id").select("doc_id").distinct(), "doc_id", "left_semi")
    return kept.unionByName(docs.where("doc_id IS NULL"))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each piece of each document lies in training sequences."""
    return pack_documents(docs, SEQUENCE_TOKENS, byte_bpe.default_path())


STAGES = [
    ("language", known_language),
    ("lines", new_lines),
    ("near duplicates", one_of_each_group),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of an archive folder; each reads what the last one wrote."""
    docs, folder = table(spark, sf_dir, "documents"), scratch_root(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs


if __name__ == "__main__":
    run(SparkSession.builder.getOrCreate(), sys.argv[1]).write.parquet(sys.argv[2])
