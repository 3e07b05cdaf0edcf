"""Exact token counts of a corpus for every context limit.

Documents are aggregated to a histogram of their encoded lengths.  Everything a
training run asks about context limits follows from that small table: suffix sums
tell how many documents are longer than a limit, and how many tokens remain when
each document is truncated to it.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stellate.llm import byte_bpe
from stellate.llm.shared import settled

#: Lengths that are summed in one group; the groups are then added up.
BLOCK = 1024


def length_histogram(docs: DataFrame, tokenizer: str, text: str = "text") -> DataFrame:
    """Documents by the number of tokens of the whole text: columns length, documents.

    Null and empty texts have length 0.
    """

    def lengths(texts: pa.Array) -> pa.Array:
        encode = byte_bpe.load(tokenizer).encode
        return pa.array([len(encode(t.as_py())) // 4 for t in texts], pa.int64())

    return docs.groupBy(F.arrow_udf(lengths, "long")(F.col(text)).alias("length")).agg(
        F.count(F.lit(1)).alias("documents")
    )


def context_totals(histogram: DataFrame) -> DataFrame:
    """For each length as a context limit: what lies above it, and what truncation keeps.

    Columns: length; documents of that length; documents_longer; tokens_longer (tokens
    of those documents); truncated_total (tokens left when every document is cut to
    ``length``); total (tokens of the whole corpus); share_within (documents of at
    most ``length`` tokens, from 0 to 1: length is that quantile).  For a limit between
    two listed lengths see `totals_at`.  An empty histogram gives an empty table.
    """
    tokens = F.col("length") * F.col("documents")
    # Both the groups and the lengths are needed, but the texts should be encoded once.
    blocks = settled(histogram).withColumn("__block", F.floor(F.col("length") / BLOCK))
    later = Window.orderBy(F.desc("__block")).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    after = (
        blocks.groupBy("__block")  # one row for each 1,024 lengths
        .agg(F.sum("documents").alias("__n"), F.sum(tokens).alias("__t"))
        .select(
            "__block",
            F.coalesce(F.sum("__n").over(later), F.lit(0)).alias("__documents_after"),
            F.coalesce(F.sum("__t").over(later), F.lit(0)).alias("__tokens_after"),
            F.sum("__n").over(everything).alias("__all_documents"),
            F.sum("__t").over(everything).alias("total"),
        )
    )
    inside = Window.partitionBy("__block").orderBy(F.desc("length")).rowsBetween(Window.unboundedPreceding, -1)
    longer = F.col("__documents_after") + F.coalesce(F.sum("documents").over(inside), F.lit(0))
    tokens_longer = F.col("__tokens_after") + F.coalesce(F.sum(tokens).over(inside), F.lit(0))
    return (
        blocks.join(after, "__block")
        .withColumn("documents_longer", longer)
        .withColumn("tokens_longer", tokens_longer)
        .select(
            "length",
            "documents",
            "documents_longer",
            "tokens_longer",
            (F.col("total") - F.col("tokens_longer") + F.col("documents_longer") * F.col("length")).alias(
                "truncated_total"
            ),
            "total",
            (1 - F.col("documents_longer") / F.col("__all_documents")).alias("share_within"),
        )
    )


def totals_at(totals: DataFrame, limits: list[int]) -> DataFrame:
    """Truncated totals for given context limits: columns context_limit, truncated_total.

    Above a limit nothing changes up to the next listed length, so the answer comes from
    the longest listed length that is not above the limit.
    """
    session = totals.sparkSession
    asked = session.createDataFrame([(n,) for n in limits], "context_limit long")
    below = totals.where(F.col("length") <= F.lit(max(limits, default=0)))
    known = F.max_by(F.struct("length", "documents_longer", "truncated_total"), "length")
    found = below.join(F.broadcast(asked), F.col("length") <= F.col("context_limit")).groupBy("context_limit").agg(
        known.alias("at")
    )
    everyone = totals.agg(F.coalesce(F.sum("documents"), F.lit(0)).alias("documents"))
    more = F.col("context_limit") - F.col("at.length")
    return (
        asked.join(found, "context_limit", "left")
        .join(F.broadcast(everyone))  # one row: the number of documents
        .select(
            "context_limit",
            F.coalesce(
                F.col("at.truncated_total") + F.col("at.documents_longer") * more,
                F.col("documents") * F.col("context_limit"),
            ).alias("truncated_total"),
        )
    )
