"""stellate: dimensional ETL on Apache Spark.

Turns raw JSON and delimited extracts into checked star schemas with the
DataFrame API: staging readers, full-refresh / append / insert-if-absent /
upsert loads, first-arrival deduplication, dense and hashed keys, calendar
dimensions, incremental file ingestion with Structured Streaming, and
data-quality gates.  Two ready-made models are included: music listening
events (an incremental and a set-based variant) and election results linked
to city census demographics.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
