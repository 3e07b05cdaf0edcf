"""Command-line entry: run a load job from landing files into a warehouse folder.

    spark-submit -m stellate music-incremental --songs s3a://landing/song_data \\
        --logs s3a://landing/log_data --warehouse s3a://warehouse/music
    python -m stellate election --candidates '/landing/cand/*.csv' --votes '/landing/votes/*.csv' \\
        --warehouse /warehouse/election

Each command prints the row count of every table it wrote.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from stellate.plans import jobs
from stellate.sources.election import CANDIDACY_COLUMNS, VOTE_COLUMNS
from stellate.sources.files import read_delimited, read_json_lines, read_log_files, read_song_files
from stellate.sources.tables import TableStore


def run(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    store = TableStore(spark, args.warehouse)
    if args.command == "music-incremental":
        return jobs.run_music_incremental(spark, read_song_files(spark, args.songs), read_log_files(spark, args.logs),
                                          store, update_level=args.update_level)
    if args.command == "music-bulk":
        return jobs.run_music_bulk(spark, read_song_files(spark, args.songs), read_log_files(spark, args.logs), store)
    if args.command == "election":
        return jobs.run_election(spark, read_delimited(spark, args.candidates, CANDIDACY_COLUMNS, args.sep),
                                 read_delimited(spark, args.votes, VOTE_COLUMNS, args.sep), store)
    if args.command == "city":
        return jobs.run_city(spark, read_json_lines(spark, args.census), store)
    raise ValueError(f"unknown command {args.command}")


def parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="stellate", description="Load raw files into checked star schemas.")
    sub = p.add_subparsers(dest="command", required=True)
    for name in ("music-incremental", "music-bulk"):
        s = sub.add_parser(name)
        s.add_argument("--songs", required=True, help="root of the song catalogue JSON files")
        s.add_argument("--logs", required=True, help="root of the event-log JSON files")
        s.add_argument("--warehouse", required=True)
        if name == "music-incremental":
            s.add_argument("--update-level", action="store_true", help="users take the level of their latest play")
    s = sub.add_parser("election")
    s.add_argument("--candidates", required=True, help="candidacy extract files (delimited, one header line)")
    s.add_argument("--votes", required=True, help="per-section vote extract files (delimited, one header line)")
    s.add_argument("--sep", default=",")
    s.add_argument("--warehouse", required=True)
    s = sub.add_parser("city")
    s.add_argument("--census", required=True, help="root of the census JSON-lines files")
    s.add_argument("--warehouse", required=True)
    return p


def main(argv: list[str] | None = None) -> None:
    args = parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"stellate-{args.command}").getOrCreate()
    run(spark, args).show(truncate=False)


if __name__ == "__main__":
    main()
