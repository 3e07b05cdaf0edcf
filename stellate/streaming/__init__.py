"""Structured Streaming jobs.

* ``daily_plays``: plays and distinct listeners per event day while log lines
  arrive; late lines count in their own day.
* ``vote_totals``: running vote totals per election and vote type while
  vote extract rows arrive.
* ``listen_files``: incremental music ingestion, one log file per batch, into
  the keyed tables; replays and restarts add nothing twice.

Every job runs with a checkpoint folder and ``trigger(availableNow=True)``, so
the same code serves a scheduled catch-up run and a continuous deployment
(swap the trigger).
"""
