"""Star-schema models and reports.

Each module holds pure ``DataFrame -> DataFrame`` builders plus functions of
(spark, archive_root) that read a raw archive folder (see
``stellate.sources.archive``) and return the built table or report.
"""

from stellate.plans import audits, city, election, jobs, music, music_bulk, music_reports

__all__ = ["audits", "city", "election", "jobs", "music", "music_bulk", "music_reports"]
