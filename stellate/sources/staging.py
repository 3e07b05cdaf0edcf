"""Stage a source into a staging table from a templated location.

A staging load is: format the location template with run parameters (a date,
a bucket), read the files with the reader for their format, apply the
source's staging rules, and replace the staging table, or only the part of it that
belongs to these parameters.  Readers and staging
rules are the ones in ``stellate.sources.files``, ``stellate.sources.music``
and ``stellate.sources.election``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from stellate.sources.tables import TableStore


def stage_table(
    spark: SparkSession,
    store: TableStore,
    name: str,
    location_template: str,
    reader: Callable[[SparkSession, str], DataFrame],
    stager: Callable[[DataFrame], DataFrame],
    part: str | None = None,
    **params: str,
) -> None:
    """Replace staging table ``name`` with ``stager(reader(location))``.

    With ``part``, a template like the location, only the part of that name is
    replaced: another run for the same parameters changes nothing else.
    """
    staged = stager(reader(spark, location_template.format(**params)))
    if part is None:
        store.replace(name, staged)
    else:
        label = part.format(**params)
        store.replace_parts(name, [label], staged, label)
