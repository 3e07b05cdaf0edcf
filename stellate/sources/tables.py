"""Parquet tables that change together or not at all.

A table consists of parts, each a Parquet folder below ``<root>/<table>/``.  Which
folders are current is written in one small pointer file under ``<root>/_current/``,
and only the newest pointer counts.  Writing data therefore changes nothing that a
reader sees; the tables change when the next pointer appears:

* ``replace``, ``append`` and ``replace_parts`` publish one table's change at once;
* inside ``with store.together():`` the changes of all tables are published as one
  when the block ends.  If it fails, all tables stay as they were and the folders
  it wrote are removed.

Stored files are never rewritten, so a table can be rebuilt from itself and a running
reader is not disturbed.  Folders that no longer count are kept; removing them is up to
the owner of the warehouse folder (``unused_folders`` lists them).  One job writes to a
store at a time.
"""

from __future__ import annotations

import copy
import json
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

#: Folders of parts are named like those of a partition column, so that Spark reads several of them as one table.
PART = "stellate_part"


def scratch_root(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the session's checkpoint directory.

    The checkpoint directory is the shared folder a cluster names in
    ``spark.checkpoint.dir``; a job that needs a working warehouse or a stream
    checkpoint takes a new sub-folder there.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError("spark.checkpoint.dir is not set; configure a shared folder for job state")
    return f"{base.rstrip('/')}/stellate-{purpose}-{uuid.uuid4().hex}"


def stored_once(df: DataFrame, purpose: str) -> DataFrame:
    """The rows of ``df``, computed once: written to a new scratch folder and read from there."""
    path = scratch_root(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class TableStore:
    """Tables under one warehouse folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._open: dict | None = None  # the unpublished state inside ``together``
        self._written: list[str] = []
        self._made: set[str] = set()  # every folder that this object wrote

    # -- files -----------------------------------------------------------------------
    def _path(self, path: str):
        """The Hadoop file system of a path below the root, and the path itself."""
        found = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{path}")
        return found.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), found

    def _listed(self, path: str) -> list[str]:
        files, folder = self._path(path)
        return sorted(x.getPath().getName() for x in files.listStatus(folder)) if files.exists(folder) else []

    def _pointers(self) -> list[str]:
        return [name for name in self._listed("_current") if name.endswith(".json")]

    def _state(self) -> dict:
        """What the newest pointer says, or the open block's changes: folders by table and part, schemas, notes."""
        if self._open is not None:
            return self._open
        pointers = self._pointers()
        if not pointers:
            return {"tables": {}, "schemas": {}, "notes": {}}
        files, path = self._path(f"_current/{pointers[-1]}")
        stream = files.open(path)
        try:
            return json.loads(self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()

    def _publish(self, state: dict) -> None:
        pointers = self._pointers()
        number = int(pointers[-1].split(".")[0]) + 1 if pointers else 1
        files, draft = self._path(f"_current/{uuid.uuid4().hex}.draft")
        stream = files.create(draft)
        stream.write(bytearray(json.dumps(state), "utf-8"))
        stream.close()
        target = self._path(f"_current/{number:012d}.json")[1]
        if files.exists(target) or not files.rename(draft, target):
            files.delete(draft, False)
            raise RuntimeError(f"another job changed the tables under {self.root} at the same time")

    @contextmanager
    def together(self) -> Iterator[TableStore]:
        """Publish all changes made inside the block as one; none of them if it fails.

        Reads inside the block see its changes.  A block inside another is part of it.
        """
        if self._open is not None:
            yield self
            return
        self._open, self._written = copy.deepcopy(self._state()), []
        try:
            yield self
            self._publish(self._open)
        except BaseException:
            for path in self._written:  # folders that this block made
                files, folder = self._path(path)
                files.delete(folder, True)
            raise
        finally:
            self._open = None

    # -- reading ---------------------------------------------------------------------
    def parts(self, name: str) -> list[str]:
        """The names of a table's parts."""
        return list(self._state()["tables"].get(name, {}))

    def exists(self, name: str) -> bool:
        return bool(self.parts(name))

    def read(self, name: str, parts: Sequence[str] | None = None) -> DataFrame:
        """A table, or only the given parts of it."""
        state = self._state()
        folders = state["tables"].get(name, {})
        if not folders:
            raise FileNotFoundError(f"table {name!r} is not stored under {self.root}")
        schema = StructType.fromJson(state["schemas"][name])
        # Spark reads folders as one table only if they lie equally deep; parts of a split write lie deeper.
        by_depth: dict[int, list[str]] = {}
        for part in folders if parts is None else parts:
            by_depth.setdefault(folders[part].count("/"), []).append(f"{self.root}/{folders[part]}")
        if not by_depth:
            return self.spark.createDataFrame([], schema)
        base = self.spark.read.schema(schema).option("basePath", f"{self.root}/{name}")
        return reduce(DataFrame.union, [base.parquet(*paths).select(*schema.names) for paths in by_depth.values()])

    def unused_folders(self) -> list[str]:
        """Folders of tables that the current state does not name."""
        tables = self._state()["tables"]
        used = {"/".join(path.split("/")[:2]) for parts in tables.values() for path in parts.values()}
        return [f"{self.root}/{name}/{leaf}" for name in tables for leaf in self._listed(name) if f"{name}/{leaf}" not in used]

    def parts_by_folder(self, name: str) -> list[list[str]]:
        """A table's parts, those that were written to one folder together."""
        groups: dict[str, list[str]] = {}
        for part, path in self._state()["tables"].get(name, {}).items():
            groups.setdefault("/".join(path.split("/")[:2]), []).append(part)
        return list(groups.values())

    def remove_own_unused(self) -> list[str]:
        """Remove unused folders that this object wrote; the other unused folders are returned, not removed."""
        unused = self.unused_folders()
        for path in self._made.intersection(unused):
            files, folder = self._path(path.removeprefix(f"{self.root}/"))
            files.delete(folder, True)
        return [path for path in unused if path not in self._made]

    # -- writing ---------------------------------------------------------------------
    def replace_parts(self, name: str, gone: Sequence[str], df: DataFrame, part: str | None = None,
                      partition_by: Sequence[str] = (), split_by: str | None = None) -> None:
        """Put ``df`` in the place of some parts of a table; its other parts stay untouched.

        The new part is called ``part``, or gets a name of its own.  With ``split_by``, a
        text column, each of its values becomes a part of its own, named
        ``<part>/<value>``, and the column is not stored.
        """
        with self.together():
            label, path = part or uuid.uuid4().hex, f"{name}/{PART}=p{uuid.uuid4().hex}"
            self._written.append(path)
            self._made.add(f"{self.root}/{path}")
            writer = df.write.mode("errorifexists")
            if split_by or partition_by:
                writer = writer.partitionBy(*([split_by] if split_by else partition_by))
            writer.parquet(f"{self.root}/{path}")
            table = self._open["tables"].setdefault(name, {})
            for old in gone:
                table.pop(old, None)
            if not table:
                self._open["schemas"][name] = df.drop(*([split_by] if split_by else [])).schema.jsonValue()
            values = [leaf for leaf in self._listed(path) if split_by and leaf.startswith(f"{split_by}=")]
            for leaf in values:
                table[f"{label}/{leaf.split('=', 1)[1]}"] = f"{path}/{leaf}"
            if not values:  # one part, or no row to split
                table[label] = path

    def replace(self, name: str, df: DataFrame, partition_by: Sequence[str] = ()) -> None:
        """Make ``df`` the whole table."""
        self.replace_parts(name, self.parts(name), df, partition_by=partition_by)

    def append(self, name: str, df: DataFrame, partition_by: Sequence[str] = ()) -> None:
        """Add the rows of ``df``, its columns matched by name."""
        columns = StructType.fromJson(self._state()["schemas"][name]).names if self.exists(name) else df.columns
        self.replace_parts(name, [], df.select(*columns), partition_by=partition_by)

    def merge_parts(self, name: str, parts: Sequence[str]) -> None:
        """Store several parts of a table as one, named like the first, so that many small loads do not leave many small files."""
        if len(parts) > 1:
            self.replace_parts(name, parts, self.read(name, parts), parts[0])

    # -- notes -----------------------------------------------------------------------
    def note(self, key: str, default: int = 0) -> int:
        """A number kept with the tables, such as the last id given."""
        return self._state()["notes"].get(key, default)

    def set_note(self, key: str, value: int) -> None:
        with self.together():
            self._open["notes"][key] = value

    @contextmanager
    def working_folder(self) -> Iterator[str]:
        """A new folder for what a load keeps on the way; removed afterwards."""
        name = f"_work/{uuid.uuid4().hex}"
        try:
            yield f"{self.root}/{name}"
        finally:
            files, folder = self._path(name)
            files.delete(folder, True)
