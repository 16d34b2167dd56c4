"""A folder of Parquet tables that loads append to: the star schema's home.

Each write to a table is one part: a folder of its own under ``<root>/<table>``,
written in place. Readers take only parts in which Spark has left its ``_SUCCESS``
file, its last act of a write, so a write that fails or is stopped stays invisible,
on object stores too, and can simply be repeated. No file is renamed or changed.

A part's folder is named ``<number>-<kind>-<label>-<highest id>-<attempt>``. Its kind
tells what it does to the table:

* ``add``: its rows are added;
* ``all``: its rows replace all earlier ones;
* ``edit``: its rows replace the files that its ``_replaced`` list names;
* ``drop``: the table is absent until a later part.

Replaced files stay until :meth:`Warehouse.purge` removes them. One writer at a time
may change a table.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starling.sources.tables import ALL_TABLES, TableSpec, conform


class Part(NamedTuple):
    folder: str
    kind: str
    label: str
    top_id: int | None


class Warehouse:
    """Tables of one star schema under a root folder (any Hadoop-compatible path)."""

    def __init__(self, spark: SparkSession, root: str, specs: dict[str, TableSpec] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.specs = dict(ALL_TABLES if specs is None else specs)
        self.label = "load"  # of the parts that appends write
        self._complete: set[str] = set()
        self._written: set[str] = set()

    # -- parts ---------------------------------------------------------------
    def _path(self, path: str):
        return self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)

    def _store(self):
        return self._path(self.root).getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def _names(self, folder: str) -> list[str]:
        """Names in ``folder``, from file-system metadata (no Spark job)."""
        path = self._path(folder)
        return sorted(s.getPath().getName() for s in self._store().listStatus(path)) if self._store().exists(path) else []

    def _parts(self, name: str) -> tuple[list[Part], list[Part]]:
        """Complete parts of table ``name``, oldest first: (current, superseded)."""
        current, superseded = [], []
        for found in self._names(f"{self.root}/{name}"):
            folder = f"{self.root}/{name}/{found}"
            if folder not in self._complete:
                if not self._store().exists(self._path(f"{folder}/_SUCCESS")):
                    continue
                self._complete.add(folder)
            _, kind, rest = found.split("-", 2)
            label, top_id, _ = rest.rsplit("-", 2)
            if kind in ("all", "drop"):
                superseded += current
                current = []
            if kind != "drop":
                current.append(Part(folder, kind, label, int(top_id) if top_id else None))
        return current, superseded

    def _write(self, name: str, df: DataFrame, kind: str, label: str, top_id: int | None = None, replaced: list[str] | None = None) -> str:
        used = self._names(f"{self.root}/{name}")
        number = int(used[-1].split("-")[0]) + 1 if used else 0
        top = "" if top_id is None else top_id
        folder = f"{self.root}/{name}/{number:09d}-{kind}-{label}-{top}-{uuid.uuid4().hex[:12]}"
        if replaced:
            names = self.spark.createDataFrame([(f,) for f in replaced], "value string")
            names.coalesce(1).write.text(f"{folder}/_replaced")
        self._written.add(folder)
        df.write.mode("append").option("compression", "zstd").parquet(folder)
        if not self._store().exists(self._path(f"{folder}/_SUCCESS")):
            raise RuntimeError("tables need Spark's _SUCCESS files: mapreduce.fileoutputcommitter.marksuccessfuljobs is off")
        self._complete.add(folder)
        return folder

    def _files(self, parts: list[Part], replaced: list[str]) -> dict[str, int]:
        """Names and bytes of the data files of ``parts`` that readers read."""
        found = {}
        for part in parts:
            for status in self._store().listStatus(self._path(part.folder)):
                name = status.getPath().getName()
                if name.endswith(".parquet") and name not in replaced:
                    found[name] = status.getLen()
        return found

    def _replaced(self, parts: list[Part]) -> list[str]:
        """Names of the files whose rows later parts hold anew."""
        lists = [f"{part.folder}/_replaced" for part in parts if part.kind == "edit"]
        return [r.value for r in self.spark.read.text(lists).collect()] if lists else []

    # -- DDL -----------------------------------------------------------------
    def exists(self, name: str) -> bool:
        return bool(self._parts(name)[0])

    def create(self, name: str) -> None:
        """Create table ``name`` empty if it does not exist yet."""
        if not self.exists(name):
            self._write(name, self.spark.createDataFrame([], self.specs[name].schema), "add", "created", 0)

    def create_all(self, names=None) -> None:
        for name in names or self.specs:
            self.create(name)

    def drop(self, name: str) -> None:
        """Drop table ``name`` if present: it reads as absent from now on, and a
        later create or append starts it empty."""
        if self.exists(name):
            self._write(name, self.spark.createDataFrame([], "dropped string"), "drop", "table")

    def reset(self, names=None) -> None:
        """Drop every table (the fact first), then create them all empty."""
        order = list(names or self.specs)
        for name in reversed(order):
            self.drop(name)
        self.create_all(order)

    # -- reads ---------------------------------------------------------------
    def read(self, name: str) -> DataFrame:
        """The table's rows; a table not created yet reads as empty when its
        spec is known."""
        parts, _ = self._parts(name)
        spec = self.specs.get(name)
        if spec is not None and not parts:
            return self.spark.createDataFrame([], spec.schema)
        rows = self._rows(name, parts)
        replaced = self._replaced(parts)
        return rows.where(~F.col("_metadata.file_name").isin(replaced)) if replaced else rows

    def _rows(self, name: str, parts: list[Part]) -> DataFrame:
        reader = self.spark.read
        if name in self.specs:
            reader = reader.schema(self.specs[name].schema)
        return reader.parquet(*[part.folder for part in parts])

    def labels(self, name: str) -> list[str]:
        """The labels of the table's parts, oldest first."""
        return [part.label for part in self._parts(name)[0]]

    def count(self, name: str) -> int:
        return self.read(name).count() if self.exists(name) else 0

    def highest_id(self, name: str, column: str) -> int:
        """The largest ``column`` of the table, or 0. Parts written with ids know
        their own; only other parts are read for it."""
        parts, _ = self._parts(name)
        unknown = [part for part in parts if part.top_id is None]
        scanned = self._rows(name, unknown).agg(F.max(column)).first()[0] if unknown else None
        return max([scanned or 0, *(part.top_id or 0 for part in parts)])

    # -- writes --------------------------------------------------------------
    def publish(self, name: str, df: DataFrame, part: str, top_id: int | None = None) -> bool:
        """Add ``df`` to table ``name`` as its part ``part``, all of it or nothing.

        A part that is there already is complete and stays (the result is then
        False), so a repeated write adds nothing.
        """
        if any(part == held.label for held in self._parts(name)[0]):
            return False
        self._write(name, df, "add", part, top_id)
        return True

    def append(self, name: str, df: DataFrame, top_id: int | None = None) -> DataFrame:
        """Append rows, matched to the table's columns by name and cast to its
        types, and return them as the table holds them. ``top_id`` tells the largest
        id among them, if it is known."""
        spec = self.specs.get(name)
        rows = conform(df, spec) if spec is not None else df
        return self.spark.read.schema(rows.schema).parquet(self._write(name, rows, "add", self.label, top_id))

    def insert(self, name: str, df: DataFrame, columns: list[str] | None = None) -> None:
        """Append ``df`` matched to ``columns`` (default: all table columns) by
        position, as ``INSERT INTO t (columns) SELECT ...`` does; table columns
        not listed are NULL."""
        spec = self.specs[name]
        target = columns or spec.columns
        if len(target) != len(df.columns):
            raise ValueError(f"{len(df.columns)} values for {len(target)} columns of {name}")
        renamed = df.toDF(*target)
        for c in spec.columns:
            if c not in target:
                renamed = renamed.withColumn(c, F.lit(None))
        self.append(name, renamed)

    def replace(self, name: str, df: DataFrame) -> None:
        """Make ``df`` the table's contents; a failure leaves the previous ones current."""
        spec = self.specs.get(name)
        self._write(name, conform(df, spec) if spec is not None else df, "all", "rows")

    def edit(self, name: str, mark: Callable[[DataFrame], DataFrame], added: DataFrame | None = None, top_id: int | None = None) -> None:
        """Remove rows of table ``name`` and add others in one step.

        ``mark`` gets rows of the table and returns them with a boolean column
        ``gone``. Only files that hold a row to remove are written anew. ``top_id``
        tells the table's largest id afterwards, if it is known.
        """
        kept = [f.name for f in self.read(name).schema.fields]
        at = F.col("_metadata.file_name").alias("stored_in")
        marked = mark(self.read(name).select("*", at))
        files = [r.stored_in for r in marked.where("gone").select("stored_in").distinct().collect()]
        rest = mark(self.read(name).where(F.col("_metadata.file_name").isin(files))).where("NOT gone").select(kept)
        if added is not None:
            spec = self.specs.get(name)
            rest = rest.unionByName(conform(added, spec) if spec is not None else added)
        if files or added is not None:
            self._write(name, rest, "edit" if files else "add", "edit", top_id, files)

    def withdraw(self, name: str, label: str) -> int:
        """Take all parts with this ``label`` out of table ``name``, in one step, and
        return how many rows they held. Withdrawing them again removes nothing."""
        parts, _ = self._parts(name)
        own = [part for part in parts if part.label == label]
        replaced = self._replaced(parts)
        files = list(self._files(own, replaced))
        if not files:
            return 0
        rows = self._rows(name, own)
        removed = rows.where(F.col("_metadata.file_name").isin(files)).count()
        self._write(name, rows.limit(0), "edit", "withdrawn", 0, files)
        return removed

    def compact(self, name: str, target: int) -> tuple[int, int]:
        """Write the table's rows into files of about ``target`` bytes, at least one,
        and return the numbers of files before and after. Readers see the old files
        until the new ones are complete. A table that was compacted last stays as it is."""
        parts, _ = self._parts(name)
        files = self._files(parts, self._replaced(parts))
        if [part.label for part in parts] != ["compacted"]:
            rows, top_id = self.read(name), max((part.top_id or 0 for part in parts), default=0)
            known = all(part.top_id is not None for part in parts)
            self._write(name, rows.coalesce(max(1, -(-sum(files.values()) // target))), "all", "compacted", top_id if known else None)
        return len(files), len(self._files(self._parts(name)[0], []))

    def purge(self, name: str) -> list[str]:
        """Delete the files whose rows the table no longer holds as they are: those
        that edits have replaced, and all parts before the last replacement.

        Only files that this object has written itself are deleted. The paths of
        all others are returned, for whoever looks after the store.
        """
        current, superseded = self._parts(name)
        replaced, left = set(self._replaced(current)), []
        for part, whole in [(p, True) for p in superseded] + [(p, False) for p in current]:
            for found in self._names(part.folder):
                if found.endswith(".parquet") and (whole or found in replaced):
                    if part.folder in self._written:
                        self._store().delete(self._path(f"{part.folder}/{found}"), False)
                    else:
                        left.append(f"{part.folder}/{found}")
        return left

    def import_table(self, name: str, df: DataFrame) -> None:
        """Create table ``name`` from existing rows (for example a snapshot of
        another warehouse); appends if the table is already there."""
        self.append(name, df)
