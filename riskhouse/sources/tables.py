"""Reading raw input tables and storing published tables.

``RawTables`` reads the raw inputs from a folder holding one Parquet table per name.
``TableStore`` is a folder of stored Parquet tables (the warehouse, raw batches,
snapshots).  Files are written once and never changed; a commit names those that make
up each table, so several tables switch together and a stop leaves the last commit.
"""

from __future__ import annotations

import hashlib
import json
import os
import uuid
from collections.abc import Callable, Iterable
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException

from riskhouse.operators.joins import BROADCAST_ID_LIMIT

# Hexadecimal keys and texts take about half the space that the default codec needs.
COMPRESSION = "zstd"
# Stored tables are written once and read or copied often: ids are kept as differences, texts packed harder.
FILE_FORMAT = {"parquet.writer.version": "v2", "parquet.compression.codec.zstd.level": 9}

LAKE_DIR_CONF = "spark.riskhouse.lake.dir"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on its file system (local, HDFS, object store)."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(jpath))


def qualified(spark: SparkSession, path: str) -> str:
    """The path with its file system, whatever folder the session was started in."""
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.makeQualified(jpath).toString()


def list_dir(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under a folder; empty when it does not exist."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(jpath):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(jpath))


def remove_path(spark: SparkSession, path: str) -> None:
    """Delete a folder this library created earlier in the same run."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(jpath):
        fs.delete(jpath, True)


def create_once(spark: SparkSession, path: str, text: str) -> bool:
    """Create a file that may exist only once, whole; False when it exists already.

    Of several callers at once, one succeeds.  Beyond local disks this needs a file system whose
    rename is one step and refuses an existing target, as HDFS's is.
    """
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    draft = target.suffix(f".{uuid.uuid4().hex}.draft")
    out = fs.create(draft, False)
    out.write(bytearray(text.encode()))
    out.close()
    if fs.getUri().getScheme() == "file":  # a local rename would replace the target
        try:
            os.link(draft.toUri().getPath(), target.toUri().getPath())
            made = True
        except FileExistsError:
            made = False
    else:
        made = bool(fs.rename(draft, target))
    fs.delete(draft, False)
    return made


def read_text(spark: SparkSession, path: str) -> str:
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    stream = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).open(jpath)
    try:
        return jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def read_parquet_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a Parquet table; a missing table reads as an empty one of ``schema``."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err).lower():
            return spark.createDataFrame([], schema)
        raise


class RawTables:
    """The raw inputs under one folder: ``<folder>/<name><suffix>``."""

    def __init__(self, spark: SparkSession, folder: str, suffix: str = ".parquet"):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.suffix = suffix

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}{self.suffix}"

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def table_or_empty(self, name: str, schema: T.StructType) -> DataFrame:
        return read_parquet_or_empty(self.spark, self.path(name), schema)

    def changed_at(self, *names: str) -> list[int | None]:
        """When each table's file or folder last changed; None for one that isn't there."""
        jvm, conf = self.spark.sparkContext._jvm, self.spark.sparkContext._jsc.hadoopConfiguration()
        paths = [jvm.org.apache.hadoop.fs.Path(self.path(name)) for name in names]
        found = [(path, path.getFileSystem(conf)) for path in paths]
        return [fs.getFileStatus(path).getModificationTime() if fs.exists(path) else None for path, fs in found]

    @property
    def incidents(self) -> DataFrame:
        return self.table("incidents")

    @property
    def incident_files(self) -> DataFrame:
        return self.table("incident_files")

    @property
    def price_feed(self) -> DataFrame:
        return self.table("price_feed")

    @property
    def task_runs(self) -> DataFrame:
        return self.table("task_runs")

    @property
    def gazetteer(self) -> DataFrame:
        return self.table("gazetteer")

    @property
    def risk_forecasts(self) -> DataFrame:
        from riskhouse.schemas import PREDICTIONS

        return self.table_or_empty("risk_forecasts", PREDICTIONS)


class TableStore:
    """A folder of stored Parquet tables with a log of commits.

    ``_commits/<number>`` lists the folders that make up every table from then on.  Data folders
    are new for each write, so readers of an earlier version are never disturbed.  A table is
    one or more parts (months, for example), which can be replaced apart.  It may also list rows
    that are gone from it since, so that taking out a few doesn't write the others again.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @classmethod
    def for_source(cls, spark: SparkSession, source_dir: str, area: str = "lake") -> TableStore:
        """The store that holds what the jobs build from one raw-input folder.

        The base folder is ``spark.riskhouse.lake.dir`` when set, else the session's
        ``spark.sql.warehouse.dir``; each input folder gets its own sub-folder so that
        outputs of different inputs never mix.
        """
        base = spark.conf.get(LAKE_DIR_CONF, None) or spark.conf.get("spark.sql.warehouse.dir")
        tag = hashlib.sha1(qualified(spark, source_dir).encode()).hexdigest()[:12]
        return cls(spark, f"{base.rstrip('/')}/riskhouse/{tag}/{area}")

    def path(self, *parts: str) -> str:
        return "/".join([self.root, *[p for p in parts if p]])

    def sub(self, *parts: str) -> TableStore:
        return TableStore(self.spark, self.path(*parts))

    # ---- the log

    def state(self) -> tuple[int, dict]:
        """The last commit's number and content: ``tables`` and ``notes``, both by name."""
        done = [name for name in list_dir(self.spark, self.path("_commits")) if name.isdigit()]
        if not done:
            return 0, {"tables": {}, "notes": {}}
        return int(done[-1]), json.loads(read_text(self.spark, self.path("_commits", done[-1])))

    def commit(self, tables: dict | None = None, notes: dict | None = None, change: Callable[[dict], None] | None = None) -> dict:
        """Switch to a new state: the given tables and notes (None drops one), then ``change`` applied to it.

        If someone else commits first, the change is made again on top of theirs.
        """
        while True:
            number, state = self.state()
            for kind, given in (("tables", tables), ("notes", notes)):
                merged = state[kind] | (given or {})
                state[kind] = {name: value for name, value in merged.items() if value is not None}
            if change:
                change(state)
            if create_once(self.spark, self.path("_commits", f"{number + 1:012d}"), json.dumps(state)):
                return state

    def note(self, name: str):
        return self.state()[1]["notes"].get(name)

    def claim(self, counter: str, count: int) -> int:
        """The first of ``count`` numbers that nobody else gets; the first ever is 1."""

        def take(state: dict) -> None:
            state["notes"][counter] = state["notes"].get(counter, 0) + count

        return self.commit(change=take)["notes"][counter] - count + 1

    # ---- tables

    def stage(self, df: DataFrame, name: str, part: str | None = None) -> dict:
        """Write ``df`` to new files that no table has yet; returns what a commit needs to know.

        With ``part``, rows are written apart by that column, which is not stored.
        """
        folder = qualified(self.spark, self.path("data", name, uuid.uuid4().hex))
        schema = df.drop(part).schema if part else df.schema
        try:
            writer = df.write.options(**FILE_FORMAT)
            (writer.partitionBy(part) if part else writer).parquet(folder, compression=COMPRESSION)
        except Exception:
            remove_path(self.spark, folder)  # what a failed write leaves
            raise
        parts = {"": [folder]}
        if part:
            found = [child for child in list_dir(self.spark, folder) if child.startswith(f"{part}=")]
            parts = {unquote(child.partition("=")[2]): [f"{folder}/{child}"] for child in found}
        return {"schema": schema.jsonValue(), "parts": parts}

    def open(self, entry: dict, parts: Iterable[str] | None = None) -> DataFrame:
        """The rows of a staged or committed table, or of some of its parts."""
        schema = T.StructType.fromJson(entry["schema"])
        chosen = entry["parts"] if parts is None else [p for p in parts if p in entry["parts"]]
        folders = [folder for p in chosen for folder in entry["parts"][p]]
        if not folders:
            return self.spark.createDataFrame([], schema)
        rows, gone = self.spark.read.schema(schema).parquet(*folders), entry.get("gone")
        return _without(rows, self.open(gone), gone["rows"]) if gone else rows

    def write(self, df: DataFrame, name: str) -> DataFrame:
        """Replace table ``name`` with ``df``; return the stored table."""
        entry = self.stage(df, name)
        self.commit({name: entry})
        return self.open(entry)

    def append(self, df: DataFrame, name: str) -> DataFrame:
        """Add rows to a table, created when absent; return the added rows as stored."""
        entry = self.stage(df, name)

        def add(state: dict) -> None:
            old = state["tables"].get(name, {"parts": {}})["parts"].get("", [])
            state["tables"][name] = entry | {"parts": {"": old + entry["parts"][""]}}

        self.commit(change=add)
        return self.open(entry)

    def with_changes(self, name: str, added: dict, gone: dict | None = None) -> dict:
        """The table as it is, with the files of ``added`` and without the rows that ``gone`` lists.

        ``gone`` is a staged table of some of the columns and says how many ``rows`` it has.  No added
        row may equal one of its rows in these columns.
        """
        entry = self.state()[1]["tables"].get(name, added | {"parts": {}})
        if gone and (earlier := entry.get("gone")):
            gone = gone | {"parts": _joined(earlier["parts"], gone["parts"]), "rows": earlier["rows"] + gone["rows"]}
        changed = entry | {"parts": _joined(entry["parts"], added["parts"])}
        return changed | {"gone": gone} if gone else changed

    def parts(self, name: str) -> list[str]:
        """The names of a table's parts; none if there is no such table."""
        return list(self.state()[1]["tables"].get(name, {"parts": {}})["parts"])

    def with_parts(self, name: str, entry: dict, replaced: Iterable[str]) -> dict:
        """The table as it is without the ``replaced`` parts, and with the files of ``entry`` added."""
        old = self.state()[1]["tables"].get(name, {"parts": {}})["parts"]
        gone = set(replaced)
        kept = {p: f for p, f in old.items() if p not in gone}
        return entry | {"parts": _joined(kept, entry["parts"])}

    def exists(self, name: str) -> bool:
        return name in self.state()[1]["tables"]

    def read(self, name: str, parts: Iterable[str] | None = None) -> DataFrame:
        tables = self.state()[1]["tables"]
        if name not in tables:
            raise ValueError(f"no table {name!r} in {self.root}")
        return self.open(tables[name], parts)

    def read_or_empty(self, name: str, schema: T.StructType) -> DataFrame:
        entry = self.state()[1]["tables"].get(name)
        return self.open(entry) if entry else self.spark.createDataFrame([], schema)

    def unused_folders(self) -> list[str]:
        """Data folders that the last commit doesn't name: earlier versions and writes that were stopped.

        Nothing removes them on its own, since readers and snapshots may still use them.
        """
        tables = self.state()[1]["tables"].values()
        entries = [*tables, *(entry["gone"] for entry in tables if "gone" in entry)]
        named = {f for entry in entries for folders in entry["parts"].values() for f in folders}
        used, unused, waiting = {"/".join(f.split("/")[:-1]) for f in named} | named, [], [self.path("data")]
        while waiting:
            folder = waiting.pop()
            for child in list_dir(self.spark, folder):
                path = f"{folder}/{child}"
                if len(child) == 32 and all(c in "0123456789abcdef" for c in child):
                    unused += [path] if qualified(self.spark, path) not in used else []
                else:
                    waiting.append(path)
        return sorted(unused)


def _joined(parts: dict, added: dict) -> dict:
    return parts | {p: parts.get(p, []) + folders for p, folders in added.items()}


def _without(rows: DataFrame, gone: DataFrame, count: int) -> DataFrame:
    """The rows that equal no row of ``gone`` in its columns."""
    listed = gone.toDF(*(f"_gone_{c}" for c in gone.columns))
    same = [F.col(c).eqNullSafe(F.col(f"_gone_{c}")) for c in gone.columns]
    return rows.join(F.broadcast(listed) if count <= BROADCAST_ID_LIMIT else listed, same, "left_anti")


def remove_staged(spark: SparkSession, entries: Iterable[dict]) -> None:
    """Delete files that this run staged and didn't commit."""
    for entry in entries:
        for folders in entry["parts"].values():
            for folder in folders:
                remove_path(spark, folder)


def checkpointed(df: DataFrame, store: "TableStore | None" = None, name: str | None = None) -> DataFrame:
    """Compute ``df`` once, save it as Parquet and continue from the saved rows.

    The rows go to a new folder under the session's checkpoint folder
    (``spark.checkpoint.dir``, shared storage on a cluster), or under ``store``
    when no checkpoint folder is set.  Later steps and retries after a lost
    executor read the saved rows instead of recomputing the upstream plan.
    (An RDD checkpoint would run the plan a second time to write it.)
    """
    spark = df.sparkSession
    base = spark.sparkContext.getCheckpointDir()
    if base:
        folder = f"{base.rstrip('/')}/riskhouse/{name or 'rows'}-{uuid.uuid4().hex}"
    elif store is not None:
        folder = store.path("_saved", f"{name or 'rows'}-{uuid.uuid4().hex}")
    else:
        raise RuntimeError("set spark.checkpoint.dir or pass a table store to save into")
    df.write.parquet(folder, compression=COMPRESSION)
    return spark.read.parquet(folder)


def export_csv(df: DataFrame, path: str, single_file: bool = True) -> None:
    """Write ``df`` as CSV with a header, replacing what was at ``path``.

    Quotes are doubled inside quoted fields and NULL is written as an empty field.
    ``single_file`` gathers the rows into one part file; use it only for small
    report tables.
    """
    out = df.coalesce(1) if single_file else df
    out.write.mode("overwrite").option("header", True).option("escape", '"').option(
        "ignoreLeadingWhiteSpace", False
    ).option("ignoreTrailingWhiteSpace", False).csv(path)
