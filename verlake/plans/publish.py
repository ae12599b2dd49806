"""Publishing whole tables, and appending to a lake exactly once.

Parquet has no row-level MERGE and a plan cannot overwrite the path it reads,
so a refresh computes each new table in full and writes it to a new version
folder.  Versions become visible only through a commit record; one commit
can publish several tables together, so readers see either all of a run's
tables or none.  A commit record is one small file, written aside and renamed
on whatever file system the cluster uses.

The lake is append-only and partitioned by load: re-running a load
overwrites just its own partition (dynamic partition overwrite), so a
replayed load never appends twice.
"""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_COMMIT = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("tag", T.StringType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("path", T.StringType()),
])

LOAD_COLUMN = "load_id"
PART_COLUMN = "part"
PROBLEM_COLUMN = "problem"


def file_system(spark: SparkSession, path: str):
    """The Hadoop file system of ``path``, and the path in its form."""
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark._jsc.hadoopConfiguration()), where


def path_exists(spark: SparkSession, path: str) -> bool:
    files, where = file_system(spark, path)
    return files.exists(where)


def write_record(spark: SparkSession, path: str, rows: list[dict]) -> None:
    """A small file of JSON lines at ``path``, which appears whole or not at all."""
    folder, name = path.rsplit("/", 1)
    files, hidden = file_system(spark, f"{folder}/.{name}-{uuid.uuid4().hex[:12]}")
    out = files.create(hidden)
    out.write("".join(json.dumps(r, default=str) + "\n" for r in rows).encode())
    out.close()
    if not files.rename(hidden, file_system(spark, path)[1]):
        raise OSError(f"could not write {path}")


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType | str, form: str = "parquet") -> DataFrame:
    """The table at ``path``, empty if the path does not exist yet; any other failure is raised."""
    try:
        return spark.read.schema(schema).format(form).load(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


class SnapshotStore:
    """Versioned tables under one root folder, published by commit records."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._cache: list[tuple] | None = None
        self._written: dict[str, str] = {}

    @property
    def _commits(self) -> str:
        return f"{self.root}/_commits"

    def write(self, table: str, df: DataFrame, tag: str, max_rows_per_file: int = 0) -> str:
        """Write ``df`` as a version of ``table`` for ``tag`` (not yet visible), in files of at most so many rows (0: any).

        Every write has a folder of its own, so a repeated run never touches a
        version that is published or being read.
        """
        path = f"{self.root}/{table}/v={tag}-{uuid.uuid4().hex[:12]}"
        self._written[path] = table
        df.write.option("maxRecordsPerFile", max_rows_per_file).parquet(path)
        return path

    def commit(self, tag: str, paths: dict[str, str], seq: int | None = None) -> None:
        """Make the written versions in ``paths`` the current ones, together."""
        seq = int(time.time() * 1_000_000) if seq is None else int(seq)
        rows = [(seq, tag, name, path) for name, path in paths.items()]
        write_record(self.spark, f"{self._commits}/{uuid.uuid4().hex}.json", [dict(zip(_COMMIT.names, r, strict=True)) for r in rows])
        if self._cache is not None:
            self._cache.extend(rows)

    def publish(self, tag: str, tables: dict[str, DataFrame], seq: int | None = None) -> dict[str, str]:
        """Write every table, then commit them in one record; a committed tag is left as it is."""
        if tag in self.committed_tags():
            return self.paths_of(tag)
        paths = {name: self.write(name, df, tag) for name, df in tables.items()}
        self.commit(tag, paths, seq)
        return paths

    def write_parts(self, table: str, df: DataFrame, tag: str, part: Column, parts: Iterable[int]) -> dict[str, str]:
        """Write new versions of some parts of ``table``, to be committed together; returns their paths.

        ``part`` numbers the part of a row.  Parts without rows are versions
        too.  Each part is published on its own, so a run replaces only the
        parts it changed.
        """
        path = f"{self.root}/{table}/v={tag}-{uuid.uuid4().hex[:12]}"
        df.withColumn(PART_COLUMN, part).write.partitionBy(PART_COLUMN).parquet(path)
        return {f"{table}/{p}": f"{path}/{PART_COLUMN}={p}" for p in parts}

    def read_parts(self, table: str, schema: T.StructType, parts: Iterable[int]) -> DataFrame:
        """The latest committed versions of some parts of ``table``; parts without rows have no files."""
        paths = self.current_paths()
        wanted = [p for n in parts if (p := paths.get(f"{table}/{n}")) and path_exists(self.spark, p)]
        return self.spark.read.schema(schema).parquet(*wanted) if wanted else self.spark.createDataFrame([], schema)

    def versions(self, table: str) -> list[str]:
        """Paths of the committed versions of ``table`` that are still readable, oldest first."""
        removed = {r["path"] for r in read_or_empty(self.spark, f"{self.root}/_removed", "path string", "json").collect()}
        return [path for _, _, name, path in sorted(self._entries()) if name == table and path not in removed]

    def remove_old_versions(self, table: str, keep: int = 3) -> list[str]:
        """Delete all but the newest ``keep`` versions of ``table`` written through this object; returns their paths.

        What failed or unfinished writes left behind goes too; call it when no
        write to the table is under way.  The newest version always stays.
        Versions are first recorded as removed, so that an interrupted run
        leaves none that looks readable but is not.  Folders written by
        earlier runs are never touched.
        """
        kept = self.versions(table)[-max(1, keep):]
        old = [path for path, name in self._written.items() if name == table and path not in kept]
        if old:
            write_record(self.spark, f"{self.root}/_removed/{uuid.uuid4().hex}.json", [{"path": path} for path in old])
        for path in old:
            files, where = file_system(self.spark, path)
            files.delete(where, True)
            del self._written[path]
        return old

    def log(self) -> DataFrame:
        return read_or_empty(self.spark, self._commits, _COMMIT, "json")

    def _entries(self) -> list[tuple]:
        """Commit records, read from storage once per store object.

        A store object assumes it is the only writer while it lives; a new
        object (e.g. after a restart) reads the log afresh.
        """
        if self._cache is None:
            self._cache = [tuple(r) for r in self.log().collect()]
        return self._cache

    def current_paths(self) -> dict[str, str]:
        """Path of the latest committed version of each table."""
        best: dict[str, tuple[int, str]] = {}
        for seq, _, name, path in self._entries():
            if name not in best or seq >= best[name][0]:
                best[name] = (seq, path)
        return {name: path for name, (_, path) in best.items()}

    def paths_of(self, tag: str) -> dict[str, str]:
        """Path of each table committed under ``tag``."""
        return {name: path for _, t, name, path in self._entries() if t == tag}

    def committed_tags(self) -> set[str]:
        return {tag for _, tag, _, _ in self._entries()}

    def read(self, table: str, schema: T.StructType | None = None) -> DataFrame | None:
        """The latest committed version of ``table``, or None if there is none."""
        path = self.current_paths().get(table)
        if path is None:
            return None
        r = self.spark.read
        if schema is not None:
            r = r.schema(schema)
        return r.parquet(path)


def read_or(store: SnapshotStore, table: str, schema: T.StructType, fallback: DataFrame) -> DataFrame:
    """The latest committed version of ``table``, or ``fallback`` if there is none."""
    df = store.read(table, schema)
    return fallback if df is None else df


def append_load(df: DataFrame, lake_path: str, load_id: str, max_rows_per_file: int | None = None) -> None:
    """Append ``df`` to the lake as load ``load_id``, at most once.

    The load lands in its own partition; writing the same load again replaces
    that partition instead of adding rows.  A failed write (any row raising)
    leaves the lake as it was.  ``max_rows_per_file`` writes the load in
    chunks of at most that many rows (e.g. 5000), one file per chunk.
    """
    w = (
        df.withColumn(LOAD_COLUMN, F.lit(load_id))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
    )
    if max_rows_per_file:
        w = w.option("maxRecordsPerFile", int(max_rows_per_file))
    w.partitionBy(LOAD_COLUMN).parquet(lake_path)


def append_checked(df: DataFrame, lake_path: str, load_id: str, check: dict[str, Column]) -> dict:
    """Append ``df`` as load ``load_id`` unless rows in it are bad; returns the checks' results.

    ``check`` names aggregates over ``df``, among them ``bad``, the number of
    bad rows; a column that says what is wrong with a row is not stored.  They are taken while the load is written aside; a good load
    then moves into the lake in one step, a bad one never does.  A load that
    is there already stays as it is.
    """
    spark, seen = df.sparkSession, Observation()
    aside = f"{lake_path}_aside/{load_id}-{uuid.uuid4().hex[:12]}"
    df.observe(seen, *[c.alias(name) for name, c in check.items()]).drop(PROBLEM_COLUMN).write.parquet(aside)
    found = seen.get
    files, target = file_system(spark, f"{lake_path}/{LOAD_COLUMN}={load_id}")
    if not found["bad"] and not files.exists(target):
        files.mkdirs(target.getParent())
        if not files.rename(file_system(spark, aside)[1], target):
            raise OSError(f"could not append load {load_id}")
    return found


def read_lake(spark: SparkSession, lake_path: str, schema: T.StructType, with_load: bool = False) -> DataFrame:
    """The lake's rows (empty with ``schema`` if nothing was loaded yet)."""
    full = T.StructType(schema.fields + [T.StructField(LOAD_COLUMN, T.StringType())])
    df = read_or_empty(spark, lake_path, full)
    cols = [f.name for f in full.fields] if with_load else [f.name for f in schema.fields]
    return df.select(*cols)

