"""A folder of tables published in versions.

Each version writes its tables to new folders and then publishes a small
commit file naming, for every table, the folders that make it up. A
snapshot table is one folder; an append-only table is the list of folders
appended so far. Readers follow the newest commit only, so they never see a
half-written version, and a failed run leaves folders no commit names.
Files are never rewritten in place.
"""

from __future__ import annotations

import json
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from pyspark.sql import functions as F
from pyspark.sql import types as T

from adtally.schemas import PARTITIONED, REPORT_TABLES, STORE_TABLES


class BrokenDeclaration(ValueError):
    """A table that was about to be published doesn't have its declared columns."""


def check_declared(name: str, df: DataFrame, declared: T.StructType) -> int:
    """The number of rows of ``df``, or an error if its columns, their types or required values aren't as declared."""
    want, have = ({f.name: f.dataType.simpleString() for f in schema} for schema in (declared, df.schema))
    if want != have:
        wrong = sorted(c for c in want.keys() | have.keys() if want.get(c) != have.get(c))
        raise BrokenDeclaration(f"{name}: missing, extra or of another type: {', '.join(wrong)}")
    required = [f.name for f in declared if not f.nullable]
    rows, *nulls = df.agg(F.count(F.lit(1)), *(F.count_if(F.col(c).isNull()) for c in required)).first()
    if any(nulls):
        raise BrokenDeclaration(f"{name}: NULL in required columns: {', '.join(c for c, n in zip(required, nulls) if n)}")
    return rows


class _FS:
    """The Hadoop file system of a path, through the session's JVM."""

    def __init__(self, spark: SparkSession, root: str):
        self.jvm = spark.sparkContext._jvm
        self.conf = spark.sparkContext._jsc.hadoopConfiguration()
        self.root_path = self.jvm.org.apache.hadoop.fs.Path(root)
        self.fs = self.root_path.getFileSystem(self.conf)

    def path(self, p: str):
        return self.jvm.org.apache.hadoop.fs.Path(p)

    def write_text(self, path: str, text: str) -> None:
        tmp = self.path(path + ".tmp")
        out = self.fs.create(tmp, True)
        out.write(bytearray(text.encode("utf-8")))
        out.close()
        if not self.fs.rename(tmp, self.path(path)):
            raise IOError(f"could not publish {path}")

    def read_text(self, path: str) -> str:
        stream = self.fs.open(self.path(path))
        try:
            return str(self.jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()

    def list_names(self, path: str) -> list[str]:
        p = self.path(path)
        if not self.fs.exists(p):
            return []
        return [s.getPath().getName() for s in self.fs.listStatus(p)]


class VersionedStore:
    """Tables under ``root`` published in numbered versions (see the module docstring)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._fs = _FS(spark, self.root)

    def exists(self, path: str) -> bool:
        """Whether a path exists on the store's file system."""
        return bool(self._fs.fs.exists(self._fs.path(path)))

    def _commit_path(self, version: int) -> str:
        return f"{self.root}/_commits/{version:012d}.json"

    def versions(self) -> list[int]:
        names = self._fs.list_names(f"{self.root}/_commits")
        return sorted(int(n[:-5]) for n in names if n.endswith(".json"))

    def latest(self) -> int | None:
        v = self.versions()
        return v[-1] if v else None

    def manifest(self, version: int | None = None) -> dict:
        version = self.latest() if version is None else version
        if version is None:
            return {"version": None, "tables": {}, "meta": {}}
        return json.loads(self._fs.read_text(self._commit_path(version)))

    def start(self, tables: dict[str, list[str]], version: int = 0, meta: dict | None = None) -> None:
        """Publish a first version that points at existing folders, without copying them."""
        self._fs.write_text(self._commit_path(version),
                            json.dumps({"version": version, "tables": tables, "meta": meta or {}}))

    def next_version(self) -> int:
        latest = self.latest()
        return 0 if latest is None else latest + 1

    def stage(self, name: str, df: DataFrame, version: int) -> str:
        """Write ``df`` to the folder of table ``name`` in ``version``; not visible until committed."""
        path = f"{self.root}/{name}/v={version}"
        writer = df.write.mode("overwrite").option("compression", "zstd")
        if name in PARTITIONED:
            writer = writer.partitionBy(PARTITIONED[name])
        writer.parquet(path)
        return path

    @staticmethod
    def schema(name: str) -> T.StructType:
        """The declared schema of a stored table."""
        return STORE_TABLES[name]

    def commit(self, version: int, snapshots: dict[str, str] | None = None,
               appends: dict[str, str] | None = None, meta: dict | None = None) -> dict:
        """Publish staged folders as ``version``: snapshots replace, appends extend.

        Report tables are held against their declaration first. If one breaks it, nothing is
        published. The manifest has their row counts under ``rows``.
        """
        current = self.manifest()
        if current["version"] is not None and version <= current["version"]:
            raise ValueError(f"version {version} is not newer than {current['version']}")
        rows = {name: check_declared(name, self.spark.read.parquet(path), REPORT_TABLES[name])
                for name, path in (snapshots or {}).items() if name in REPORT_TABLES}
        tables = {k: list(v) for k, v in current["tables"].items()}
        for name, path in (snapshots or {}).items():
            tables[name] = [path]
        for name, path in (appends or {}).items():
            tables[name] = tables.get(name, []) + [path]
        manifest = {"version": version, "tables": tables, "rows": {**current.get("rows", {}), **rows},
                    "meta": {**current.get("meta", {}), **(meta or {})}}
        self._fs.write_text(self._commit_path(version), json.dumps(manifest))
        return manifest

    def restore(self, version: int) -> dict:
        """Publish the tables and ``meta`` of an earlier version as the newest one; nothing is copied or deleted."""
        manifest = {**self.manifest(version), "version": self.next_version()}
        self._fs.write_text(self._commit_path(manifest["version"]), json.dumps(manifest))
        return manifest

    def publish(self, version: int | None = None, snapshots: dict[str, DataFrame] | None = None,
                appends: dict[str, DataFrame] | None = None, meta: dict | None = None) -> dict:
        """Write and commit a new version in one call."""
        version = self.next_version() if version is None else version
        jobs = [("s", n, df) for n, df in (snapshots or {}).items()] + \
               [("a", n, df) for n, df in (appends or {}).items()]
        # The folders are independent, so their writes run as concurrent Spark jobs.
        with ThreadPoolExecutor(max_workers=max(1, len(jobs))) as pool:
            paths = list(pool.map(lambda j: self.stage(j[1], j[2], version), jobs))
        snap = {n: p for (kind, n, _), p in zip(jobs, paths) if kind == "s"}
        app = {n: p for (kind, n, _), p in zip(jobs, paths) if kind == "a"}
        return self.commit(version, snap, app, meta)

    def path_of(self, name: str, version: int | None = None) -> list[str]:
        return list(self.manifest(version)["tables"].get(name, []))

    def read(self, name: str, version: int | None = None) -> DataFrame:
        """The table as of a version (default the newest), with its declared schema."""
        paths = self.manifest(version)["tables"].get(name)
        if paths is None and name not in STORE_TABLES:
            raise KeyError(f"no table {name!r} in {self.root}")
        schema = STORE_TABLES.get(name)
        reader = self.spark.read.schema(schema) if schema is not None else self.spark.read
        if not paths:
            return self.spark.createDataFrame([], schema)
        if name in PARTITIONED:
            # The folders' own column is part of the table, that of the versions isn't.
            return reader.option("basePath", f"{self.root}/{name}").parquet(*paths).select(*schema.names)
        return reader.parquet(*paths)
