"""Reading input tables, and the versioned store of warehouse tables.

A warehouse is a folder of Parquet folders that are written once and never changed.  A manifest,
a small numbered file, names the folders that make up each table, and the one with the highest
number counts.  A load writes all its data first and its manifest last, so readers see the
warehouse before or after the load and never a mixture, and a load that stops halfway has
changed nothing.  Data that no manifest in use names can be deleted by whoever runs the warehouse.
"""

from __future__ import annotations

import json
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.schemas import TABLES, TableSpec


def read_input(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """An input table stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _spec(table) -> TableSpec:
    return table if isinstance(table, TableSpec) else TABLES[table]


def empty_table(spark: SparkSession, table) -> DataFrame:
    return spark.createDataFrame([], _spec(table).schema)


def read_stored(spark: SparkSession, path: str, schema=None, missing_ok: bool = False):
    """A Parquet folder by path, optionally empty when missing (None when missing and no schema)."""
    try:
        reader = spark.read if schema is None else spark.read.schema(schema)
        return reader.parquet(path)
    except AnalysisException as err:
        if missing_ok and _is_missing_path(err):
            return None if schema is None else spark.createDataFrame([], schema)
        raise


def _is_missing_path(err: AnalysisException) -> bool:
    cond = (err.getCondition() if hasattr(err, "getCondition") else err.getErrorClass()) or ""
    return "PATH_NOT_FOUND" in cond or "Path does not exist" in str(err)


def conform(df: DataFrame, table) -> DataFrame:
    """Columns in table order, cast to the declared types."""
    spec = _spec(table)
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in spec.schema.fields])


# Declared defaults of columns a writer may leave out.
COLUMN_DEFAULTS = {
    "dim_product": {"is_physical": True},
    "fact_sales": {"is_cancelled": False},
    "fact_inventory_adjustments": {"unit_price": 0, "total_amount": 0},
}


def apply_defaults(df: DataFrame, table) -> DataFrame:
    """Add the declared default for every defaulted column that ``df`` lacks.

    Only an absent column gets its default; an explicit null stays null (and fails the
    not-null check), as with a database column default.
    """
    spec = _spec(table)
    types = {f.name: f.dataType for f in spec.schema.fields}
    missing = {c: F.lit(v).cast(types[c]) for c, v in COLUMN_DEFAULTS.get(spec.name, {}).items() if c not in df.columns}
    return df.withColumns(missing) if missing else df


# Versions -------------------------------------------------------------------------------

MANIFESTS = "_versions"


class ConcurrentLoadError(RuntimeError):
    """Another load has published a version since this one began; this one changed nothing."""


class _Folder:
    """The warehouse folder on whatever file system its path names."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._streams = spark._jvm.org.apache.commons.io.IOUtils
        self.root = path.rstrip("/")
        self.fs = self._path(self.root).getFileSystem(spark._jsc.hadoopConfiguration())

    def at(self, name: str):
        return self._path(f"{self.root}/{name}")

    def versions(self) -> list[int]:
        """Numbers of the published versions, in order."""
        if not self.fs.exists(self.at(MANIFESTS)):
            return []
        names = [status.getPath().getName() for status in self.fs.listStatus(self.at(MANIFESTS))]
        return sorted(int(name.removesuffix(".json")) for name in names if name.endswith(".json"))

    def read(self, version: int) -> dict[str, list[str]]:
        stream = self.fs.open(self.at(f"{MANIFESTS}/{version}.json"))
        try:
            return json.loads(bytes(self._streams.toByteArray(stream)))
        finally:
            stream.close()

    def publish(self, version: int, tables: dict[str, list[str]]) -> None:
        """Show a version to readers at once, complete, unless its number is taken."""
        draft, final = self.at(f"{MANIFESTS}/{uuid.uuid4().hex}.draft"), self.at(f"{MANIFESTS}/{version}.json")
        stream = self.fs.create(draft, False)
        stream.write(json.dumps(tables, indent=1).encode())
        stream.close()
        if self.fs.exists(final) or not self.fs.rename(draft, final):
            self.fs.delete(draft, False)
            raise ConcurrentLoadError(f"version {version} of {self.root} exists")


def _read_parts(spark: SparkSession, folder: _Folder, spec: TableSpec, parts: list[str]) -> DataFrame:
    return spark.read.schema(spec.schema).parquet(*[f"{folder.root}/{part}" for part in parts])


class NextVersion:
    """The next state of a warehouse, written table by table and published as a whole.

    Use it in a ``with`` statement: leaving it publishes the version, and an error deletes what
    was written for it.  With ``fresh`` no table of the current version is taken over.  ``base``
    names an earlier version to build on instead, which undoes all that came after it.
    """

    def __init__(self, spark: SparkSession, warehouse: str, fresh: bool = False, base: int | None = None):
        self._spark, self._folder = spark, _Folder(spark, warehouse)
        last = max(self._folder.versions(), default=0)
        self.number, self.base = last + 1, last if base is None else base
        self.tables = self._folder.read(self.base) if self.base and not fresh else {}
        self._written: list[str] = []

    def read(self, table) -> DataFrame:
        """A table as this version has it so far; one that does not exist is empty."""
        spec = _spec(table)
        return _read_parts(self._spark, self._folder, spec, self.tables[spec.name]) if spec.name in self.tables else empty_table(self._spark, spec)

    def write(self, df: DataFrame, table, mode: str = "overwrite") -> None:
        """Replace a table or append to it; columns are brought into its declared shape."""
        spec = _spec(table)
        name = f"{spec.name}/{self.number}-{uuid.uuid4().hex[:12]}"
        self._written.append(name)
        conform(apply_defaults(df, spec), spec).write.parquet(f"{self._folder.root}/{name}")
        self.tables[spec.name] = [*(self.tables.get(spec.name, []) if mode == "append" else []), name]

    def __enter__(self) -> NextVersion:
        return self

    def __exit__(self, error, *_) -> None:
        try:
            if error is None:
                self._folder.publish(self.number, self.tables)
        except ConcurrentLoadError:
            self._discard()
            raise
        if error is not None:
            self._discard()

    def _discard(self) -> None:
        for name in self._written:
            self._folder.fs.delete(self._folder.at(name), True)


def read_table(spark: SparkSession, warehouse: str, table, missing_ok: bool = False) -> DataFrame:
    """A table of the current version of a warehouse, with its declared schema.

    The result stays as it is when later versions are published.  With ``missing_ok`` a table that
    does not exist reads as empty; any other read error (corrupt files, no permission) still fails.
    """
    spec, folder = _spec(table), _Folder(spark, warehouse)
    versions = folder.versions()
    parts = folder.read(versions[-1]).get(spec.name) if versions else None
    if parts is None:
        if missing_ok:
            return empty_table(spark, spec)
        raise FileNotFoundError(f"{warehouse} has no table {spec.name}")
    return _read_parts(spark, folder, spec, parts)


def current_version(spark: SparkSession, warehouse: str) -> int:
    """The number of the version that readers see; 0 if there is none."""
    return max(_Folder(spark, warehouse).versions(), default=0)


def write_table(df: DataFrame, warehouse: str, table, mode: str = "overwrite") -> None:
    """Publish a version in which one table is replaced or appended to."""
    with NextVersion(df.sparkSession, warehouse) as version:
        version.write(df, table, mode)


def init_warehouse(spark: SparkSession, warehouse: str, tables=None) -> None:
    """Recreate the warehouse with empty tables; records of earlier loads go too."""
    with NextVersion(spark, warehouse, fresh=tables is None) as version:
        for name in tables or TABLES:
            version.write(empty_table(spark, name), name)
