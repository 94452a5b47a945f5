"""Parquet tables with atomic appends and rewrites."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import partial
from typing import Protocol

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.folders import Folder, generate_unique_name
from tallyhouse.operators.joins import lookup
from tallyhouse.session import run_concurrently, create_small_dataframe

_LOAD_PREFIX = "load="
_GENERATION = "_generation"
_AMENDMENTS = "_amendments"


class Table(Protocol):
    """The storage-independent table interface used by the jobs."""

    # Name of the ID column, if the storage backend generates its values.
    generated_id: str | None

    def read(self) -> DataFrame:
        """Read all rows. The result is empty if the table does not exist."""

    def create(self) -> None:
        """Create an empty table if it does not exist."""

    def append(self, df: DataFrame) -> int:
        """Atomically append ``df`` and return the number of rows written."""

    def replace(self, df: DataFrame) -> int:
        """Overwrite the table with ``df``, which may read from it, and return the row count."""

    def amend(self, delete_keys: DataFrame, df: DataFrame) -> None:
        """Atomically delete the rows matching ``delete_keys`` and insert ``df``."""


class ParquetTable:
    """A table stored as plain Parquet files, with one ``load=<id>`` subfolder per write.

    If ``base`` is set, this is a copy-on-write clone of the table at that path: it starts with the
    same rows, and writes never modify the original. ``keep_versions`` limits how many of the
    versions written and then replaced by this instance are retained.
    """

    generated_id = None

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        base: str | None = None,
        keep_versions: int | None = None,
    ):
        self.spark = spark
        self.schema = schema
        self.folder = Folder(spark, path, keep_versions)
        self._base = Folder(spark, base) if base else None

    def read(self) -> DataFrame:
        """Read a snapshot of the table; later appends are not visible in the returned DataFrame."""
        folders = self._own_folders()
        if self._base and not self.generation():
            folders.append(self._base.current())
        return self._read(folders)

    def read_own(self) -> DataFrame:
        """Read the rows written to this table, excluding those inherited from ``base``."""
        return self._read(self._own_folders())

    def create(self) -> None:
        """Create an empty table if it does not exist."""
        self.folder.finish_replacement()
        self.folder.create()

    def append(self, df: DataFrame, load_id: str | None = None) -> int:
        """Append ``df`` and return the number of rows written. Empty input leaves the table as is.

        Passing a ``load_id`` makes the call idempotent: a load that already exists is skipped.
        """
        self._finish_rewrites()
        if load_id and self.has_load(load_id):
            return 0
        with self.folder.draft() as temp_folder:
            row_count = self._write(df, temp_folder)
            if row_count:
                temp_folder.move_to(
                    _get_load_folder(self.folder, load_id or generate_unique_name())
                )
        return row_count

    def replace(self, df: DataFrame, load_id: str | None = None) -> int:
        """Overwrite the table and return the number of rows written. See ``append`` for ``load_id``."""
        if load_id and self.has_load(load_id):
            return 0
        with self.folder.replacement() as temp_folder:
            row_count = self._write(
                df, _get_load_folder(temp_folder, load_id or generate_unique_name())
            )
            (temp_folder / _GENERATION / generate_unique_name()).mark("_rewritten")
        return row_count

    def amend(self, delete_keys: DataFrame, df: DataFrame) -> None:
        """Atomically delete the rows matching ``delete_keys`` and insert ``df``.

        Only loads with matching rows are rewritten, into a single new load. Marker files record the
        superseded loads and take effect as soon as the new load is moved into place.
        """
        self._finish_rewrites()
        load_ids = self._loads_holding(delete_keys)
        new_load_id = generate_unique_name()
        affected_folders = [
            _get_load_folder(self.folder, load_id) for load_id in load_ids
        ]
        existing_df = self._read(affected_folders) if affected_folders else self.read()
        merged_df = lookup(
            existing_df, delete_keys, delete_keys.columns, "left_anti"
        ).unionByName(df)
        if not affected_folders:
            self.replace(merged_df)
            return
        with self.folder.draft() as temp_folder:
            self._write(merged_df, temp_folder)
            for load_id in load_ids:
                (self.folder / _AMENDMENTS / new_load_id / load_id).mark("_superseded")
            (self.folder / _GENERATION / new_load_id).mark("_rewritten")
            temp_folder.move_to(_get_load_folder(self.folder, new_load_id))
        self._finish_rewrites()

    def generation(self) -> str:
        """Return a token that changes on rewrites but not appends; empty until the first rewrite."""
        rewrites = (self.folder.current() / _GENERATION).subfolders()
        return f"{rewrites[-1]}-{len(rewrites)}" if rewrites else ""

    def has_load(self, load_id: str) -> bool:
        """Return whether the table contains this load. A full rewrite discards all earlier IDs."""
        return _get_load_folder(self.folder.current(), load_id).exists()

    def load_ids(self) -> list[str]:
        """Return the IDs of the loads in the table."""
        names = self.folder.current().subfolders()
        return [
            name.removeprefix(_LOAD_PREFIX)
            for name in names
            if name.startswith(_LOAD_PREFIX)
        ]

    def adopt(self, source: ParquetTable, load_id: str) -> None:
        """Atomically move a load from ``source`` into this table."""
        self.folder.finish_replacement()
        _get_load_folder(source.folder, load_id).move_to(
            _get_load_folder(self.folder, load_id)
        )

    def _loads_holding(self, keys: DataFrame) -> list[str]:
        """Return IDs of loads with rows matching ``keys``; empty if any match is outside a load."""
        df = self.read_own()
        if not df.inputFiles() or self._base and not self.generation():
            return []
        folder = F.element_at(F.split("_metadata.file_path", "/"), -2).alias("folder")
        matched_df = lookup(
            df.select(folder, *keys.columns), keys, keys.columns, "left_semi"
        )
        folder_names = {
            row.folder for row in matched_df.select("folder").distinct().collect()
        }
        load_ids = [
            load_id
            for load_id in self.load_ids()
            if _LOAD_PREFIX + load_id in folder_names
        ]
        return load_ids if len(load_ids) == len(folder_names) else []

    def _superseded(self) -> set[str]:
        """Return the IDs of superseded loads that an interrupted ``amend`` did not clean up."""
        markers_folder = self.folder.current() / _AMENDMENTS
        existing_ids = (
            set(self.load_ids())
            if (amendment_ids := markers_folder.subfolders())
            else set()
        )
        marked_ids = (
            (markers_folder / new_load_id).subfolders()
            for new_load_id in amendment_ids
            if new_load_id in existing_ids
        )
        return existing_ids & set().union(*marked_ids)

    def _own_folders(self) -> list[Folder]:
        folder = self.folder.current()
        if superseded_ids := self._superseded():
            return [
                _get_load_folder(folder, load_id)
                for load_id in set(self.load_ids()) - superseded_ids
            ]
        return [folder]

    def _finish_rewrites(self) -> None:
        self.folder.finish_replacement()
        for load_id in self._superseded():
            self.folder.retire(_LOAD_PREFIX + load_id)
        if (self.folder / _AMENDMENTS).exists():
            self.folder.retire(_AMENDMENTS)

    def _read(self, folders: Sequence[Folder]) -> DataFrame:
        paths = [folder.path for folder in folders if folder.exists()]
        if not paths:
            return create_small_dataframe(self.spark, [], self.schema)
        return self.spark.read.schema(self.schema).parquet(
            *paths, recursiveFileLookup=True
        )

    def _write(self, df: DataFrame, folder: Folder) -> int:
        observation = Observation()
        conformed_df = df.select(*self.schema.names).to(self.schema)
        conformed_df.observe(observation, F.count("*").alias("rows")).write.parquet(
            folder.path
        )
        return observation.get["rows"]


def _get_load_folder(table_folder: Folder, load_id: str) -> Folder:
    return table_folder / f"{_LOAD_PREFIX}{load_id}"


def publish_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet, replacing any previous version, and return the published table."""
    spark = df.sparkSession
    with Folder(spark, path).publication() as temp_folder:
        df.write.parquet(temp_folder.path)
    return spark.read.schema(df.schema).parquet(path)


def publish_tables_atomically(
    spark: SparkSession,
    tables: Mapping[str, DataFrame | Callable[[], DataFrame]],
    path: str,
) -> dict[str, DataFrame]:
    """Publish related tables as in :func:`publish_table`, replacing either all of them or none.

    Tables are written concurrently, each to ``<path>/<name>``. If building a table triggers Spark
    jobs, pass it as a callable so that those jobs also run concurrently.
    """

    def write_table(name: str) -> StructType:
        df = tables[name]() if callable(tables[name]) else tables[name]
        df.write.parquet((temp_folder / name).path)
        return df.schema

    with Folder(spark, path).publication() as temp_folder:
        schemas = run_concurrently(
            spark, *[partial(write_table, name) for name in tables]
        )
    return {
        name: spark.read.schema(schema).parquet(f"{path}/{name}")
        for name, schema in zip(tables, schemas)
    }
