"""Parquet tables with atomic partition overwrites.

Spark writes each load to a new folder. A small manifest, committed last, lists the folders that
currently make up the table. A failed load therefore leaves the table unchanged, a job can read the
table it is overwriting, and nothing is ever deleted::

    fact_student_counts/
        load=4f0c.../fact_type=membership/school_year=2023/part-....parquet
        _manifests/00000001.json
"""

import json
import threading
import uuid
from collections import defaultdict
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from fnmatch import fnmatchcase
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from rollbook.operators.frames import create_literal_df
from rollbook.operators.history import find_new_rows
from rollbook.sources.folders import Folder

# Selects partitions by listing the allowed values for any of the partition columns.
PartitionFilter = Mapping[str, Collection[int | str | None]]
# Called with the table name and a load's written rows before the commit. Raises to reject the load.
AuditHook = Callable[[str, DataFrame], None]

# A partition column used only for physical layout. It is hidden from readers.
BUCKET = "bucket"

_NO_PARTITIONS: PartitionFilter = {"load": ()}
_MANIFEST_FOLDER = "_manifests"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class Table:
    """A warehouse table. Partition columns (``slice_by``) hold numbers or words, not free text."""

    name: str
    slice_by: tuple[str, ...] = ()
    file_format: str = "parquet"


@dataclass(frozen=True)
class Manifest:
    """A table snapshot. ``batch`` is the id of the last streaming micro-batch it includes."""

    number: int = 0
    columns: dict[str, str] = field(default_factory=dict)
    folders: list[str] = field(default_factory=list)
    batch: int | None = None
    slice_by: Sequence[str] = ()
    file_format: str = "parquet"


class _Load(NamedTuple):
    row_count: int
    columns: dict[str, str]
    folders: list[str]


class Warehouse:
    """Manages the tables under a root folder. Supports concurrent readers and a single writer."""

    def __init__(self, root: Folder) -> None:
        self.root = root
        self._publishing = threading.Lock()
        self._inserting: dict[str, threading.Lock] = defaultdict(threading.Lock)
        self._audits: list[tuple[str, AuditHook]] = []
        self._last_seen: dict[str, Manifest] = {}
        self._last_read: dict[str, tuple[tuple, DataFrame]] = {}

    def guard(self, pattern: str, audit_hook: AuditHook) -> None:
        """Register an audit hook for loads into tables matching ``pattern``, such as ``fact_*``."""
        self._audits.append((pattern, audit_hook))

    def tables(self) -> list[Table]:
        """List every table that has been written."""
        manifests = {name: self.manifest(Table(name)) for name in self.root.names()}
        return [
            Table(name, tuple(manifest.slice_by), manifest.file_format)
            for name, manifest in manifests.items()
            if manifest.number
        ]

    def manifest(self, table: Table) -> Manifest:
        """Return the table's current manifest; its number is 0 if the table was never written."""
        manifest_dir = self.root / table.name / _MANIFEST_FOLDER
        manifest = self._last_seen.get(table.name, Manifest())
        if (manifest_dir / _format_manifest_name(manifest.number + 1)).exists():
            manifest = Manifest(
                **json.loads(manifest_dir.read_text(manifest_dir.names()[-1]))
            )
            self._last_seen[table.name] = manifest
        return manifest

    def locations(
        self, table: Table, partition_filter: PartitionFilter | None = None
    ) -> list[str]:
        """Return the table's current data paths, for tools that do not read manifests."""
        return self._paths(table, self.manifest(table), partition_filter)

    def slices(self, table: Table) -> list[dict[str, str]]:
        """Return the partition values of each data folder, as they appear in its path."""
        return [
            _parse_partition_values(folder) for folder in self.manifest(table).folders
        ]

    def superseded_loads(self, table: Table) -> list[str]:
        """Return load folders the table no longer references, for a retention policy to delete."""
        table_dir = self.root / table.name
        active_loads = {folder.split("/")[0] for folder in self.manifest(table).folders}
        return [
            (table_dir / name).path
            for name in table_dir.names()
            if name not in active_loads
        ]

    def has(
        self, table: Table, partition_filter: PartitionFilter | None = None
    ) -> bool:
        """Return whether the table has any rows, optionally within the selected partitions."""
        return bool(self.locations(table, partition_filter))

    def find(
        self, table: Table, partition_filter: PartitionFilter | None = None
    ) -> DataFrame | None:
        """Like ``read``, but return None if the table was never written."""
        manifest = self.manifest(table)
        if not manifest.number:
            return None
        read_args = (manifest.columns, self._paths(table, manifest, partition_filter))
        cached_args, rows = self._last_read.get(table.name, (None, None))
        if cached_args != read_args:
            rows = self._open(table, *read_args)
            self._last_read[table.name] = (read_args, rows)
        return rows

    def read(
        self, table: Table, partition_filter: PartitionFilter | None = None
    ) -> DataFrame:
        """Read a snapshot of the table or the selected partitions, unaffected by later loads."""
        rows = self.find(table, partition_filter)
        if rows is None:
            raise LookupError(
                f"Table {table.name} has not been loaded into {self.root.path}."
            )
        return rows

    def replace(
        self,
        table: Table,
        rows: DataFrame,
        partition_filter: PartitionFilter | None = None,
        batch: int | None = None,
    ) -> int:
        """Overwrite the table or the selected partitions with ``rows`` and return the row count.

        A selected partition with no new rows is emptied. If ``partition_filter`` gives one string
        for the first partition column, ``rows`` may omit that column so Spark need not sort by it.
        """
        static_partitions = {
            name: min(partition_filter[name])
            for name in table.slice_by[:1]
            if name not in rows.columns
        }
        load = self._write(table, rows, static_partitions)
        unexpected_folders = [
            folder
            for folder in load.folders
            if not _matches_partition_filter(folder, partition_filter)
        ]
        if unexpected_folders:
            raise ValueError(
                f"Rows for {table.name} lie outside the slices to replace: {unexpected_folders}"
            )
        self._publish(table, load, partition_filter, batch)
        return load.row_count

    def append(
        self,
        table: Table,
        rows: DataFrame,
        batch: int | None = None,
        instead_of: PartitionFilter = _NO_PARTITIONS,
    ) -> int:
        """Append ``rows`` and return the count, atomically dropping ``instead_of`` partitions."""
        load = self._write(table, rows, {})
        self._publish(table, load, instead_of, batch)
        return load.row_count

    def insert_missing(
        self, table: Table, rows: DataFrame, key_columns: Sequence[str]
    ) -> int:
        """Insert the rows whose key is not yet in the table and return the inserted count."""
        with self._inserting[table.name]:
            return self.append(
                table, find_new_rows(self.find(table), rows, key_columns)
            )

    def _paths(
        self, table: Table, manifest: Manifest, partition_filter: PartitionFilter | None
    ) -> list[str]:
        table_dir = self.root / table.name
        return [
            (table_dir / folder).path
            for folder in manifest.folders
            if _matches_partition_filter(folder, partition_filter)
        ]

    def _open(
        self, table: Table, columns: dict[str, str], paths: list[str]
    ) -> DataFrame:
        schema = ", ".join(
            f"`{name}` {data_type}" for name, data_type in columns.items()
        )
        if not paths:
            return create_literal_df(self.root.spark, [], schema)
        rows = self.root.spark.read.load(
            paths,
            table.file_format,
            f"{schema}, load string",
            basePath=(self.root / table.name).path,
        )
        return rows.selectExpr(*(f"`{name}`" for name in columns))

    def _write(
        self, table: Table, rows: DataFrame, static_partitions: dict[str, str]
    ) -> _Load:
        table_dir = self.root / table.name
        partition_spec = {"load": uuid.uuid4().hex, **static_partitions}
        load_prefix = "/".join(
            f"{name}={value}" for name, value in partition_spec.items()
        )
        partition_columns = table.slice_by[len(static_partitions) :]
        observation = Observation()
        observed_df = rows.observe(observation, F.expr("count(*) AS rows"))
        observed_df.write.partitionBy(*partition_columns).save(
            (table_dir / load_prefix).path, table.file_format
        )
        row_count = observation.get["rows"]
        folders = [load_prefix] if row_count else []
        for _ in partition_columns:
            folders = [
                f"{folder}/{name}"
                for folder in folders
                for name in (table_dir / folder).names()
            ]
        columns = {**dict(rows.dtypes), **dict.fromkeys(static_partitions, "string")}
        if BUCKET in table.slice_by:
            del columns[BUCKET]
        paths = [(table_dir / folder).path for folder in folders]
        for pattern, audit_hook in self._audits:
            if fnmatchcase(table.name, pattern):
                audit_hook(table.name, self._open(table, columns, paths))
        return _Load(row_count, columns, folders)

    def _publish(
        self,
        table: Table,
        load: _Load,
        overwrite_filter: PartitionFilter | None,
        batch: int | None,
    ) -> None:
        with self._publishing:
            old_manifest = self.manifest(table)
            retained_folders = [
                folder
                for folder in old_manifest.folders
                if not _matches_partition_filter(folder, overwrite_filter)
            ]
            new_manifest = Manifest(
                number=old_manifest.number + 1,
                columns=_merge_schemas(
                    table,
                    old_manifest.columns if overwrite_filter else {},
                    load.columns,
                ),
                folders=retained_folders + load.folders,
                batch=batch,
                slice_by=table.slice_by,
                file_format=table.file_format,
            )
            manifest_dir = self.root / table.name / _MANIFEST_FOLDER
            manifest_dir.publish_text(
                _format_manifest_name(new_manifest.number),
                json.dumps(asdict(new_manifest), indent=1),
            )
            self._last_seen[table.name] = new_manifest


def _format_manifest_name(version: int) -> str:
    return f"{version:08d}.json"


def _parse_partition_values(folder: str) -> dict[str, str]:
    return dict(part.split("=", 1) for part in folder.split("/"))


def _matches_partition_filter(
    folder: str, partition_filter: PartitionFilter | None
) -> bool:
    partition_values = _parse_partition_values(folder)
    return all(
        partition_values[column]
        in {
            _NULL_PARTITION if value is None else str(value) for value in allowed_values
        }
        for column, allowed_values in (partition_filter or {}).items()
    )


def _merge_schemas(
    table: Table, existing_schema: dict[str, str], new_schema: dict[str, str]
) -> dict[str, str]:
    """Merge schemas, allowing new columns (null in other partitions) but rejecting type changes."""
    conflicting_columns = [
        name
        for name, data_type in new_schema.items()
        if existing_schema.get(name, data_type) != data_type
    ]
    if conflicting_columns:
        raise ValueError(
            f"Columns of {table.name} would change their type: {conflicting_columns}"
        )
    return {**existing_schema, **new_schema}
