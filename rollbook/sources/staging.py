"""Readers for the staging tables delivered by source systems."""

import threading
from collections.abc import Callable, Collection
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from rollbook.functions.literals import literal, literals
from rollbook.functions.text import clean_id
from rollbook.session import run_concurrently
from rollbook.sources.folders import Folder
from rollbook.sources.schemas import (
    STAGING_TABLES,
    get_schema_ddl,
    get_tables_with_column,
)
from rollbook.sources.warehouse import Table, Warehouse

ENROLLMENT_KEY = ("student_id", "lea_id", "school_id")
MAX_SPELLINGS = 100


class MissingColumnsError(ValueError):
    """A staging table is missing declared columns, which Spark would silently read as null."""


class Staging:
    """A staging area that stores each table as a ``<name>.parquet`` file or directory.

    A table that was imported into the staging area, and so has a manifest, takes precedence.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        read: Callable[[str], DataFrame] | None = None,
    ) -> None:
        self.spark = spark
        self.root = Folder(spark, path)
        self._imported = Warehouse(self.root)
        self._read = read or self._read_declared
        self._opened: dict[str, DataFrame] = {}
        self._opening = {name: threading.Lock() for name in STAGING_TABLES}
        self._collections: dict[str, Staging] = {}

    def narrowed(
        self, names: Collection[str], filter_fn: Callable[[DataFrame], DataFrame]
    ) -> "Staging":
        """Return a view that applies ``filter_fn`` to the raw rows of the named tables."""

        def read(name: str) -> DataFrame:
            return filter_fn(self.raw(name)) if name in names else self.raw(name)

        return Staging(self.spark, self.root.path, read)

    def sent_before(self, cutoff: date, names: Collection[str]) -> "Staging":
        """Return a view with the named tables filtered to rows sent before ``cutoff``."""
        return self.narrowed(
            names, lambda rows: rows.filter(f"run_datetime < {literal(cutoff)}")
        )

    def of_collection(self, collection: str) -> "Staging":
        """Return a view filtered to a single collection; see ``only_collection``."""
        collection_filter = partial(only_collection, collection=collection)
        view = self.narrowed(
            get_tables_with_column("collection_name"), collection_filter
        )
        return self._collections.setdefault(collection, view)

    def location(self, name: str) -> Folder:
        """Return the table's Parquet location. Imported tables are stored elsewhere."""
        return self.root / f"{name}.parquet"

    def has(self, name: str) -> bool:
        """Return whether the table has been delivered or imported."""
        return (
            self.location(name).exists() or self._imported.find(Table(name)) is not None
        )

    def as_delivered(self, name: str) -> DataFrame:
        """Read the table without applying its declared schema."""
        imported_df = self._imported.find(Table(name))
        return (
            self.spark.read.parquet(self.location(name).path)
            if imported_df is None
            else imported_df
        )

    def raw(self, name: str) -> DataFrame:
        """Read the table with its declared schema, leaving values unchanged.

        Its files are listed once, so all jobs in a run see the same rows even if more arrive.
        """
        with self._opening[name]:
            if name not in self._opened:
                self._opened[name] = self._read(name)
            return self._opened[name]

    def table(self, name: str) -> DataFrame:
        """Read the table and normalize it for joins; see ``normalize_staging_rows``."""
        return normalize_staging_rows(self.raw(name), name)

    def tables(self, names: Collection[str]) -> dict[str, DataFrame]:
        """Read several tables concurrently and return them keyed by name."""
        dfs = run_concurrently(
            self.spark, [partial(self.table, name) for name in names]
        )
        return dict(zip(names, dfs))

    def _read_declared(self, name: str) -> DataFrame:
        missing_columns = find_missing_columns(self.as_delivered(name), name)
        if missing_columns:
            raise MissingColumnsError(
                f"Staging table {name} lacks {', '.join(missing_columns)}."
            )
        imported_df = self._imported.find(Table(name))
        if imported_df is not None:
            return imported_df.select(*STAGING_TABLES[name])
        return self.spark.read.schema(get_schema_ddl(name)).parquet(
            self.location(name).path
        )


def only_collection(rows: DataFrame, collection: str) -> DataFrame:
    """Filter raw rows to one collection, ignoring case and padding, with predicate pushdown.

    A predicate on the normalized name cannot be pushed down to Parquet, so that column is scanned
    first to collect the name's raw spellings. Filtering on those values lets every later scan
    prune the row groups or partitions of other collections.
    """
    matches_collection = (
        f"{clean_id('collection_name')} <=> {clean_id(literal(collection))}"
    )
    matched_names = (
        rows.filter(matches_collection)
        .select("collection_name")
        .distinct()
        .take(MAX_SPELLINGS + 1)
    )
    if len(matched_names) > MAX_SPELLINGS:
        return rows.filter(matches_collection)
    spellings = sorted(
        spelling for (spelling,) in matched_names if spelling is not None
    )
    in_predicate = (
        f"collection_name IN ({literals(spellings)})" if spellings else "false"
    )
    return rows.filter(
        f"{in_predicate} OR ({len(spellings) < len(matched_names)} AND collection_name IS NULL)"
    )


def find_missing_columns(rows: DataFrame, name: str) -> list[str]:
    """Return the declared columns of table ``name`` that are missing from ``rows``."""
    actual_columns = {column.lower() for column in rows.columns}
    return [
        column
        for column in STAGING_TABLES.get(name, ())
        if column not in actual_columns
    ]


def normalize_staging_rows(rows: DataFrame, name: str) -> DataFrame:
    """Normalize ids and collection names; cast record timestamps to date and school year to int."""
    select_exprs = []
    for column, field in STAGING_TABLES[name].items():
        if field.data_type == "string" and (
            column.endswith("_id") or column == "collection_name"
        ):
            select_exprs.append(f"{clean_id(column)} AS {column}")
        elif column in ("record_start", "record_end"):
            select_exprs.append(f"date({column}) AS {column}")
        elif column == "school_year":
            select_exprs.append("int(school_year) AS school_year")
        else:
            select_exprs.append(column)
    return rows.selectExpr(*select_exprs)
