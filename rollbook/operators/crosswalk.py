"""Map source codes to standard codes. Mappings are specific to a school year."""

import json
import threading
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import DataFrame, Row

from rollbook.functions.literals import literal
from rollbook.functions.text import clean_code
from rollbook.functions.unknowns import MISSING, as_word, or_missing
from rollbook.operators.frames import (
    with_columns,
    distinct_years,
    project,
    aggregate_by,
)
from rollbook.operators.joins import lookup

INLINE_ROW_LIMIT = 10_000


@dataclass(frozen=True)
class Domain:
    """A code set in the crosswalk, optionally filtered to a single ``use``.

    Both fields are normalized to upper case for comparison.
    """

    name: str
    use: str | None = None

    def __post_init__(self) -> None:
        object.__setattr__(self, "name", self.name.upper())
        object.__setattr__(self, "use", self.use and self.use.upper())


class Code(NamedTuple):
    """A source code to translate: its SQL expression, domain and school year expression."""

    source: str
    domain: Domain
    year: str = "school_year"


class Crosswalk:
    """A mapping from source codes to standard codes. Conflicts resolve to the lowest id.

    A crosswalk of up to ``inline_limit`` rows is inlined into the query plan as literals to avoid
    a join. Larger crosswalks fall back to a join, with identical results.
    """

    def __init__(
        self, read: Callable[[], DataFrame], inline_limit: int = INLINE_ROW_LIMIT
    ) -> None:
        self._read = read
        self._inline_limit = inline_limit
        self._fetching = threading.Lock()

    @cached_property
    def rows(self) -> DataFrame:
        """The crosswalk table, loaded lazily because some jobs do not have one."""
        return self._read()

    @cached_property
    def entries(self) -> DataFrame:
        """Rows that have an output code, with normalized ``domain``, ``use`` and source ``code``."""
        return project(
            self.rows.filter("output_code IS NOT NULL"),
            "crosswalk_id",
            "input_code",
            "output_code",
            school_year="int(school_year)",
            domain=clean_code("table_name"),
            use=clean_code("table_filter"),
            code=clean_code("coalesce(input_code, output_code)"),
        )

    def translate(self, rows: DataFrame, /, **codes: Code) -> DataFrame:
        """Add standard code columns, using null for null or unmapped source codes."""
        if self._is_small():
            return with_columns(
                rows, **{name: self._inline(code) for name, code in codes.items()}
            )
        temp_columns = {name: f"_joined_{name}" for name in codes}
        for name, code in codes.items():
            rows = self._join(rows, temp_columns[name], code)
        return with_columns(rows, **temp_columns, without=temp_columns.values())

    def translate_list(self, rows: DataFrame, name: str, codes: Code) -> DataFrame:
        """Translate an array of source codes like ``translate``, preserving element positions."""
        if self._is_small():
            mapping_expr = self._inline(codes._replace(source="listed"))
            return with_columns(
                rows, **{name: f"transform({codes.source}, listed -> {mapping_expr})"}
            )
        arrays_df = project(rows, _codes=codes.source, _year=codes.year).distinct()
        exploded_df = arrays_df.selectExpr(
            "*", "posexplode_outer(_codes) AS (place, listed)"
        )
        exploded_df = self._join(
            exploded_df, "standard", Code("listed", codes.domain, "_year")
        )
        sorted_expr = "sort_array(collect_list(struct(place, standard)) FILTER (WHERE place >= 0))"
        translated_df = aggregate_by(
            exploded_df, ["_codes", "_year"], **{name: f"{sorted_expr}.standard"}
        )
        return lookup(
            rows, translated_df, {"_codes": codes.source, "_year": codes.year}
        )

    def standardize(self, rows: DataFrame, /, **codes: Code) -> DataFrame:
        """Add standard code columns, using MISSING for null or unmapped source codes."""
        return with_columns(
            self.translate(rows, **codes), **{name: or_missing(name) for name in codes}
        )

    def standardize_together(
        self, rows: DataFrame, flags: Mapping[str, str] | None = None, /, **codes: Code
    ) -> DataFrame:
        """Add the standard codes and text-valued ``flags`` that identify a coded dimension member.

        No member has an unmapped code, so any unmapped code sets all of these columns to MISSING.
        A null code affects only its own column.
        """
        temp_columns = {name: f"_found_{name}" for name in codes}
        rows = self.translate(
            rows, **{temp_columns[name]: code for name, code in codes.items()}
        )
        has_unmapped = " OR ".join(
            f"({code.source} IS NOT NULL AND {temp_columns[name]} IS NULL)"
            for name, code in codes.items()
        )
        values = {name: or_missing(column) for name, column in temp_columns.items()}
        values.update({name: as_word(flag) for name, flag in (flags or {}).items()})
        member_exprs = {
            name: f"IF({has_unmapped}, '{MISSING}', {value})"
            for name, value in values.items()
        }
        return with_columns(rows, **member_exprs, without=temp_columns.values())

    def entries_of(self, domain: Domain) -> DataFrame:
        """Return the entries for ``domain``."""
        entries_df = self.entries.filter(f"domain = {literal(domain.name)}")
        return (
            entries_df.filter(f"use = {literal(domain.use)}")
            if domain.use
            else entries_df
        )

    def meanings(self, domain: Domain) -> DataFrame:
        """Return one ``output_code`` per ``code`` and ``school_year`` in ``domain``."""
        return aggregate_by(
            self.entries_of(domain),
            ["code", "school_year"],
            output_code="min_by(output_code, crosswalk_id)",
        )

    def option_sets(self) -> DataFrame:
        """Return each standard ``code`` per ``domain``, as first spelled, with its ``first_year``."""
        return aggregate_by(
            with_columns(self.entries, option=clean_code("output_code")),
            ["domain", "option"],
            code="min_by(output_code, crosswalk_id)",
            first_year="min(school_year)",
        )

    def years(self) -> list[int]:
        """Return the sorted distinct school years in the crosswalk."""
        return distinct_years(self.rows)

    def _is_small(self) -> bool:
        with self._fetching:
            return len(self._first_entries) <= self._inline_limit

    @cached_property
    def _first_entries(self) -> list[Row]:
        return self.entries.orderBy("crosswalk_id").take(self._inline_limit + 1)

    def _inline(self, code: Code) -> str:
        mappings_by_year: dict[int, dict[str, str]] = {}
        for entry in self._first_entries:
            if entry.domain == code.domain.name and code.domain.use in (
                None,
                entry.use,
            ):
                mappings_by_year.setdefault(entry.school_year, {}).setdefault(
                    entry.code, entry.output_code
                )
        when_clauses = "".join(
            f"WHEN {year} THEN from_json({literal(json.dumps(mapping))}, 'map<string, string>') "
            for year, mapping in mappings_by_year.items()
        )
        if not when_clauses:
            return "string(NULL)"
        return f"try_element_at(CASE {code.year} {when_clauses}END, {clean_code(code.source)})"

    def _join(self, rows: DataFrame, name: str, code: Code) -> DataFrame:
        mapping_df = self.meanings(code.domain).withColumnRenamed("output_code", name)
        return lookup(
            rows,
            mapping_df,
            {"code": clean_code(code.source), "school_year": code.year},
        )
