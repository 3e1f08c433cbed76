"""Helpers for aggregating federal reports at the state, district and school levels."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from rollbook.operators.frames import with_columns, aggregate_by, unpivot
from rollbook.operators.joins import lookup

REPORTING_UNIT_KEY = ("school_year", "report_level", "org_id")

_ALL = "'ALL'"
_ORG_ID_BY_LEVEL = {"sea": _ALL, "lea": "lea_id", "school": "school_id"}


def explode_report_levels(df: DataFrame, **extra_levels: str) -> DataFrame:
    """Explode each row into state, district and school rows with ``report_level`` and ``org_id``.

    ``extra_levels`` maps each additional level to its organization id column.
    """
    columns_by_level = {
        level: {"org_id": org_id}
        for level, org_id in (_ORG_ID_BY_LEVEL | extra_levels).items()
    }
    return unpivot(df, "report_level", columns_by_level, "*").filter(
        "org_id IS NOT NULL"
    )


def with_repeated_id(df: DataFrame) -> DataFrame:
    """Add ``repeated_id``: ``student_id`` if the student has multiple rows that year, else null."""
    join_key = ["student_id", "school_year"]
    duplicate_keys_df = aggregate_by(df, join_key, _rows="count(*)").filter("_rows > 1")
    joined_df = lookup(df, duplicate_keys_df, join_key)
    return with_columns(
        joined_df, repeated_id="IF(_rows > 1, student_id, NULL)", without=["_rows"]
    )


def count_by_category_sets(
    facts_df: DataFrame, category_sets: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Count ``enrollments`` and distinct ``students`` for each report level and category set.

    Categories that a set does not group by have the value ALL.

    A distinct count over many grouping sets would shuffle every fact once per set. Most students
    have one fact per year and can be summed directly, so only the rest need a distinct count by id.
    """
    categories = list(
        dict.fromkeys(
            column for columns in category_sets.values() for column in columns
        )
    )
    flagged_df = with_repeated_id(facts_df)
    partial_counts_df = aggregate_by(
        flagged_df,
        ["school_year", "lea_id", "school_id", *categories, "repeated_id"],
        rows="count(*)",
    )
    columns_by_set = {
        name: {
            category: category if category in group_columns else _ALL
            for category in categories
        }
        for name, group_columns in category_sets.items()
    }
    return aggregate_by(
        unpivot(
            explode_report_levels(partial_counts_df),
            "category_set",
            columns_by_set,
            *REPORTING_UNIT_KEY,
            "repeated_id",
            "rows"
        ),
        [*REPORTING_UNIT_KEY, "category_set", *categories],
        students="sum(IF(repeated_id IS NULL, rows, 0)) + count(DISTINCT repeated_id)",
        enrollments="sum(rows)",
    )
