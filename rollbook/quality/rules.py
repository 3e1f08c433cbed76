"""Validation rules for warehouse tables, similar to CHECK and FOREIGN KEY constraints.

Loads follow the write-audit-publish pattern: data is written to a directory not yet visible to
readers, the table's rules are checked against those files, and the load is published only if it
passes. As in SQL, a null never violates a rule.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from rollbook.functions.literals import literal
from rollbook.operators.frames import with_columns, project, aggregate_by
from rollbook.operators.joins import lookup
from rollbook.sources.run_log import REJECTED, RunLog
from rollbook.sources.warehouse import Table, Warehouse


class RuleViolationError(RuntimeError):
    """Raised when a load is rejected. The target table is left unchanged."""


@dataclass(frozen=True)
class ValueRule:
    """A check constraint, violated by rows for which the SQL condition ``holds`` is false."""

    name: str
    holds: str

    @property
    def subject(self) -> str:
        """The SQL expression that this rule evaluates for each row."""
        return f"({self.holds})"

    def judge(self, warehouse: Warehouse, df: DataFrame, column: str) -> DataFrame:
        """Replace the ``subject`` value in ``column`` with a boolean violation flag."""
        return with_columns(df, **{column: f"{column} IS FALSE"})


@dataclass(frozen=True)
class ReferenceRule:
    """A foreign key constraint: ``subject`` must match a ``parent_key`` in the ``parent`` table.

    Only parent rows that satisfy ``where`` can match. A missing parent table is treated as empty.
    """

    name: str
    subject: str
    parent: str
    parent_key: str
    where: str = "true"

    def judge(self, warehouse: Warehouse, df: DataFrame, column: str) -> DataFrame:
        """Replace the ``subject`` value in ``column`` with a boolean violation flag."""
        parent_df = warehouse.find(Table(self.parent))
        if parent_df is None:
            return with_columns(df, **{column: f"{column} IS NOT NULL"})
        parent_keys_df = project(
            parent_df.filter(self.where), _found="true", **{column: self.parent_key}
        )
        is_orphan = f"{column} IS NOT NULL AND _found IS NULL"
        joined_df = lookup(df, parent_keys_df.distinct(), [column])
        return with_columns(joined_df, **{column: is_orphan}, without=["_found"])


Rule = ValueRule | ReferenceRule


def parse_rules(
    config: Mapping[str, Sequence[Mapping[str, str]]],
) -> dict[str, list[Rule]]:
    """Parse each table's JSON rule definitions into ``ValueRule`` or ``ReferenceRule`` objects."""
    return {
        table: [
            ValueRule(**rule) if "holds" in rule else ReferenceRule(**rule)
            for rule in rules
        ]
        for table, rules in config.items()
    }


def summarize_violations(
    warehouse: Warehouse,
    df: DataFrame,
    rules: Sequence[Rule],
    group_by: Sequence[str] = (),
    row_id: str = "bigint(NULL)",
) -> DataFrame:
    """Count each group's total rows (``offered``) and invalid rows (``violations``).

    ``first_id`` is the lowest invalid row ID. An invalid row counts once in ``violations``, and in
    ``broken_rules`` under each rule it violates. Rows are pre-aggregated by their rule subjects
    before any join, so a school with many rows is looked up once.
    """
    rules_by_column = {f"_rule_{index}": rule for index, rule in enumerate(rules)}
    subjects = {name: rule.subject for name, rule in rules_by_column.items()}
    subjects_df = project(df, *group_by, _id=row_id, **subjects)
    grouped_df = aggregate_by(
        subjects_df, [*group_by, *rules_by_column], _rows="count(*)", _id="min(_id)"
    )
    for name, rule in rules_by_column.items():
        grouped_df = rule.judge(warehouse, grouped_df, name)
    has_violation = " OR ".join(rules_by_column) or "false"
    counts_sql = ", ".join(
        f"{literal(rule.name)}, sum(_rows) FILTER (WHERE {name})"
        for name, rule in rules_by_column.items()
    )
    return aggregate_by(
        grouped_df,
        group_by,
        offered="coalesce(sum(_rows), 0)",
        violations=f"coalesce(sum(_rows) FILTER (WHERE {has_violation}), 0)",
        first_id=f"min(_id) FILTER (WHERE {has_violation})",
        broken_rules=f"map_filter(CAST(map({counts_sql}) AS map<string, bigint>), (rule, n) -> n > 0)",
    )


def enforce_rules(
    warehouse: Warehouse, log: RunLog, table_pattern: str, rules: Sequence[Rule]
) -> None:
    """Register an audit that logs and rejects invalid loads for a table name or pattern."""

    def audit(table: str, written_df: DataFrame) -> None:
        summary = summarize_violations(warehouse, written_df, rules).first()
        if summary.violations:
            violated_rules = ", ".join(
                f"{rule} ({n})" for rule, n in sorted(summary.broken_rules.items())
            )
            message = f"{summary.violations} of {summary.offered} rows for {table} break {violated_rules}."
            log.add(f"audit {table}", REJECTED, summary.violations, message)
            raise RuleViolationError(message)

    warehouse.guard(table_pattern, audit)
