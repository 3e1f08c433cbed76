"""Batch loading of submissions, each accepted or rejected atomically.

``rules.enforce_rules`` rejects an entire load, but one district's invalid file should not block the
others. Here each submission is validated independently: a valid one replaces its previously stored
rows, and one with a violation leaves them unchanged.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from rollbook.dimensions.deliveries import split_batches_at_cutoff
from rollbook.dimensions.directory import filter_versionable_rows
from rollbook.functions.literals import literal
from rollbook.operators.checksums import compare_group_checksums, signed_union
from rollbook.operators.frames import with_columns, project, aggregate_by
from rollbook.operators.joins import lookup
from rollbook.plans.run import Run
from rollbook.quality.rules import ReferenceRule, Rule, ValueRule, summarize_violations
from rollbook.session import materialize
from rollbook.sources.keyed import BY_BUCKET
from rollbook.sources.run_log import REJECTED, SUCCESS
from rollbook.sources.warehouse import Table

ACCEPTED = "ACCEPTED"
REJECTED_SUBMISSIONS = Table("refused_submissions")
KNOWN_ORGANIZATIONS = Table("known_organizations")


@dataclass(frozen=True)
class SubmittedTable:
    """A table populated from validated submissions.

    Attributes:
        name: The name of the target table.
        submission: The key columns that identify a submission, compared with null-safe equality.
        row_id: The column that identifies an invalid row in the violation summary.
        rules: The validation rules that every stored row must satisfy.
    """

    name: str
    submission: tuple[str, ...]
    row_id: str
    rules: Sequence[Rule]

    @property
    def table(self) -> Table:
        """The target table for accepted rows."""
        return Table(self.name, BY_BUCKET)

    def load(self, run: Run, offered: DataFrame) -> DataFrame:
        """Write valid submissions and return every submission's violation summary and ``status``.

        Accepted submissions become visible atomically; readers never see rows from rejected ones.
        Rejections are appended to ``refused_submissions``. Unchanged submissions are not rewritten,
        so repeating a load does not modify the table's files.
        """
        violations_df = summarize_violations(
            run.warehouse, offered, self.rules, self.submission, self.row_id
        )
        status_expr = f"IF(violations = 0, '{ACCEPTED}', '{REJECTED}')"
        results_df = materialize(with_columns(violations_df, status=status_expr))
        self._log_refusals(run, results_df.filter("violations > 0"))

        changed_df = results_df.filter("violations = 0")
        keyed_table = run.keyed(self.table, self.submission)
        existing_df = keyed_table.around(changed_df)
        if existing_df is not None:
            combined_df = self._rows_of(signed_union(offered, existing_df), changed_df)
            comparison_df = compare_group_checksums(
                combined_df, **{column: column for column in self.submission}
            )
            changed_df = materialize(comparison_df.filter("differs"))
        row_count = keyed_table.swap(changed_df, self._rows_of(offered, changed_df))
        run.log.add(f"submit {self.name}", SUCCESS, row_count)
        return results_df

    def _rows_of(self, df: DataFrame, submissions_df: DataFrame) -> DataFrame:
        keys_df = submissions_df.select(*self.submission)
        return lookup(df, keys_df, self.submission, "left_semi", nulls_match=True)

    def _log_refusals(self, run: Run, rejected_df: DataFrame) -> None:
        log_entries_df = project(
            rejected_df,
            f"{literal(run.log.run_id)} AS run_id",
            "current_timestamp() AS logged_at",
            f"{literal(self.name)} AS table_name",
            f"to_json(struct({', '.join(self.submission)})) AS submission",
            "offered",
            "violations",
            "string(first_id) AS first_id",
            "broken_rules",
        )
        if rejected_count := run.warehouse.append(REJECTED_SUBMISSIONS, log_entries_df):
            message = f"{rejected_count} submissions were refused; {REJECTED_SUBMISSIONS.name} has the rules they broke."
            run.log.add(f"submit {self.name}", REJECTED, rejected_count, message)


def _build_org_reference_rule(kind: str) -> ReferenceRule:
    parent_table = KNOWN_ORGANIZATIONS.name
    return ReferenceRule(
        f"unknown_{kind}", f"{kind}_id", parent_table, "org_id", f"org_kind = '{kind}'"
    )


SUBMITTED_ENROLLMENTS = SubmittedTable(
    "submitted_enrollments",
    submission=("lea_id", "collection_name"),
    row_id="enrollment_id",
    rules=(
        ValueRule("negative_fte", "fte >= 0"),
        ValueRule("year_out_of_range", "school_year BETWEEN 1990 AND 2050"),
        _build_org_reference_rule("lea"),
        _build_org_reference_rule("school"),
    ),
)


def submit_enrollments(spark: SparkSession, staging_dir: str, **options) -> DataFrame:
    """Submit district enrollments for one ``collection``, or all, and return validation results."""
    run = _start_run(spark, staging_dir, **options)
    return _with_stored_row_counts(
        run, SUBMITTED_ENROLLMENTS.load(run, _read_incoming_enrollments(run))
    )


def enforce_load_rules(
    spark: SparkSession, staging_dir: str, cutoff: date = date(2023, 1, 1), **options
) -> DataFrame:
    """Load enrollments sent before ``cutoff``, then all, and return the second load's results.

    A submission invalidated by late-arriving rows is REJECTED and keeps its earlier ``stored_rows``.
    """
    run = _start_run(spark, staging_dir, **options)
    SUBMITTED_ENROLLMENTS.load(
        run, split_batches_at_cutoff(_read_incoming_enrollments(run), cutoff)[0]
    )
    results_df = SUBMITTED_ENROLLMENTS.load(run, _read_incoming_enrollments(run))
    return _with_stored_row_counts(run, results_df).drop("broken_rules")


def _start_run(spark: SparkSession, staging_dir: str, **options) -> Run:
    """Start a run and register every organization that has a version, regardless of its dates."""
    run = Run.start(spark, staging_dir, **options)
    orgs_df = project(
        filter_versionable_rows(run.staging.table("org_directory")),
        "org_id",
        "org_kind",
    )
    run.warehouse.insert_missing(
        KNOWN_ORGANIZATIONS, orgs_df.distinct(), orgs_df.columns
    )
    return run


def _read_incoming_enrollments(run: Run) -> DataFrame:
    return run.in_collection().staging.table("k12_enrollment")


def _with_stored_row_counts(run: Run, results_df: DataFrame) -> DataFrame:
    table = SUBMITTED_ENROLLMENTS.table
    submission_key = SUBMITTED_ENROLLMENTS.submission
    row_counts_df = aggregate_by(
        run.warehouse.read(table), submission_key, stored_rows="count(*)"
    )
    return lookup(results_df, row_counts_df, submission_key, nulls_match=True).fillna(
        0, "stored_rows"
    )
