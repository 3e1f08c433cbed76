"""Run configuration: load scope and state-specific reporting options."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date

from rollbook.functions.dates import MonthDay
from rollbook.quality.rules import Rule

DEFAULT_RUN_DATE = date(2026, 12, 31)

# Map question codes from the federal state questionnaire to setting names.
_DAY_QUESTIONS = {"MEMBERDTE": "membership_day", "CHDCTDTE": "child_count_day"}
_BOOLEAN_QUESTIONS = {
    "CCDGRADE13": "count_grade_13",
    "CCDUNGRADED": "count_ungraded",
    "ADULTEDU": "count_adult_education",
}
_DEFAULT_EXIT_PERIOD_QUESTION = "DEFEXREFPER"
_EXIT_PERIOD_QUESTIONS = {
    "DEFEXREFDTESTART": "exit_period_start",
    "DEFEXREFDTEEND": "exit_period_end",
}


@dataclass(frozen=True)
class Settings:
    """Configuration for a single run.

    Attributes:
        school_year: The year that yearly loads overwrite; None means all staged years.
        collection: The collection that per-collection loads process; None means all collections.
        run_date: The end date for open-ended periods. It is never read from the system clock, so
            runs are reproducible.
        membership_day: The day of the fall membership count.
        child_count_day: The day of the special education and staff counts.
        exit_period_start: The first day of the special education exit period, in year Y-1.
        exit_period_end: The last day of that period, in year Y.
        count_grade_13: Whether membership includes grade 13.
        count_ungraded: Whether membership includes ungraded students.
        count_adult_education: Whether membership includes adult education.
        populations: SQL filters by fact type, for base facts that would otherwise include every
            enrollment. A filter may reference enrollment columns and the fact's attributes.
        keep_dimensions: Whether jobs use the stored dimensions without refreshing them first. This
            limits the cost of reloading a partition to that partition alone.
        federal_codes_file: A CSV file with the columns category, value, federal_code and
            description, used by the count reports.
        files_per_batch: The maximum number of files per streaming micro-batch.
        rules: Data quality rules that loads must pass, by table name or pattern such as ``fact_*``.
        bucket_bytes: The target bucket size for dimensions and migrated tables, which is roughly
            how much data is rewritten when one row changes.
    """

    school_year: int | None = None
    collection: str | None = None
    run_date: date = DEFAULT_RUN_DATE
    membership_day: MonthDay = MonthDay(10, 1)
    child_count_day: MonthDay = MonthDay(12, 1)
    exit_period_start: MonthDay = MonthDay(7, 1)
    exit_period_end: MonthDay = MonthDay(6, 30)
    count_grade_13: bool = True
    count_ungraded: bool = True
    count_adult_education: bool = False
    populations: Mapping[str, str] = field(default_factory=dict)
    keep_dimensions: bool = False
    federal_codes_file: str | None = None
    files_per_batch: int = 1000
    rules: Mapping[str, Sequence[Rule]] = field(default_factory=dict)
    bucket_bytes: int = 64 * 2**20


def parse_toggle_responses(responses: Mapping[str, str]) -> dict[str, MonthDay | bool]:
    """Parse a state's questionnaire responses, keyed by question code, into setting values."""
    answers = {
        question.upper(): text.strip().lower() for question, text in responses.items()
    }
    day_questions = dict(_DAY_QUESTIONS)
    if answers.get(_DEFAULT_EXIT_PERIOD_QUESTION) == "false":
        day_questions.update(_EXIT_PERIOD_QUESTIONS)
    day_settings = {
        setting: MonthDay.parse(answers[question])
        for question, setting in day_questions.items()
        if answers.get(question)
    }
    boolean_settings = {
        setting: answers[question] == "true"
        for question, setting in _BOOLEAN_QUESTIONS.items()
        if question in answers
    }
    return {**day_settings, **boolean_settings}
