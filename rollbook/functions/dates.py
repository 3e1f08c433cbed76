"""Date expressions. School year Y runs from 1 July of Y-1 to 30 June of Y."""

from dataclasses import dataclass
from datetime import date

from rollbook.functions.text import fully_matches
from rollbook.functions.unknowns import UNKNOWN_KEY

# Ranges covered by the calendar dimensions.
FIRST_SCHOOL_YEAR, LAST_SCHOOL_YEAR = 1900, 2100
FIRST_DATE = "DATE'2000-01-01'"
LAST_DATE = "DATE'2050-12-31'"
MAX_AGE = 130

# Placeholder that source systems send for an unknown date.
NULL_DATE_SENTINEL = "DATE'1900-01-01'"
LONG_AGO = "DATE'0001-01-01'"
FAR_FUTURE = "DATE'9999-12-31'"

_NON_LEAP_YEAR = 2001


@dataclass(frozen=True)
class MonthDay:
    """An annually recurring month and day. 29 February is not allowed."""

    month: int
    day: int

    def __post_init__(self) -> None:
        date(_NON_LEAP_YEAR, self.month, self.day)

    @classmethod
    def parse(cls, text: str) -> "MonthDay":
        """Parse ``MM-DD``, ``MM/DD``, ``MM/DD/YYYY`` or ``YYYY-MM-DD``, ignoring the year."""
        month, day = (
            int(part) for part in text.replace("/", "-").split("-") if len(part) <= 2
        )
        return cls(month, day)

    def of(self, calendar_year: str) -> str:
        """Return the date of this month and day in ``calendar_year``."""
        return f"make_date({calendar_year}, {self.month}, {self.day})"


def count_date(day: MonthDay, school_year: str = "school_year") -> str:
    """Return the date of ``day`` in the calendar year in which the school year begins."""
    return day.of(f"{school_year} - 1")


def school_year_start(school_year: str = "school_year") -> str:
    """Return the first day of a school year."""
    return count_date(MonthDay(7, 1), school_year)


def school_year_end(school_year: str = "school_year") -> str:
    """Return the last day of a school year."""
    return MonthDay(6, 30).of(school_year)


def school_year_of(day: str, first_month: int = 7) -> str:
    """Return the school year containing ``day``, identified by the calendar year it ends in."""
    return f"(year({day}) + IF(month({day}) >= {first_month}, 1, 0))"


def is_school_year(year: str = "school_year") -> str:
    """Check whether ``year`` is within the range of the school year dimension."""
    return f"({year} BETWEEN {FIRST_SCHOOL_YEAR} AND {LAST_SCHOOL_YEAR})"


def in_calendar(day: str) -> str:
    """Check whether ``day`` is within the range of the date dimension."""
    return holds(FIRST_DATE, LAST_DATE, day)


def holds(start: str, end: str, day: str) -> str:
    """Check whether ``day`` is between ``start`` and ``end``, inclusive."""
    return f"({start} <= {day} AND {day} <= {end})"


def overlaps(start: str, end: str, other_start: str, other_end: str) -> str:
    """Check whether two periods overlap: each starts on or before the other's end."""
    return f"({start} <= {other_end} AND {other_start} <= {end})"


def nearest_weekday(day: str) -> str:
    """Shift a Saturday to Friday and a Sunday to Monday, leaving weekdays unchanged."""
    return f"date_add({day}, CASE dayofweek({day}) WHEN 7 THEN -1 WHEN 1 THEN 1 ELSE 0 END)"


def age_on(day: str, birthdate: str = "birthdate") -> str:
    """Return the age in completed years on ``day``, or -1 if it is unknown or not positive.

    Someone born on 29 February turns a year older on 1 March in non-leap years.
    """
    years = f"int(timestampdiff(YEAR, {_midnight(birthdate)}, {_midnight(day)}))"
    return f"coalesce(nullif(greatest({years}, 0), 0), {UNKNOWN_KEY})"


def month_start(text: str) -> str:
    """Parse ``YYYY-MM`` to the month's first day; null if invalid or outside the date dimension."""
    day = f"try_cast(concat({text}, '-01') AS date)"
    return f"IF({fully_matches(text, '[0-9]{4}-[0-9]{2}')} AND {in_calendar(day)}, {day}, NULL)"


def date_key(day: str) -> str:
    """Return the date dimension key for ``day``. Keys are sequential, starting at 1."""
    return f"IF({in_calendar(day)}, datediff({day}, {FIRST_DATE} - 1), {UNKNOWN_KEY})"


def school_year_key(year: str = "school_year") -> str:
    """Return the school year dimension key for ``year``."""
    return f"IF({is_school_year(year)}, {year}, {UNKNOWN_KEY})"


def age_key(age: str = "age") -> str:
    """Return the age dimension key for ``age``."""
    return f"IF({age} BETWEEN 1 AND {MAX_AGE}, {age}, {UNKNOWN_KEY})"


def _midnight(day: str) -> str:
    return f"CAST({day} AS timestamp_ntz)"
