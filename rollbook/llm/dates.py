"""Spark SQL expressions for detecting date formats and pseudonymizing dates.

A date is permuted independently of its format, and the result is written in the original format, so
a date has the same pseudonym in all documents. In formats with month names or no padding, the
pseudonym may be longer or shorter than the original: 4 May can become 21 September.
"""

import re
from collections.abc import Sequence

from rollbook.functions.literals import literal, literals
from rollbook.llm.feistel import FeistelCipher
from rollbook.llm.rows import let

# If a string is a valid date in several formats, the first one takes precedence.
DATE_FORMATS = (
    "yyyy-MM-dd",
    "yyyy/MM/dd",
    "dd.MM.yyyy",
    "d.M.yyyy",
    "MM/dd/yyyy",
    "M/d/yyyy",
    "dd/MM/yyyy",
    "d/M/yyyy",
    "dd-MM-yyyy",
    "MM-dd-yyyy",
    "MMMM d, yyyy",
    "MMMM dd, yyyy",
    "MMM d, yyyy",
    "MMM dd, yyyy",
    "d MMMM yyyy",
    "dd MMMM yyyy",
    "d MMM yyyy",
    "dd MMM yyyy",
    "dd-MMM-yyyy",
)

_MONTHS = "January|February|March|April|May|June|July|August|September|October|November|December"
_SHORT_MONTHS = "Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec"
_FORMAT_TOKEN_PATTERN = "[A-Za-z]+|."
# Maps each format field to its regex and the SQL that formats it from ``day``.
_FORMAT_FIELDS = {
    "yyyy": (r"\d{4}", "string(year(day))"),
    "MMMM": (f"(?:{_MONTHS})", f"elt(month(day), {literals(_MONTHS.split('|'))})"),
    "MMM": (
        f"(?:{_SHORT_MONTHS})",
        f"elt(month(day), {literals(_SHORT_MONTHS.split('|'))})",
    ),
    "MM": (r"\d\d", "lpad(month(day), 2, '0')"),
    "M": (r"[1-9]\d?", "string(month(day))"),
    "dd": (r"\d\d", "lpad(dayofmonth(day), 2, '0')"),
    "d": (r"[1-9]\d?", "string(dayofmonth(day))"),
}
# Dates are permuted within the 73,049 days of the years 1900 to 2099.
_FIRST_DAY = "DATE'1900-01-01'"
_LAST_DAY = "DATE'2099-12-31'"
_DAY_RADICES = (17, 4297)


def pattern(layout: str) -> str:
    """Return the regex for a date format using ``yyyy``, ``M`` to ``MMMM``, ``d`` or ``dd``."""
    tokens = re.findall(_FORMAT_TOKEN_PATTERN, layout)
    if any(token.isalpha() and token not in _FORMAT_FIELDS for token in tokens):
        raise ValueError(f"The layout {layout!r} has an unknown field.")
    return "".join(
        _FORMAT_FIELDS[token][0] if token in _FORMAT_FIELDS else re.escape(token)
        for token in tokens
    )


def parse_date_sql(text: str, date_formats: Sequence[str]) -> str:
    """Return SQL for the first of ``date_formats`` that parses ``text``, or null if none does."""
    cases = " ".join(
        f"WHEN IF({text} RLIKE {literal(f'^{pattern(fmt)}$')}, "
        f"try_to_date({text}, {literal(fmt)}) BETWEEN {_FIRST_DAY} AND {_LAST_DAY}, false) "
        f"THEN {literal(fmt)}"
        for fmt in date_formats
    )
    return f"CASE {cases} END"


def pseudonym(cipher: FeistelCipher, text: str) -> str:
    """Return SQL that pseudonymizes the date ``text``, in the format of SQL variable ``layout``."""
    high_radix, low_radix = _DAY_RADICES
    day_offset = f"datediff(to_timestamp_ntz({text}, layout), {_FIRST_DAY})"
    digits = let(
        "number", day_offset, f"array(number div {low_radix}, number % {low_radix})"
    )
    permuted_date = f"date_add({_FIRST_DAY}, image[0] * {low_radix} + image[1])"
    # Avoid date_format: it uses the session time zone, and some zones have skipped a day.
    field_cases = " ".join(
        f"WHEN '{name}' THEN {field_sql}"
        for name, (_, field_sql) in _FORMAT_FIELDS.items()
    )
    tokens = f"regexp_extract_all(layout, '{_FORMAT_TOKEN_PATTERN}', 0)"
    formatted_tokens = (
        f"transform({tokens}, part -> CASE part {field_cases} ELSE part END)"
    )
    formatted_date = let("day", permuted_date, f"array_join({formatted_tokens}, '')")
    return let(
        "image",
        cipher.permute(digits, f"array({high_radix}, {low_radix})"),
        formatted_date,
    )
