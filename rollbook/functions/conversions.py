"""Strict type conversions for exported text. Malformed values become null."""

from rollbook.functions.text import fully_matches

NULL_MARKER = "NULL"
INTEGER_PATTERN = "[0-9]{1,18}"

_DECIMAL_PATTERN = r"-?[0-9]+(?:\.[0-9]+)?"
_DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = r"(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](?:\.[0-9]{1,3})?"
_ISO_DATETIME_PATTERN = (
    r"[+-]?[0-9]{4,7}-[0-9]{2}-[0-9]{2}(?:[ T][0-9]{2}:[0-9]{2}(?::[0-9.]{2,12})?)?"
)
_WITH_ZONE = "yyyy-MM-dd HH:mm:ss.SSSSSSXXX"
_WITHOUT_ZONE = "yyyy-MM-dd HH:mm:ss.SSSSSS"
_DAYS_PATTERN = r" *[0-9]{1,7}(?:\.[0-9]{1,2})? *"


def to_text(text: str) -> str:
    """Trim surrounding spaces; the null marker and empty strings become null."""
    return f"nullif(trim(nullif({text}, '{NULL_MARKER}')), '')"


def to_whole_number(text: str) -> str:
    """Parse a 64-bit integer."""
    return f"try_cast({text} AS bigint)"


def to_year(text: str) -> str:
    """Parse a year of exactly four digits."""
    return f"IF({fully_matches(text, '[0-9]{4}')}, try_cast({text} AS int), NULL)"


def to_bit(text: str) -> str:
    """Parse a boolean from exactly ``1``, ``True``, ``0`` or ``False``."""
    return f"IF({text} IN ('1', 'True', '0', 'False'), {text} IN ('1', 'True'), NULL)"


def to_decimal(text: str, precision: int, scale: int) -> str:
    """Parse a plain decimal number, rounding half away from zero; null on overflow."""
    cast_expr = f"try_cast({text} AS decimal({precision}, {scale}))"
    return f"IF({fully_matches(text, _DECIMAL_PATTERN)}, {cast_expr}, NULL)"


def to_timestamp(text: str) -> str:
    """Parse a valid ``YYYY-MM-DD`` with optional ``HH:MM:SS`` and up to three fractional digits."""
    well_formed = fully_matches(text, f"{_DATE_PATTERN}(?: {_TIME_PATTERN})?")
    return f"IF({well_formed}, try_cast({text} AS timestamp_ntz), NULL)"


def to_date(text: str) -> str:
    """Parse a date from any format that ``to_timestamp`` accepts."""
    return f"date({to_timestamp(text)})"


def to_days(text: str) -> str:
    """Parse a duration in days with up to two decimal places; null input becomes zero."""
    digits = f"CASE WHEN {text} IS NULL THEN '0' WHEN {fully_matches(text, _DAYS_PATTERN)} THEN {text} END"
    return f"try_cast({digits} AS decimal(9, 2))"


def from_text(text: str, data_type: str) -> str:
    """Cast to any primitive Spark type. ``date`` and ``timestamp_ntz`` require full ISO format."""
    if data_type == "string":
        return text
    cast_expr = f"try_cast({text} AS {data_type})"
    requires_iso = data_type in ("date", "timestamp_ntz")
    return (
        f"IF({fully_matches(text, _ISO_DATETIME_PATTERN)}, {cast_expr}, NULL)"
        if requires_iso
        else cast_expr
    )


def as_text(value: str, data_type: str) -> str:
    """Serialize a value of any Spark type to a string that is unique within that type."""
    if "<" in data_type:
        formats = f"'timestampFormat', '{_WITH_ZONE}', 'timestampNTZFormat', '{_WITHOUT_ZONE}'"
        return f"to_json({value}, map({formats}))"
    if data_type == "timestamp":
        return f"date_format({value}, '{_WITH_ZONE}')"
    return f"hex({value})" if data_type == "binary" else f"string({value})"
