"""Render Python values as Spark SQL literals. Use for every external value in an expression."""

from collections.abc import Iterable
from datetime import date

Value = str | int | float | bool | date | None


def literal(value: Value) -> str:
    """Return the SQL literal for ``value``, escaping strings."""
    if value is None:
        return "NULL"
    if isinstance(value, date):
        return f"DATE'{value.isoformat()}'"
    if isinstance(value, str):
        # Spark applies variable substitution to "${name}", even inside quotes.
        escaped = value.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{")
        return f"'{escaped}'"
    return repr(value)


def literals(values: Iterable[Value]) -> str:
    """Return a comma-separated list of literals for ``IN (...)`` or ``array(...)``."""
    return ", ".join(literal(value) for value in values)


def quote_identifier(name: str) -> str:
    """Quote a column name with backticks so that it can contain any character."""
    return "`" + name.replace("`", "``") + "`"
