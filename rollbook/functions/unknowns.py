"""Sentinels for unknown values in the warehouse: MISSING for codes and flags, -1 for keys."""

MISSING = "MISSING"
UNKNOWN_KEY = -1
FLAG_NUMBERS = {"Yes": 1, "No": 0, MISSING: -1}


def or_missing(code: str) -> str:
    """Return ``code``, or MISSING if it is null."""
    return f"coalesce({code}, '{MISSING}')"


def or_unknown(key: str) -> str:
    """Return ``key``, or the unknown member key if it is null."""
    return f"coalesce({key}, {UNKNOWN_KEY}L)"


def as_word(flag: str) -> str:
    """Convert a nullable boolean to Yes, No or MISSING."""
    return (
        f"CASE WHEN {flag} THEN 'Yes' WHEN NOT ({flag}) THEN 'No' ELSE '{MISSING}' END"
    )
