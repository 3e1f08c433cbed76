"""String matching that ignores case and trailing spaces, which vary across source systems."""

from collections.abc import Mapping

from rollbook.functions.literals import Value, literal, literals


def clean_code(text: str) -> str:
    """Normalize a code for comparison. An empty string remains distinct from null."""
    return f"upper(rtrim({text}))"


def clean_id(text: str) -> str:
    """Normalize an id or a name for comparison; blank becomes null."""
    return f"nullif({clean_code(text)}, '')"


def match_key(*texts: str) -> str:
    """Build a composite key that is equal exactly when all ``texts`` match, including blanks.

    The parts are uppercased, so none can contain the lowercase separator.
    """
    parts = ", ".join(f"coalesce({clean_code(text)}, '')" for text in texts)
    return f"concat_ws('x', {parts})"


def is_one_of(text: str, *codes: str) -> str:
    """Check whether ``text`` matches any of ``codes``."""
    return f"({clean_code(text)} IN ({literals(code.upper() for code in codes)}))"


def starts_with(text: str, prefix: str) -> str:
    """Check whether ``text`` starts with ``prefix``, ignoring case."""
    return f"startswith(upper({text}), {literal(prefix.upper())})"


def contains(text: str, substring: str) -> str:
    """Check whether ``text`` contains ``substring``, ignoring case."""
    return f"contains(upper({text}), {literal(substring.upper())})"


def fully_matches(text: str, pattern: str) -> str:
    """Check whether the regex matches all of ``text``, including any trailing newline."""
    anchored = literal(rf"\A(?:{pattern})\z")
    return f"({text} RLIKE {anchored})"


def decode(code: str, labels: Mapping[str, Value], default: Value = None) -> str:
    """Map ``code`` to its label, or to ``default`` if it has none."""
    cases = " ".join(
        f"WHEN {literal(key.upper())} THEN {literal(label)}"
        for key, label in labels.items()
    )
    return f"CASE {clean_code(code)} {cases} ELSE {literal(default)} END"
