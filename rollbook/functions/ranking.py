"""Rank candidate rows by latest start date, breaking ties by lowest row id."""

_NULL_DATE_RANK = 2**31 - 1


def latest(start: str, row_id: str, /, **payload: str) -> str:
    """Build a ranking struct that sorts the latest row first and includes ``payload`` fields.

    Null start dates sort last. Selecting a row is a plain ``min``, so Spark can partially
    aggregate within each partition before the shuffle.
    """
    return _build_rank_struct(
        f"coalesce(-unix_date({start}), {_NULL_DATE_RANK})", row_id, payload
    )


def earliest(start: str, row_id: str, /, **payload: str) -> str:
    """Like ``latest``, but the earliest start date sorts first."""
    return _build_rank_struct(
        f"coalesce(unix_date({start}), {_NULL_DATE_RANK})", row_id, payload
    )


def best_entry(entries: str, predicate: str) -> str:
    """Return the matching array element with the latest ``start_date``, or null if none match.

    Ties are broken by lowest index. ``predicate`` may refer to the element as ``entry`` and to its
    index as ``place``.
    """
    candidate = (
        f"IF({predicate}, {latest('entry.start_date', 'place', entry='entry')}, NULL)"
    )
    return f"array_min(transform({entries}, (entry, place) -> {candidate})).entry"


def _build_rank_struct(rank: str, row_id: str, payload: dict[str, str]) -> str:
    fields = {"rank": rank, "row_id": row_id, **payload}
    pairs = ", ".join(f"'{name}', {value}" for name, value in fields.items())
    return f"named_struct({pairs})"
