"""Hot key detection and date bucketing for skewed point-in-time joins.

Most students and schools have only a few periods, which are cheap to scan, but a placeholder id may
have thousands. For these hot keys only, a 32-day bucket is added to the join key. This distributes
their rows across tasks and compares each row only with the periods in its own bucket.
"""

from collections.abc import Iterable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from rollbook.functions.dates import FIRST_DATE, LAST_DATE
from rollbook.operators.frames import with_columns, project, aggregate_by
from rollbook.session import estimate_input_bytes

FEW_PERIODS = 64
BUCKET_DAYS = 32
MAX_LISTED_KEYS = 10_000

# Up to this input size, counting in a single task is faster than starting a second stage.
_SINGLE_TASK_BYTES = 2**20


class Crowd(NamedTuple):
    """Hashes of the keys with the most periods; ``is_complete`` means no hot key was omitted."""

    hashes: tuple[int, ...] = ()
    is_complete: bool = True

    @classmethod
    def among(cls, spans: DataFrame, keys: Iterable[str]) -> "Crowd":
        """Find keys with more than ``FEW_PERIODS`` rows. Only hashes and counts are shuffled."""
        keys = list(keys)
        hashes_df = project(
            spans.filter(f"{keys[0]} IS NOT NULL"), digest=_key_hash_sql(keys)
        )
        if 0 < estimate_input_bytes(hashes_df) <= _SINGLE_TASK_BYTES:
            hashes_df = hashes_df.coalesce(1)
        counts_df = aggregate_by(hashes_df, ["digest"], rank="-count(*)").filter(
            f"-rank > {FEW_PERIODS}"
        )
        top_rows = counts_df.orderBy("rank", "digest").take(MAX_LISTED_KEYS + 1)
        hot_key_hashes = tuple(row.digest for row in top_rows[:MAX_LISTED_KEYS])
        return cls(hot_key_hashes, is_complete=len(top_rows) == len(hot_key_hashes))

    def includes(self, keys: Iterable[str]) -> str:
        """Return a SQL predicate that checks whether the key expressions match a listed hot key."""
        hash_literals = ", ".join(f"{key_hash}L" for key_hash in self.hashes)
        return (
            f"({_key_hash_sql(keys)} IN ({hash_literals}))"
            if hash_literals
            else "false"
        )

    def spread(self, segments_df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Explode each segment of a listed hot key into one row per ``_bucket`` it overlaps."""
        if not self.hashes:
            return segments_df
        buckets = f"sequence({self._bucket(keys, 'first_day')}, {self._bucket(keys, 'last_day')})"
        return with_columns(
            segments_df.filter("first_day <= last_day"), _bucket=f"explode({buckets})"
        )

    def probes(self, keys: Mapping[str, str], day: str) -> Mapping[str, str]:
        """Return the join keys for ``spread`` output, adding the bucket of ``day`` if needed."""
        return (
            {**keys, "_bucket": self._bucket(keys.values(), day)}
            if self.hashes
            else keys
        )

    def _bucket(self, keys: Iterable[str], day: str) -> str:
        """Return SQL for the bucket of ``day``, clamped to the calendar to bound open periods."""
        clamped_day = f"least(greatest({day}, {FIRST_DATE}), {LAST_DATE})"
        return (
            f"IF({self.includes(keys)}, unix_date({clamped_day}) div {BUCKET_DAYS}, 0)"
        )


def _key_hash_sql(keys: Iterable[str]) -> str:
    return f"xxhash64({', '.join(keys)})"
