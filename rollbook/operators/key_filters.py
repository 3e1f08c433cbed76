"""Prune rows that no event references before they are shuffled.

Few students have a disciplinary action or an award, but enriching those events would sort every
student's statuses, spells and versions. A Bloom filter on the event keys removes unrelated rows
right after the scan. Each key sets a few bits in one 64-bit word, so the filter is a small table.

A full school year has too many students for this, but very few of them need history from earlier
years. A ``Horizon`` prunes history by date and needs a key filter only for those exceptions.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.operators.frames import project, union_by_name, aggregate_by
from rollbook.session import estimate_input_bytes

# Maximum number of words in the Bloom filter, regardless of input size.
_WORDS = 2**21
# At this many keys, the false positive rate is about 1 in 30.
MAX_KEYS = 8 * _WORDS
_BITS_PER_KEY = 4


class KeyFilter:
    """A Bloom filter over the ``key`` values in ``events``, including null.

    Above ``max_keys`` distinct values, or when broadcasts are disabled, it falls back to joining on
    key hashes. That costs one shuffle but still keeps pruned rows out of all later shuffles.
    """

    def __init__(self, events: DataFrame, key: str, max_keys: int = MAX_KEYS) -> None:
        hashes_df = project(events, _hash=f"xxhash64({key})")
        self.is_broadcast = _allows_broadcasts(events) and _has_at_most(
            hashes_df, max_keys
        )
        if self.is_broadcast:
            bitmasks_df = project(hashes_df, _word=_word("_hash"), _bits=_bits("_hash"))
            self._marks = F.broadcast(
                aggregate_by(bitmasks_df, ["_word"], _bits="bit_or(_bits)")
            )
        else:
            self._marks = hashes_df.distinct().hint("merge")

    def prune(self, rows: DataFrame, key: str) -> DataFrame:
        """Keep the ``rows`` whose ``key`` may appear in the events.

        False positives are possible, so an exact join must follow. The key must have the same data
        type as in the events.
        """
        return rows.join(self._marks, self._matches(key), "left_semi")

    def prune_where(self, rows: DataFrame, key: str, condition: str) -> DataFrame:
        """Prune only the rows that satisfy ``condition``. Other rows pass through unshuffled."""
        is_exempt = f"({condition}) IS NOT TRUE"
        if not self.is_broadcast:
            return union_by_name(
                [rows.filter(is_exempt), self.prune(rows.filter(condition), key)]
            )
        joined_df = rows.join(self._marks, self._matches(key), "left")
        return joined_df.filter(f"{is_exempt} OR _word IS NOT NULL").drop(
            "_word", "_bits"
        )

    def _matches(self, key: str) -> Column:
        key_hash = f"xxhash64({key})"
        in_filter = f"_word = {_word(key_hash)} AND ({_bits(key_hash)}) & ~_bits = 0"
        return F.expr(in_filter if self.is_broadcast else f"_hash = {key_hash}")


class Horizon(NamedTuple):
    """A history cutoff date (``first_day``) and a filter of keys with earlier events (``strays``)."""

    first_day: str
    strays: KeyFilter

    @classmethod
    def of(cls, events: DataFrame, key: str, day: str, first_day: str) -> "Horizon":
        """Build a horizon. Any ``first_day`` is correct, but fewer earlier events prune more."""
        return cls(first_day, KeyFilter(events.filter(f"{day} < {first_day}"), key))

    def prune(self, history_df: DataFrame, key: str, last_day: str) -> DataFrame:
        """Drop rows whose ``last_day`` precedes the cutoff, except for keys in ``strays``."""
        return self.strays.prune_where(
            history_df, key, f"{last_day} < {self.first_day}"
        )


def _word(digest: str) -> str:
    return f"pmod({digest}, {_WORDS})"


def _bits(digest: str) -> str:
    """Return SQL for a key's bitmask.

    A shift uses only the low six bits of its distance, so each six-bit slice selects one bit.
    """
    shifts = (f"int(shiftright({digest}, {32 + 6 * i}))" for i in range(_BITS_PER_KEY))
    return " | ".join(f"shiftleft(1L, {shift})" for shift in shifts)


def _allows_broadcasts(rows: DataFrame) -> bool:
    return not rows.sparkSession.conf.get(
        "spark.sql.autoBroadcastJoinThreshold"
    ).startswith("-")


def _has_at_most(hashes_df: DataFrame, count: int) -> bool:
    """Return whether the approximate number of distinct hashes is at most ``count``.

    Skips the scan if the input files total no more than ``count`` bytes.
    """
    if 0 < estimate_input_bytes(hashes_df) <= count:
        return True
    return (
        aggregate_by(hashes_df, [], keys="approx_count_distinct(_hash)").first().keys
        <= count
    )
