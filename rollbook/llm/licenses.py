"""Detection of short license notices, with fuzzy matching for misspellings.

A notice that allows k edits is split into k + 1 seeds, at least one of which must match exactly. A
single Aho-Corasick pass finds all seeds, and the expensive fuzzy match runs only in the few windows
around them. The scan is map-only and needs no shuffle.
"""

import string
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import accumulate, pairwise
from typing import NamedTuple

import ahocorasick
import regex
from pyspark.sql import DataFrame

from rollbook.llm.batches import add_columns
from rollbook.llm.rows import TEXT_SQL


class Notice(NamedTuple):
    """A phrase that indicates a license, and the maximum edit distance allowed for a match.

    A ``misspelled`` notice matches only whole-word spans that have the same word count as the
    phrase and do not contain the exact phrase. This prevents false positives for short names, as in
    "submit license". Words of up to three letters must match exactly, since a single edit turns
    them into different words, as in "pit license".
    """

    label: str
    phrase: str
    max_edits: int = 0
    misspelled: bool = False


LICENSE_NAMES = (
    Notice("mit", "mit license"),
    Notice("apache", "apache license"),
    Notice("gpl", "general public license"),
)
# Phrases from the license texts and their standard headers.
NOTICES = (
    *LICENSE_NAMES,
    Notice("mit", "mit license", 1, misspelled=True),
    Notice("apache", "apache license", 1, misspelled=True),
    Notice("gpl", "general public license", 2, misspelled=True),
    Notice("mit", "under the mit license", 1),
    Notice("mit", "permission is hereby granted, free of charge", 4),
    Notice("apache", "apache license, version 2.0", 2),
    Notice("apache", "under the apache license", 2),
    Notice("gpl", "gnu general public license", 2),
    Notice("lgpl", "gnu lesser general public license", 2),
    Notice("agpl", "gnu affero general public license", 2),
    Notice("mpl", "mozilla public license", 2),
    Notice("bsd", "redistribution and use in source and binary forms", 4),
    Notice("cc-by", "creative commons attribution", 2),
    Notice("cc-by", "cc by 4.0"),
    Notice("cc-by-sa", "cc by-sa"),
    Notice("cc-by-nc", "cc by-nc"),
    Notice("cc-by-nd", "cc by-nd"),
    Notice("cc-by-nc", "attribution-noncommercial", 2),
    Notice("cc-by-sa", "attribution-sharealike", 2),
    Notice("public-domain", "cc0 1.0"),
    Notice("public-domain", "released into the public domain", 3),
    Notice("proprietary", "all rights reserved", 1),
)

_SHORT_WORD_LENGTH = 3
_WORD_PATTERN = regex.compile(r"[0-9A-Za-z\x80-\U0010ffff]+")
_SEPARATORS = bytes(code for code in range(128) if not chr(code).isalnum())
_NORMALIZATION_TABLE = bytes.maketrans(
    string.ascii_uppercase.encode() + _SEPARATORS,
    string.ascii_lowercase.encode() + b" " * len(_SEPARATORS),
)
_SCHEMA = """n_words long, notices array<struct<
    label: string, phrase: string, edits: int, similarity: double,
    first_word: long, start: long, end: long>>"""


def scan_licenses(docs: DataFrame, notices: Sequence[Notice] = NOTICES) -> DataFrame:
    """Add ``n_words`` and the ``notices`` found in each text, ordered by position.

    Texts and phrases are normalized to words separated by single spaces, with A-Z lowercased. Any
    non-alphanumeric ASCII character is a word separator. Each match reports the minimum ``edits``
    at its position, a ``similarity`` from 0 to 1, the 0-based index of its ``first_word``, and its
    span ``text[start:end]`` in code points, expanded to word boundaries.

    Each row is scanned independently and in full, so duplicate rows and null or duplicate ids pass
    through, and empty input returns no rows. A null or empty text has no words and no notices.
    Other columns are preserved, but existing ``n_words`` and ``notices`` columns are overwritten.
    """
    finder = NoticeFinder(notices)
    return add_columns(
        docs, TEXT_SQL, lambda texts: list(map(finder.scan, texts.to_pylist())), _SCHEMA
    )


class NoticeFinder:
    """Matches notices by exact seed lookup followed by fuzzy regex verification."""

    def __init__(self, notices: Sequence[Notice]) -> None:
        if not notices:
            raise ValueError("At least one notice is needed.")
        self.needles = {
            notice: _normalize_and_pad_words(notice.phrase) for notice in notices
        }
        self.patterns = {}
        seeds = defaultdict(list)
        for notice, needle in self.needles.items():
            if not 0 <= notice.max_edits < len(needle.replace(" ", "")) / 2:
                raise ValueError(
                    f"{notice.phrase!r} cannot allow {notice.max_edits} edits."
                )
            n_seeds = notice.max_edits + 1
            for start, end in pairwise(
                len(needle) * i // n_seeds for i in range(n_seeds + 1)
            ):
                seeds[needle[start:end]].append((notice, start))
            self.patterns[notice] = [
                regex.compile(f"(?:{regex.escape(needle)}){{e<={edits}}}")
                for edits in range(n_seeds)
            ]
        self.seeds = list(seeds.items())
        self.automaton = ahocorasick.Automaton()
        for seed_index, seed in enumerate(seeds):
            self.automaton.add_word(seed, seed_index)
        self.automaton.make_automaton()

    def scan(self, text: str) -> dict:
        """Return the word count of ``text`` and the notices found in it."""
        haystack = _normalize_and_pad_words(text)
        candidate_starts = defaultdict(set)
        for last_pos, seed_index in self.automaton.iter(haystack):
            seed, notice_offsets = self.seeds[seed_index]
            for notice, offset in notice_offsets:
                candidate_starts[notice].add(last_pos + 1 - len(seed) - offset)
        matches = []
        for notice, starts in candidate_starts.items():
            verify = self._verify_misspelled if notice.misspelled else self._verify
            matches += verify(haystack, notice, sorted(starts))
        notices = list(self._locate(text, sorted(matches))) if matches else []
        return {"n_words": haystack.count(" ") - 1, "notices": notices}

    def _verify(
        self, haystack: str, notice: Notice, starts: list[int]
    ) -> Iterator[tuple]:
        """Yield matches near the candidate start offsets. No two matches share a word."""
        prev_end = 0
        for start in starts:
            window_start = max(start - notice.max_edits, prev_end)
            window = haystack[
                window_start : start + len(self.needles[notice]) + notice.max_edits
            ]
            for edits, pattern in enumerate(self.patterns[notice]):
                if match := pattern.search(window):
                    first_pos = window_start + match.start() + match[0].startswith(" ")
                    prev_end = window_start + match.end() - match[0].endswith(" ")
                    yield first_pos, prev_end - 1, notice, edits
                    break

    def _verify_misspelled(
        self, haystack: str, notice: Notice, starts: list[int]
    ) -> Iterator[tuple]:
        """Yield whole-word spans near ``starts`` that are misspellings of the notice."""
        needle = self.needles[notice]
        max_edits = notice.max_edits
        word_patterns = (
            word if len(word) <= _SHORT_WORD_LENGTH else "[^ ]+"
            for word in needle.split()
        )
        span_pattern = regex.compile(f" {' '.join(word_patterns)} ")
        positions = {
            pos
            for start in starts
            for pos in range(max(start - max_edits, 0), start + max_edits + 1)
        }
        for position in positions:
            match = span_pattern.match(
                haystack, position, position + len(needle) + max_edits
            )
            if match and needle.strip(" ") not in match[0]:
                for edits, pattern in enumerate(self.patterns[notice]):
                    if pattern.fullmatch(match[0]):
                        yield position + 1, match.end() - 2, notice, edits
                        break

    def _locate(self, text: str, matches: list[tuple]) -> Iterator[dict]:
        """Map match offsets in the normalized text back to offsets in the original ``text``."""
        spans = [word.span() for word in _WORD_PATTERN.finditer(text)]
        word_starts = list(
            accumulate((end - start + 1 for start, end in spans), initial=1)
        )
        for first_pos, last_pos, notice, edits in matches:
            first_word, last_word = (
                bisect_right(word_starts, pos) - 1 for pos in (first_pos, last_pos)
            )
            yield {
                "label": notice.label,
                "phrase": notice.phrase,
                "edits": edits,
                "similarity": 1 - edits / len(self.needles[notice]),
                "first_word": first_word,
                "start": spans[first_word][0],
                "end": spans[last_word][1],
            }


def _normalize_and_pad_words(text: str) -> str:
    """Normalize words and surround each with spaces, so exact matches respect word boundaries."""
    return b" ".join(
        [b"", *text.encode().translate(_NORMALIZATION_TABLE).split(), b""]
    ).decode()
