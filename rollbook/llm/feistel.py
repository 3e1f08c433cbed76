"""A keyed permutation of mixed-radix numbers, as a Spark SQL expression.

The digits at even and odd positions form the two halves of an alternating Feistel network. Each
round adds offsets to one half, digit by digit, derived from a SHA-256 hash of the key and the other
half. Subtracting them in reverse order inverts the cipher, so distinct inputs never collide.
"""

import hashlib
import unicodedata
from dataclasses import dataclass, field
from functools import cache

from rollbook.llm.rows import let

_ROUNDS = 10
# First and last letters of the non-ASCII ranges whose upper and lower cases have the same order.
_CASED_ALPHABETS = ("ÀÖ", "ØÞ", "àö", "øþ", "ΑΡ", "ΣΩ", "αρ", "σω", "АЯ", "ая")


@dataclass(frozen=True)
class FeistelCipher:
    """A permutation, or its inverse, determined by ``key`` for one ``domain`` of values."""

    key: str = field(repr=False)
    domain: str
    inverse: bool = False

    def permute(self, digits: str, radices: str) -> str:
        """Return SQL applying the cipher to ``digits``, integers each below its ``radices`` entry."""
        subkey = hashlib.sha256(f"{self.domain}|{self.key}".encode()).hexdigest()
        fixed_half = "filter(state, (place, i) -> i % 2 <> pass % 2)"
        seed = f"sha2(concat('{subkey}', pass, string(radices), string({fixed_half})), 256)"
        offset = "bigint(conv(left(sha2(concat(seed, i), 256), 15), 16, 10))"
        new_digit = (
            f"int(pmod(place {'-' if self.inverse else '+'} {offset}, radices[i]))"
        )
        next_state = (
            f"transform(state, (place, i) -> IF(i % 2 = pass % 2, {new_digit}, place))"
        )
        rounds = (
            f"sequence({_ROUNDS}, 1)" if self.inverse else f"sequence(1, {_ROUNDS})"
        )
        initial_state = f"CAST({digits} AS array<int>)"
        network = f"aggregate({rounds}, {initial_state}, (state, pass) -> {let('seed', seed, next_state)})"
        return let("radices", radices, network)

    def permute_characters(self, characters: str) -> str:
        """Return SQL applying the cipher to a string of letters and ASCII digits.

        Digits map to digits, and letters stay within their alphabet. For basic Latin, Greek and
        Cyrillic letters, case is preserved and does not otherwise affect the result.
        """
        letter_ranges = (
            f"from_json('{_get_non_ascii_letter_ranges()}', 'array<array<int>>')"
        )
        matching_range = f"get(filter({letter_ranges}, run -> code BETWEEN run[0] AND run[0] + run[1] - 1), 0)"
        alphabet = f"""CASE WHEN code < 65 THEN array(48, 10) WHEN code < 97 THEN array(65, 26)
            WHEN code < 128 THEN array(97, 26) ELSE coalesce({matching_range}, array(code, 1)) END"""
        permuted = self.permute(
            "zip_with(codes, alphabets, (code, alphabet) -> code - alphabet[0])",
            "transform(alphabets, alphabet -> alphabet[1])",
        )
        output_char = "decode(unhex(lpad(hex(alphabet[0] + place), 8, '0')), 'UTF-32')"
        output_text = f"array_join(zip_with(alphabets, {permuted}, (alphabet, place) -> {output_char}), '')"
        with_alphabets = let(
            "alphabets", f"transform(codes, code -> {alphabet})", output_text
        )
        return let(
            "codes",
            f"transform(split({characters}, ''), c -> ascii(c))",
            with_alphabets,
        )


@cache
def _get_non_ascii_letter_ranges() -> list[list[int]]:
    """Return the first code point and length of each contiguous range of non-ASCII letters.

    Uses Python's frozen Unicode 3.2 database, so pseudonyms stay stable across upgrades.
    """
    boundaries = {
        bound
        for first, last in _CASED_ALPHABETS
        for bound in (ord(first), ord(last) + 1)
    }
    ranges = []
    for code in range(0x80, 0x30000):
        if (
            unicodedata.ucd_3_2_0.category(chr(code)).startswith("L")
            and chr(code).isalpha()
        ):
            if ranges and sum(ranges[-1]) == code and code not in boundaries:
                ranges[-1][1] += 1
            else:
                ranges.append([code, 1])
    return ranges
