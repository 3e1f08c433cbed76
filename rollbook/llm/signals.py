"""Text metrics used by quality rules and weak labelling functions."""

import re
import string
import zlib
from collections import Counter
from functools import cached_property
from operator import eq

_SYMBOLS = b"#*$%&|<>"
_WINDOW_WORDS = 5

# The most common function words in English, German, French and Spanish.
_STOP_WORDS = frozenset("""the of and to a in is that it for with as was on be have
    der die das und den von zu mit ist des nicht ein
    de la le et les un une du en que est pour
    el y los del las se por con para""".encode().split())

# Word shapes map uppercase letters to A, digits to 0, and lowercase letters or non-ASCII bytes to a.
_WORD_SHAPE_TABLE = bytes.maketrans(
    (string.ascii_uppercase + string.digits + string.ascii_lowercase).encode()
    + bytes(range(128, 256)),
    b"A" * 26 + b"0" * 10 + b"a" * (26 + 128),
)
_PLAIN_SHAPE = re.compile(rb"""["'(]?[Aa]a*(?:['-][Aa]a*)*["')]?[.,;:!?]?["')]?""")


class TextSignals:
    """Quality metrics for a single text, computed lazily and cached.

    Words are split on ASCII whitespace. The ``*_share`` metrics are 0 for a text without words.
    """

    def __init__(self, text: str) -> None:
        self.n_chars = len(text)
        self.data = text.encode()

    @cached_property
    def words(self) -> list[bytes]:
        return self.data.split()

    @cached_property
    def n_words(self) -> int:
        return len(self.words)

    @cached_property
    def word_chars(self) -> int:
        """The total number of code points in words."""
        return self.n_chars - len(self.data) + sum(map(len, self.words))

    @cached_property
    def n_symbols(self) -> int:
        """The number of symbol characters typical of markup and spam."""
        return len(self.data) - len(self.data.translate(None, _SYMBOLS))

    @cached_property
    def lines(self) -> list[bytes]:
        """The non-blank lines."""
        return [line for line in self.data.split(b"\n") if line.strip()]

    @cached_property
    def n_dup_lines(self) -> int:
        """The number of lines that duplicate an earlier line."""
        return len(self.lines) - len(set(self.lines))

    @cached_property
    def n_repeat_words(self) -> int:
        """The number of words covered by a 5-gram that occurs more than once."""
        ngrams = list(zip(*(self.words[offset:] for offset in range(_WINDOW_WORDS))))
        if len(set(ngrams)) == len(ngrams):
            return 0
        counts, n_covered, end = Counter(ngrams), 0, 0
        for start, ngram in enumerate(ngrams):
            if counts[ngram] > 1:
                n_covered += start + _WINDOW_WORDS - max(start, end)
                end = start + _WINDOW_WORDS
        return n_covered

    @cached_property
    def word_counts(self) -> Counter:
        return Counter(self.words)

    @cached_property
    def shape_counts(self) -> Counter:
        return Counter(self.data.translate(_WORD_SHAPE_TABLE).split())

    @cached_property
    def capital_share(self) -> float:
        """The fraction of words with at least two uppercase letters and fewer lowercase ones."""
        return self._shape_share(
            lambda shape: shape.count(b"A") > max(shape.count(b"a"), 1)
        )

    @cached_property
    def letterless_share(self) -> float:
        return self._shape_share(lambda shape: b"a" not in shape.lower())

    @cached_property
    def plain_share(self) -> float:
        """The fraction of words shaped like ordinary prose, allowing for common punctuation."""
        return self._shape_share(_PLAIN_SHAPE.fullmatch)

    @cached_property
    def punctuation_share(self) -> float:
        """The number of ASCII punctuation marks per word."""
        stripped = self.data.translate(None, string.punctuation.encode())
        return self.per_word(len(self.data) - len(stripped))

    @cached_property
    def stop_word_share(self) -> float:
        return self.per_word(sum(map(_STOP_WORDS.__contains__, self.words)))

    @cached_property
    def stutter_share(self) -> float:
        """The fraction of words that repeat the previous word."""
        return self.per_word(sum(map(eq, self.words, self.words[1:])))

    @cached_property
    def repeated_pair_share(self) -> float:
        """The fraction of words that end a bigram seen earlier in the text."""
        return self.per_word(
            max(self.n_words - 1, 0) - len(set(zip(self.words, self.words[1:])))
        )

    @cached_property
    def compression_ratio(self) -> float:
        return len(self.data) / len(zlib.compress(self.data, 1))

    def per_word(self, count: int) -> float:
        """Divide ``count`` by the number of words, or by 1 if there are none."""
        return count / max(self.n_words, 1)

    def _shape_share(self, predicate) -> float:
        return self.per_word(
            sum(n for shape, n in self.shape_counts.items() if predicate(shape))
        )
