"""Byte-level BPE encoding with a Hugging Face ``tokenizers`` file."""

import json
import os
import sys
from collections.abc import Iterator
from itertools import batched
from pathlib import Path

import numpy as np
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from rollbook.llm.segments import SegmentEncoder

_UNSURE, _NO_SPACE, _LETTER, _NEVER = range(4)
_SPACES, _PUNCTUATION = " \n", ".,;:!?#$%&*()"


class ByteBpeEncoder(SegmentEncoder):
    """Encoder whose ids exactly match ``Tokenizer.encode(text, add_special_tokens=False)``.

    The byte-level pre-tokenizer always splits before a run of spaces, and between a letter and
    punctuation. Texts are split at those boundaries, so each distinct word is tokenized only once.
    Any other kind of tokenizer receives whole texts.
    """

    def __init__(self, spark: SparkSession, tokenizer_file: str) -> None:
        super().__init__(spark)
        tokenizer_json = Path(tokenizer_file).read_text("utf-8")
        self._definition = spark.sparkContext.broadcast(tokenizer_json)
        self._endings = _build_last_char_class_table()
        self._needed_before = np.full(256, _NEVER, np.uint8)
        if _supports_word_splitting(json.loads(tokenizer_json)):
            self._needed_before[list(_SPACES.encode())] = _NO_SPACE
            self._needed_before[list(_PUNCTUATION.encode())] = _LETTER

    def cuts(self, data: np.ndarray) -> np.ndarray:
        offsets = 2 + np.flatnonzero(self._needed_before[data[2:]] != _NEVER)
        prev_char_classes = self._endings[data[offsets - 2], data[offsets - 1]]
        return offsets[prev_char_classes >= self._needed_before[data[offsets]]]

    def encode_segments(self, segments: list[str]) -> Iterator[list[int]]:
        for batch in batched(segments, 1000):
            for encoding in self._library().encode_batch_fast(
                batch, add_special_tokens=False
            ):
                yield encoding.ids

    def _library(self) -> Tokenizer:
        """Return the worker's shared tokenizer, reused because every instance leaks its cache."""
        worker_cache = self._remembered.value
        if "library" not in worker_cache:
            # Spark already runs a task on every core.
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            worker_cache["library"] = tokenizer = Tokenizer.from_str(
                self._definition.value
            )
            tokenizer.no_truncation()
            tokenizer.no_padding()
        return worker_cache["library"]


def _supports_word_splitting(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    boundary_conflicts = (
        token["lstrip"]
        or token["rstrip"]
        or token["single_word"]
        or set(token["content"]) & set(_SPACES + _PUNCTUATION)
        for token in config["added_tokens"]
    )
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(boundary_conflicts)
    )


def _build_last_char_class_table() -> np.ndarray:
    """Build a lookup table from the last two bytes of UTF-8 text to its last character's class."""
    table = np.full((256, 256), _NO_SPACE, np.uint8)
    short_letters = filter(str.isalpha, map(chr, range(0x800)))
    spaces = filter(str.isspace, map(chr, range(sys.maxunicode)))
    for char_class, characters in ((_LETTER, short_letters), (_UNSURE, spaces)):
        for character in characters:
            table[(..., *character.encode()[-2:])] = char_class
    return table
