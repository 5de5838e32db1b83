"""Converts texts to templates by replacing numbers, names and units with typed placeholders."""

from __future__ import annotations

from enum import IntEnum
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fleetlake.llm.arrays import factorize, mix64, find_sorted_indices
from fleetlake.llm.texts import Spans, Texts


class TokenType(IntEnum):
    """The type of a token. Every type except ``NONE`` is replaced by a placeholder."""

    NONE = 0
    NUMBER = 1
    NAME = 2
    UNIT = 3


NUMBER_WORDS = """zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen
    seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion
    dozen""".split()
# Units of length, mass, volume, time and money. Each also matches with a plural "s" suffix.
UNIT_WORDS = """millimeter centimeter meter kilometer millimetre centimetre metre kilometre inch inches foot feet yard
    mile mm cm km ft mph milligram gram kilogram ton tonne ounce pound mg kg oz lb milliliter liter millilitre litre
    gallon pint quart cup ml second minute hour day week month year dollar cent euro yen rupee percent degree""".split()
# Common sentence openers that should not be classified as names when capitalized.
FUNCTION_WORDS = """a after all an and are as at before but by calculate can did do does each every find for from he her
    his how i if in is it its of on or she since so suppose that the their then there these they this those to was we
    were what when where which while who why with you your""".split()

_IS_TOKEN_BYTE = np.array([byte >= 0x80 or chr(byte).isalnum() for byte in range(256)])
_PLACEHOLDER_HASHES = mix64(np.array(list(TokenType)))


def _hash_words(words: pa.Array) -> np.ndarray:
    texts = Texts.of(words)
    return texts.hashes(
        Spans(texts.bounds[:-1], np.diff(texts.bounds), np.arange(len(texts) + 1))
    )


@cache
def _build_word_type_lookup() -> tuple[np.ndarray, np.ndarray]:
    word_types = (
        dict.fromkeys(FUNCTION_WORDS, TokenType.NONE)
        | dict.fromkeys(NUMBER_WORDS, TokenType.NUMBER)
        | {unit + suffix: TokenType.UNIT for unit in UNIT_WORDS for suffix in ("", "s")}
    )
    hashes = _hash_words(pa.array(list(word_types)))
    return (
        np.sort(hashes),
        np.array(list(word_types.values()), np.int8)[np.argsort(hashes)],
    )


def _find_token_spans(texts: Texts) -> Spans:
    """Find alphanumeric token spans. A period or comma between two digits is treated as part of the number."""
    data = texts.data
    token_mask = _IS_TOKEN_BYTE[data] & ~texts.wide_punctuation()
    digit_indices = np.flatnonzero(data[:-2] - ord("0") < 10)
    token_mask[
        digit_indices[
            np.isin(data[digit_indices + 1], list(b".,"))
            & (data[digit_indices + 2] - ord("0") < 10)
        ]
        + 1
    ] = True
    return texts.runs(token_mask)


class Tokens(NamedTuple):
    """Tokenized texts, stored as ragged arrays of lowercase token hashes and token types."""

    values: np.ndarray
    slots: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> Tokens:
        """Tokenize a column. Outside the word lists, a leading digit marks a number and a leading capital a name."""
        texts = Texts.of(column)
        spans = _find_token_spans(texts)
        unique_hashes, codes = factorize(texts.hashes(spans))
        # Classify each distinct token once. Its first occurrence is where its code exceeds all previous codes.
        first_indices = np.searchsorted(
            np.maximum.accumulate(codes),
            np.arange(len(unique_hashes), dtype=codes.dtype),
        )
        unique_tokens = texts.extract(
            Spans(spans.starts[first_indices], spans.sizes[first_indices], spans.bounds)
        ).view(pa.large_string())
        lowercase_hashes = _hash_words(pc.utf8_lower(unique_tokens))
        is_capitalized = pc.utf8_is_upper(
            pc.utf8_slice_codeunits(unique_tokens, 0, 1)
        ).to_numpy(zero_copy_only=False)
        is_number = texts.data[spans.starts[first_indices]] - ord("0") < 10
        lookup_hashes, lookup_types = _build_word_type_lookup()
        lookup_indices = find_sorted_indices(lookup_hashes, lowercase_hashes)
        token_types = np.select(
            [lookup_indices >= 0, is_number, is_capitalized],
            [lookup_types[lookup_indices], TokenType.NUMBER, TokenType.NAME],
            TokenType.NONE,
        )
        return cls(
            lowercase_hashes.take(codes),
            token_types.astype(np.int8).take(codes),
            spans.bounds,
        )

    def template(self) -> np.ndarray:
        """Return the token hashes with each number, name and unit replaced by its placeholder hash."""
        return np.where(self.slots, _PLACEHOLDER_HASHES.take(self.slots), self.values)
