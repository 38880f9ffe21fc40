"""Batch tokenization of text using a vocabulary file from the ``tokenizers`` library."""

import json
import os
import re
import struct
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.models import Model

from tallyweave.llm.batches import (
    to_binary_array,
    flatten_to_bytes,
    unicode_category_mask,
)

# The dtype used to serialize token ids as bytes.
ID_TYPE = np.dtype("<u4")

_MAX_CACHE_ENTRIES = 750_000
_MAX_CACHED_PIECE_LENGTH = 48

# Letters from the Latin and Cyrillic blocks, whose normalization does not depend on adjacent letters.
_PLAIN_LETTERS = "".join(
    filter(str.isalpha, map(chr, [*range(0x250), *range(0x400, 0x480)]))
)

_WHITESPACE = b" \t\n\r"
_PUNCTUATION = b".,;:!?"

# Tokenizer steps that never look ahead from a visible character to whitespace, or from a letter to punctuation.
# The regex is the standard one for vocabularies with end-of-word markers.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_SPLITTERS = [
    {"type": "ByteLevel", "use_regex": True, "add_prefix_space": False},
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
]
_LOCAL_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
]
_BYTE_MAPPERS = [{"type": "ByteLevel", "add_prefix_space": False}]


@dataclass(frozen=True)
class Vocabulary:
    """A serialized tokenizer definition to send to executors, and the id appended to the end of every document."""

    definition: str
    end_id: int

    @classmethod
    def load(cls, file: str | os.PathLike, end_id: int) -> "Vocabulary":
        """Load a local JSON file. Relative paths are resolved against ``TOKENIZER_DIR`` if it is set."""
        return cls(
            Path(os.environ.get("TOKENIZER_DIR", ""), file).read_text(encoding="utf-8"),
            end_id,
        )

    def id_bits(self) -> int:
        """Return the number of bits needed to represent the largest token id."""
        return max(
            1, self.end_id, *Tokenizer.from_str(self.definition).get_vocab().values()
        ).bit_length()


class Encoder:
    """Per-task text encoder that produces the same ids as ``encode(text, add_special_tokens=False)``.

    Most words in a corpus are repeats. If the tokenizer is known to process words independently, texts are split
    at word boundaries and only uncached pieces are tokenized, which is several times faster. Uncached words made
    of plain letters need no pre-tokenization and are passed directly to the tokenizer's model.
    """

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._remembered: dict[bytes, bytes] = {}

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._vocabulary.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _model(self) -> Model:
        return self._tokenizer.model

    @cached_property
    def cuts_between_words(self) -> bool:
        pre_tokenizers = _get_component_steps(
            self._tokenizer.pre_tokenizer, "pretokenizers"
        )
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        return (
            _all_steps_supported(
                _get_component_steps(self._tokenizer.normalizer, "normalizers"),
                _LOCAL_NORMALIZERS,
            )
            and _all_steps_supported(pre_tokenizers[:1] or [{}], _WORD_SPLITTERS)
            and _all_steps_supported(pre_tokenizers[1:], _BYTE_MAPPERS)
            and all(
                re.fullmatch(r"[<\[][\w|/]+[>\]]", token.content)
                for token in added_tokens
            )
            and not any(
                token.lstrip or token.rstrip or token.single_word
                for token in added_tokens
            )
        )

    @cached_property
    def _spelling(self) -> dict[int, str]:
        """Translation table mapping each plain letter and a leading space to its normalized, pre-tokenized form."""
        if not self.cuts_between_words:
            return {}
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer

        def preprocess(text: str) -> list[str]:
            normalized = (
                normalizer.normalize_str(text) if normalizer is not None else text
            )
            return [word for word, _ in pre_tokenizer.pre_tokenize_str(normalized)]

        table = {
            ord(letter): preprocess(letter)[0]
            for letter in _PLAIN_LETTERS
            if len(preprocess(f"a{letter}a")) == 1
        }
        return {**table, ord(" "): preprocess(" a")[0].removesuffix("a")}

    @cached_property
    def _plain_word(self) -> re.Pattern:
        letters = "".join(map(chr, self._spelling)).replace(" ", "")
        return re.compile(f" ?[{letters}]+" if letters else "(?!)")

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-null texts, appending the end id to each. Return the concatenated ids and per-text offsets."""
        data, text_offsets = flatten_to_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        if self.cuts_between_words:
            is_boundary[1:-1] = unicode_category_mask(data, "LMNPS")[:-1] & _isin(
                data[1:], _WHITESPACE
            )
            is_boundary[1:-1] |= ((data[:-1] | 0x20) - ord("a") < 26) & _isin(
                data[1:], _PUNCTUATION
            )
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)

        pieces = to_binary_array(data, boundaries).dictionary_encode()
        cache_get = self._remembered.get
        encoded = [
            cache_get(piece) or self._learn(piece)
            for piece in pieces.dictionary.to_numpy(zero_copy_only=False)
        ]
        id_bytes, piece_offsets = flatten_to_bytes(
            pa.array(encoded, pa.large_binary()).take(pieces.indices)
        )
        offsets = (
            piece_offsets[np.searchsorted(boundaries, text_offsets)] // ID_TYPE.itemsize
        )
        ids = np.insert(id_bytes.view(ID_TYPE), offsets[1:], self._vocabulary.end_id)
        return ids, offsets + np.arange(len(offsets))

    def _learn(self, piece: bytes) -> bytes:
        text = piece.decode()
        if self._plain_word.fullmatch(text):
            ids = [
                token.id
                for token in self._model.tokenize(text.translate(self._spelling))
            ]
        else:
            ids = self._tokenizer.encode(text, add_special_tokens=False).ids
        packed = struct.pack(f"<{len(ids)}I", *ids)
        if (
            len(piece) <= _MAX_CACHED_PIECE_LENGTH
            and len(self._remembered) < _MAX_CACHE_ENTRIES
        ):
            self._remembered[piece] = packed
        return packed


def _isin(data: np.ndarray, values: bytes) -> np.ndarray:
    return np.logical_or.reduce([data == value for value in values])


def _get_component_steps(component: object, steps_key: str) -> list[dict]:
    """Return the config of a normalizer or pre-tokenizer, or of each of its steps if it is a sequence."""
    if component is None:
        return []
    config = json.loads(component.__getstate__())
    return config.get(steps_key, [config])


def _all_steps_supported(steps: list[dict], supported: list[dict]) -> bool:
    return all(
        any(spec.items() <= step.items() for spec in supported) for step in steps
    )
