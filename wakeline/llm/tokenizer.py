"""Two-stage tokenizers: split text into pre-tokens, then encode each pre-token into subword pieces.

A corpus has far fewer distinct pre-tokens than total pre-tokens. Encoding only the distinct ones with
``tokenizers`` or ``sentencepiece`` gives the same ids as the library at a fraction of the cost.
"""

import json
import os
import re
from collections.abc import Callable
from dataclasses import dataclass
from pathlib import Path
from typing import Protocol

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from wakeline.llm.arrays import as_binary
from wakeline.llm.texts import TextBuffer

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

_LETTER, _NUMBER, _SPACE, _OTHER = range(4)

# A probe character for each class except _OTHER. The pre-tokenizer does not split a character from its class's probe.
_CLASS_EXAMPLES = {_LETTER: "a", _NUMBER: "1", _SPACE: "\n"}

# English contraction suffixes, which form separate pre-tokens.
_CONTRACTION = re.compile(rb"'(?:s|t|re|ve|m|ll|d)")

# Byte-level vocabularies map printable bytes to themselves and the rest to code points starting at 256.
_UNPRINTABLE = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_TO_UNICODE = {byte: byte for byte in range(256)} | {
    byte: 256 + rank for rank, byte in enumerate(_UNPRINTABLE)
}

# This byte never occurs in valid UTF-8, so it distinguishes a special token from identical ordinary text.
_SPECIAL_TOKEN_MARKER = b"\xff"

# SentencePiece writes spaces as "▁" and special-cases leading ones, so words are encoded after a dummy prefix.
_SENTENCEPIECE_WORD = re.compile("▁+[^▁]*|[^▁]+")
_LEAD = "a"


class SplitTokenizer(Protocol):
    """A tokenizer loaded inside a task. A text's token ids are the concatenated ids of its pre-tokens."""

    def pre_tokens(self, texts: TextBuffer) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Return all pre-tokens in order, and each text's offsets into that array."""

    def ids(self, pre_token: bytes) -> list[int]:
        """Encode one pre-token into token ids."""


@dataclass(frozen=True)
class TokenizerFile:
    """A tokenizer's JSON text or SentencePiece model. It is serialized with tasks, so executors need no local file."""

    definition: str | bytes
    kind: Callable[["TokenizerFile"], SplitTokenizer]

    @classmethod
    def read(cls, path: str | None = None) -> "TokenizerFile":
        """Read a ``.json`` or ``.model`` file, by default ``DEFAULT_TOKENIZER`` in ``$TOKENIZER_DIR``.

        Raises ``ValueError`` if the tokenizer does not encode each pre-token independently.
        """
        file = (
            Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
        )
        definition = (
            file.read_bytes()
            if file.suffix == ".model"
            else file.read_text(encoding="utf-8")
        )
        tokenizer_class = (
            _detect_sentencepiece_class(definition)
            if file.suffix == ".model"
            else _detect_json_tokenizer_class(json.loads(definition))
        )
        if tokenizer_class is None:
            raise ValueError(f"{file} does not encode each pre-token on its own")
        return cls(definition, tokenizer_class)

    def load(self) -> SplitTokenizer:
        return self.kind(self)


def _detect_sentencepiece_class(definition: bytes) -> type | None:
    model = SentencePieceProcessor(model_proto=definition)
    pieces = model.id_to_piece(list(range(len(model))))
    return (
        SentencePieceTokenizer
        if all(map(_SENTENCEPIECE_WORD.fullmatch, pieces))
        else None
    )


def _detect_json_tokenizer_class(config: dict) -> type | None:
    pre_tokenizer = config["pre_tokenizer"]
    has_normalizer = bool(config["normalizer"])
    context_options = [
        "lstrip",
        "rstrip",
        "single_word",
        *["normalized"] * has_normalizer,
    ]
    if (
        not pre_tokenizer
        or config["model"].get("dropout")
        or any(
            step.get("prepend_scheme") == "first"
            for step in pre_tokenizer.get("pretokenizers", [pre_tokenizer])
        )
        or any(
            token[option]
            for token in config["added_tokens"]
            for option in context_options
        )
    ):
        return None
    is_plain_byte_level = (
        pre_tokenizer["type"] == "ByteLevel"
        and not pre_tokenizer["add_prefix_space"]
        and pre_tokenizer.get("use_regex", True)
    )
    return (
        ByteLevelBpe
        if is_plain_byte_level and not has_normalizer
        else HuggingFaceTokenizer
    )


def _get_special_tokens(tokenizer: Tokenizer) -> tuple[dict[bytes, int], re.Pattern]:
    """Return the special token ids and a regex that captures the longest special token at a position."""
    ids = {
        token.content.encode(): token_id
        for token_id, token in tokenizer.get_added_tokens_decoder().items()
    }
    alternatives = b"|".join(map(re.escape, sorted(ids, key=len, reverse=True)))
    return ids, re.compile(b"(%s)" % (alternatives or b"(?!)"))


def _pre_tokenize_texts(
    texts: TextBuffer, split_fn: Callable[[bytes], list[bytes | str]]
) -> tuple[pa.DictionaryArray, np.ndarray]:
    pre_tokens = pa.array(
        map(split_fn, as_binary(texts.data, texts.offsets).to_pylist()),
        pa.list_(pa.binary()),
    )
    return pre_tokens.values.dictionary_encode(), pre_tokens.offsets.to_numpy().astype(
        np.int64
    )


class SentencePieceTokenizer:
    """A SentencePiece model. A pre-token is a word of the normalized text with its leading spaces."""

    def __init__(self, file: TokenizerFile):
        self._model = SentencePieceProcessor(model_proto=file.definition)
        self._lead_ids = len(self._model.encode(_LEAD))

    def pre_tokens(self, texts: TextBuffer) -> tuple[pa.DictionaryArray, np.ndarray]:
        return _pre_tokenize_texts(
            texts,
            lambda text: _SENTENCEPIECE_WORD.findall(
                self._model.normalize(text.decode())
            ),
        )

    def ids(self, pre_token: bytes) -> list[int]:
        word = pre_token.decode()
        return (
            self._model.encode(_LEAD + word)[self._lead_ids :]
            if word[0] == "▁"
            else self._model.encode(word)
        )


class HuggingFaceTokenizer:
    """Fallback for other JSON tokenizers, pre-tokenizing each text with the library. Special tokens are never split."""

    def __init__(self, file: TokenizerFile):
        tokenizer = Tokenizer.from_str(file.definition)
        self._model = tokenizer.model
        self._cutter = tokenizer.pre_tokenizer
        self._normalize = (
            str if tokenizer.normalizer is None else tokenizer.normalizer.normalize_str
        )
        self._special_ids, self._special = _get_special_tokens(tokenizer)

    def pre_tokens(self, texts: TextBuffer) -> tuple[pa.DictionaryArray, np.ndarray]:
        return _pre_tokenize_texts(texts, self._cut)

    def ids(self, pre_token: bytes) -> list[int]:
        if pre_token.startswith(_SPECIAL_TOKEN_MARKER):
            return [self._special_ids[pre_token.removeprefix(_SPECIAL_TOKEN_MARKER)]]
        return [piece.id for piece in self._model.tokenize(pre_token.decode())]

    def _cut(self, text: bytes) -> list[bytes | str]:
        pre_tokens = []
        for part in filter(None, self._special.split(text)):
            if part in self._special_ids:
                pre_tokens.append(_SPECIAL_TOKEN_MARKER + part)
            elif normalized := self._normalize(part.decode()):
                pre_tokens += [
                    pre_token
                    for pre_token, _ in self._cutter.pre_tokenize_str(normalized)
                ]
        return pre_tokens


class ByteLevelBpe:
    """A plain byte-level BPE, pre-tokenized with NumPy. As in ``tokenizers``, special tokens are never split."""

    def __init__(self, file: TokenizerFile):
        tokenizer = Tokenizer.from_str(file.definition)
        self._model = tokenizer.model
        self._cutter = tokenizer.pre_tokenizer
        self._special_ids, self._special = _get_special_tokens(tokenizer)
        self._classes = np.full(0x110000, -1, dtype=np.int8)

    def ids(self, pre_token: bytes) -> list[int]:
        if pre_token in self._special_ids:
            return [self._special_ids[pre_token]]
        return [
            piece.id
            for piece in self._model.tokenize(
                pre_token.decode("latin-1").translate(_BYTE_TO_UNICODE)
            )
        ]

    def pre_tokens(self, texts: TextBuffer) -> tuple[pa.DictionaryArray, np.ndarray]:
        content = texts.data.tobytes()
        special_spans = [
            match.span()
            for start, end in zip(
                texts.offsets[:-1].tolist(), texts.offsets[1:].tolist()
            )
            for match in self._special.finditer(content, start, end)
        ]
        is_boundary = np.zeros(len(content) + 1, dtype=bool)
        is_boundary[texts.offsets] = True
        is_boundary[[offset for span in special_spans for offset in span]] = True

        is_split = self._cuts_between_classes(texts.data, is_boundary)
        for start, end in special_spans:
            is_split[start + 1 : end] = False
        for start, end in (match.span() for match in _CONTRACTION.finditer(content)):
            if (
                is_split[start]
                and is_split[start + 1]
                and not is_boundary[start + 1 : end].any()
            ):
                is_split[start + 1], is_split[end] = False, True
        split_offsets = np.flatnonzero(is_split)
        return as_binary(
            texts.data, split_offsets
        ).dictionary_encode(), np.searchsorted(split_offsets, texts.offsets)

    def _cuts_between_classes(
        self, data: np.ndarray, is_boundary: np.ndarray
    ) -> np.ndarray:
        """Return a byte mask of the split points where the character class changes.

        A whitespace run followed by text is split before its last character. If that character is a space,
        it becomes part of the next pre-token.
        """
        code_points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")
        is_char_start = (data & 0xC0) != 0x80
        classes = self._classes_of(code_points)
        is_split = is_boundary[:-1][is_char_start]
        is_whitespace_end = (
            (classes[:-1] == _SPACE) & (classes[1:] != _SPACE) & ~is_split[1:]
        )
        is_split[1:] |= (classes[1:] != classes[:-1]) & (code_points[:-1] != ord(" "))
        is_split[:-1] |= is_whitespace_end
        byte_mask = is_boundary.copy()
        byte_mask[:-1][is_char_start] = is_split
        return byte_mask

    def _classes_of(self, code_points: np.ndarray) -> np.ndarray:
        """Classify code points, probing the library on a cache miss because Python's Unicode version may differ."""
        classes = self._classes.take(code_points)
        uncached = np.unique(code_points[classes < 0])
        for code in uncached.tolist():
            splits = {
                char_class: self._cutter.pre_tokenize_str(probe + chr(code))
                for char_class, probe in _CLASS_EXAMPLES.items()
            }
            self._classes[code] = next(
                (char_class for char_class, parts in splits.items() if len(parts) == 1),
                _OTHER,
            )
        return self._classes.take(code_points) if len(uncached) else classes
