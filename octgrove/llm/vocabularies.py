"""Tokenizer adapters exposing the two steps of token counting: pre-tokenization and encoding."""

import re
from collections.abc import Iterator
from pathlib import Path
from typing import Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from octgrove.llm.words import Words, utf8_bytes

# SentencePiece represents a space with this character and treats the two as identical.
_SPACE_MARK = "▁"
# This byte never occurs in valid UTF-8.
_SEPARATOR_BYTE = b"\xff"


class Vocabulary(Protocol):
    """A tokenizer, loaded from model file bytes, whose pieces never cross pre-token boundaries."""

    def __init__(self, model: bytes): ...

    def check(self) -> None:
        """Raise ``ValueError`` if counting by pre-token could differ from encoding whole texts."""

    def pre_tokens(self, texts: pa.Array) -> Words:
        """Split texts into pre-tokens, represented as binary strings."""

    def count_pieces(self, pre_tokens: list[str]) -> Iterator[int]:
        """Return the number of pieces in each pre-token."""


def get_vocabulary_class(model_file: str | Path) -> type[Vocabulary]:
    """Return the tokenizer class for a model file, based on its extension."""
    classes_by_suffix = {".model": SentencePieceTokenizer, ".json": JsonTokenizer}
    if (suffix := Path(model_file).suffix) not in classes_by_suffix:
        raise ValueError(
            f"a tokenizer file must end in {' or '.join(classes_by_suffix)}: {model_file}"
        )
    return classes_by_suffix[suffix]


class SentencePieceTokenizer:
    """Adapter for SentencePiece models in which no piece spans a word and the spaces after it."""

    def __init__(self, model: bytes):
        self._encoder = SentencePieceProcessor(model_proto=model)

    def check(self) -> None:
        pieces = self._encoder.id_to_piece(list(range(len(self._encoder))))
        preserves_whitespace = self._encoder.normalize("a  \n") == " a  \n".replace(
            " ", _SPACE_MARK
        )
        if not preserves_whitespace or any(
            _SPACE_MARK in piece.lstrip(_SPACE_MARK) for piece in pieces
        ):
            raise ValueError(
                "the model must keep white space, and end every piece before a space"
            )

    def pre_tokens(self, texts: pa.Array) -> Words:
        """Split texts at each space that follows a word and is not the last character.

        That space is dropped because the encoder prepends one to every input.
        """
        data, offsets = utf8_bytes(pc.replace_substring(texts, _SPACE_MARK, " "))
        is_space = data == ord(" ")
        is_boundary = is_space & ~np.roll(is_space, 1)
        non_empty = np.diff(offsets) > 0
        is_boundary[offsets[:-1][non_empty]] = is_boundary[
            offsets[1:][non_empty] - 1
        ] = False
        delimited = np.where(is_boundary, np.uint8(_SEPARATOR_BYTE[0]), data)
        buffers = [
            None,
            pa.py_buffer(offsets.astype(np.int32)),
            pa.py_buffer(delimited),
        ]
        pre_token_lists = pc.split_pattern(
            pa.Array.from_buffers(pa.binary(), len(texts), buffers), _SEPARATOR_BYTE
        )
        return Words.of_lists(pre_token_lists)

    def count_pieces(self, pre_tokens: list[str]) -> Iterator[int]:
        return map(len, self._encoder.encode(pre_tokens, num_threads=1))


class JsonTokenizer:
    """Adapter for ``tokenizers`` JSON files, using their own normalizer and pre-tokenizer.

    As in that library, each occurrence of an added token in a text counts as a single token.
    """

    def __init__(self, model: bytes):
        self._tokenizer = Tokenizer.from_buffer(model)
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        self._added = {token.content: token for token in added_tokens}
        longest_first_pattern = "|".join(
            map(re.escape, sorted(self._added, key=len, reverse=True))
        )
        self._added_token = re.compile(f"({longest_first_pattern or '(?!)'})")

    def check(self) -> None:
        if self._tokenizer.pre_tokenizer is None:
            raise ValueError("the tokenizer must have a pre-tokenizer")
        # This scheme treats the start of a text differently from a segment after an added token.
        if b'"prepend_scheme":"first"' in self._tokenizer.pre_tokenizer.__getstate__():
            raise ValueError(
                "the pre-tokenizer must not depend on the position in the text"
            )
        has_normalizer = self._tokenizer.normalizer is not None
        for token in self._added.values():
            if (
                token.lstrip
                or token.rstrip
                or token.single_word
                or token.normalized & has_normalizer
            ):
                raise ValueError(
                    f"the added token {token.content} must match only as written"
                )

    def pre_tokens(self, texts: pa.Array) -> Words:
        pre_token_lists = [list(self._cut(text)) for text in texts.to_pylist()]
        return Words.of_lists(pa.array(pre_token_lists, pa.list_(pa.binary())))

    def count_pieces(self, pre_tokens: list[str]) -> Iterator[int]:
        tokenize = self._tokenizer.model.tokenize
        return (
            1 if pre_token in self._added else len(tokenize(pre_token))
            for pre_token in pre_tokens
        )

    def _cut(self, text: str) -> Iterator[str]:
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        for segment in filter(None, self._added_token.split(text)):
            if segment in self._added:
                yield segment
            else:
                normalized = (
                    segment if normalizer is None else normalizer.normalize_str(segment)
                )
                yield from (
                    pre_token
                    for pre_token, _ in pre_tokenizer.pre_tokenize_str(normalized)
                )
