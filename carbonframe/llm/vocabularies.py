"""Pretrained tokenizers, each with rules for splitting a text without changing its token ids."""

from __future__ import annotations

import base64
import os
import re
import string
from abc import ABC, abstractmethod
from collections.abc import Iterable
from itertools import compress
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

ID_LIST_TYPE = pa.large_list(pa.int32())
WORD_START_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"

_ALL_BYTES = bytes(range(256))
_WHITESPACE_BYTES = string.whitespace.encode()
# No token spans a letter and the punctuation after it. "|" is excluded as special tokens use it.
_LETTER_BOUNDARY_RULE = (
    string.ascii_letters.encode(),
    string.punctuation.replace("|", "").encode(),
)
# The final UTF-8 byte of every whitespace character.
_WHITESPACE_LAST_BYTES = bytes(
    {chr(code).encode()[-1] for code in range(0x3001) if chr(code).isspace()}
)


def resolve_tokenizer_path(name: str, folder: str | None = None) -> Path:
    """Return the local path of a vocabulary file. ``folder`` defaults to $TOKENIZER_DIR."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"Name the folder that holds {name}, or set TOKENIZER_DIR.")
    return Path(folder, name)


def _build_split_table(*rules: tuple[bytes, bytes]) -> np.ndarray:
    """Build a lookup table of the adjacent byte pairs that any rule allows splitting between."""
    can_split = np.zeros((256, 256), dtype=bool)
    for before, after in rules:
        can_split[np.ix_(list(before), list(after))] = True
    return can_split


class Vocabulary(ABC):
    """A tokenizer that is loaded on the driver and serialized to the executors with each task."""

    name: str
    size: int
    # The end-of-document token id.
    end_id: int
    # Lookup table of whether a prepared text can be split between two adjacent bytes.
    cuts: np.ndarray

    def prepare(self, texts: pa.Array) -> pa.Array:
        """Preprocess the texts before they are split into chunks."""
        return texts

    @abstractmethod
    def segment(self, chunks: list[str]) -> pa.LargeListArray:
        """Return the token ids of each chunk."""


class WordBpe(Vocabulary):
    """A ``tokenizers`` BPE model that drops whitespace and separates letters from punctuation."""

    cuts = _build_split_table((_ALL_BYTES, _WHITESPACE_BYTES), _LETTER_BOUNDARY_RULE)

    def __init__(self, path: Path, end_id: int) -> None:
        self._tokenizer = Tokenizer.from_file(str(path))
        self.name, self.size, self.end_id = (
            path.name,
            self._tokenizer.get_vocab_size(),
            end_id,
        )
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        if not suffix:
            raise ValueError(f"{path.name} is no vocabulary with word ends.")
        tokens = map(self._tokenizer.id_to_token, range(self.size))
        self._ends_word = np.array([token.endswith(suffix) for token in tokens])

    def segment(self, chunks: list[str]) -> pa.LargeListArray:
        """Tokenize the chunks, encoding all alphabetic ones in one call to halve the overhead.

        Each alphabetic chunk yields at least one end-of-word token. If each yields exactly one,
        those tokens mark the chunk boundaries; otherwise every chunk is encoded separately.
        """
        is_alpha = np.array([chunk.strip().isalpha() for chunk in chunks])
        joined = " ".join(compress(chunks, is_alpha))
        ids = np.array(
            self._tokenizer.encode(joined, add_special_tokens=False).ids, np.int32
        )
        end_offsets = np.flatnonzero(self._ends_word[ids]) + 1
        if len(end_offsets) != is_alpha.sum():
            return self._one_by_one(chunks)
        alpha_ids = pa.LargeListArray.from_arrays(np.append(0, end_offsets), ids)
        combined = pa.concat_arrays(
            [self._one_by_one(compress(chunks, ~is_alpha)), alpha_ids]
        )
        return combined.take(np.argsort(np.argsort(is_alpha, kind="stable")))

    def _one_by_one(self, chunks: Iterable[str]) -> pa.LargeListArray:
        encoded = (
            self._tokenizer.encode(chunk, add_special_tokens=False) for chunk in chunks
        )
        return pa.array([encoding.ids for encoding in encoded], ID_LIST_TYPE)


class ByteBpe(Vocabulary):
    """Lossless byte-level BPE from a ``tiktoken`` ranks file. ``end_id`` is the first unused id."""

    # The pre-tokenization pattern that these vocabularies were trained with.
    PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

    cuts = _build_split_table(
        (_ALL_BYTES.translate(None, _WHITESPACE_LAST_BYTES), _WHITESPACE_BYTES),
        _LETTER_BOUNDARY_RULE,
    )

    def __init__(self, path: Path) -> None:
        lines = map(bytes.split, path.read_bytes().splitlines())
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        self._encoding = tiktoken.Encoding(
            path.name, pat_str=self.PATTERN, mergeable_ranks=ranks, special_tokens={}
        )
        self.name = path.name
        self.size = len(ranks) + 1
        self.end_id = len(ranks)

    def segment(self, chunks: list[str]) -> pa.LargeListArray:
        return pa.array(list(map(self.encode, chunks)), ID_LIST_TYPE)

    def encode(self, text: str) -> list[int]:
        return self._encoding.encode_ordinary(text)

    def decode(self, ids: list[int]) -> str:
        return self._encoding.decode(
            [token_id for token_id in ids if token_id != self.end_id]
        )


class SentencePieceBpe(Vocabulary):
    """A SentencePiece model with word-start markers. Each chunk is a word with its marker."""

    cuts = _build_split_table((_ALL_BYTES.replace(b" ", b""), b" "))

    def __init__(self, path: Path) -> None:
        model = self._model = SentencePieceProcessor(model_file=str(path))
        self.name = path.name
        self.size = model.get_piece_size()
        self.end_id = model.eos_id()
        cross_word_pattern = re.compile(f"[^{WORD_START_MARKER}]{WORD_START_MARKER}")
        if any(
            map(cross_word_pattern.search, model.id_to_piece(list(range(self.size))))
        ):
            raise ValueError(f"Pieces of {path.name} cross the start of a word.")
        if model.normalize("a") != f"{WORD_START_MARKER}a" or self.end_id < 0:
            raise ValueError(
                f"{path.name} does not mark the first word, or has no end id."
            )

    def prepare(self, texts: pa.Array) -> pa.Array:
        """Apply the model's normalization and replace each word-start marker with a space."""
        normalized = (self._model.normalize(text) for text in texts.to_pylist())
        return pa.array(
            [text.replace(WORD_START_MARKER, " ") for text in normalized],
            pa.large_string(),
        )

    def segment(self, chunks: list[str]) -> pa.LargeListArray:
        # The model re-adds the leading marker itself, unless the text is empty.
        encoded = self._model.encode([chunk[1:] for chunk in chunks], num_threads=1)
        marker_only_ids = [self._model.piece_to_id(WORD_START_MARKER)]
        return pa.array([ids or marker_only_ids for ids in encoded], ID_LIST_TYPE)

    def decode(self, ids: list[int]) -> str:
        return self._model.decode(ids) if ids else ""


def load_word_bpe(folder: str | None = None) -> WordBpe:
    return WordBpe(resolve_tokenizer_path("word_bpe_49k.json", folder), end_id=0)


def load_byte_bpe(folder: str | None = None) -> ByteBpe:
    return ByteBpe(resolve_tokenizer_path("byte_bpe_50k.tiktoken", folder))


def load_piece_bpe(folder: str | None = None) -> SentencePieceBpe:
    return SentencePieceBpe(resolve_tokenizer_path("piece_bpe_32k.model", folder))
