"""Tokenizers whose tokens spell bytes, so that their results can be laid over each other.

Both kinds encode a text with one space in front of it, and read the names of special tokens as
plain text. They carry their definitions, so tasks need no file.
"""

import json
import re
from abc import ABC, abstractmethod
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from rollcall.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    parent_indices,
    pack_binary,
    unpack_binary,
)

_WORDS_PER_CALL = 64
_CALLS_PER_BATCH = 256

# A space after what ``_ends_word`` accepts, or after the last byte of an unknown character.
_SPACE_AFTER_WORD = re.compile(rb"(?:[!-~]|(?:[\xc3-\xdf]|\A)[\x80-\xbf]) ")


def _ends_word(data: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Whether a visible ASCII character, or one of two bytes from À on, lies before each stop."""
    last, lead = data[stops - 1], data[stops - 2]
    return (0x20 < last) & (last < 0x7F) | (0xC3 <= lead) & (lead <= 0xDF)


def split_space_prefixed_words(
    texts: pa.Array, wordwise: bool
) -> tuple[pa.Array, np.ndarray]:
    """Each text behind a space, cut before the spaces that follow a word, and the texts' bounds.

    A null or empty text has no words. Unless ``wordwise``, any other is a single one.
    """
    spaced = pc.binary_join_element_wise("", texts.cast(pa.string()), " ")
    data, bounds = unpack_binary(
        pc.if_else(pc.equal(texts, ""), "", spaced).fill_null(""), np.uint8
    )
    spaces = np.flatnonzero(data == 0x20) if wordwise else bounds[:0]
    is_cut = np.zeros(len(data) + 1, bool)
    is_cut[bounds] = is_cut[spaces[_ends_word(data, spaces)]] = True
    cuts = np.flatnonzero(is_cut)
    return pack_binary(data, cuts), np.searchsorted(cuts, bounds)


class ByteMappedTokenizer(ABC):
    """A tokenizer in which every id stands for some bytes."""

    @property
    @abstractmethod
    def spellings(self) -> pa.Array:
        """The bytes of each id."""

    @abstractmethod
    def _encode(self, spaced_texts: list[str]) -> list[list[int]]:
        """The ids of texts that have been given their leading space."""

    @cached_property
    def sizes(self) -> np.ndarray:
        """The number of bytes of each id."""
        return pc.binary_length(self.spellings).to_numpy()

    @cached_property
    def is_wordwise(self) -> bool:
        """Whether no token reaches into the next word, so that words can be encoded one by one."""
        return not any(map(_SPACE_AFTER_WORD.search, self.spellings.to_pylist()))

    def spell(self, words: pa.Array, words_per_call: int = _WORDS_PER_CALL) -> pa.Array:
        """The ids of each of :func:`spaced_words`; none if their bytes differ from the word's."""
        data, bounds = unpack_binary(words, np.uint8)
        is_last = (
            np.arange(len(bounds)) % (words_per_call if self.is_wordwise else 1) == 0
        )
        is_last[1:] |= ~_ends_word(data, bounds[1:]) | (bounds[1:] == len(data))
        call_bounds = np.flatnonzero(is_last)
        texts = pack_binary(data, bounds[call_bounds])
        ids = self._encode_all(texts.cast(pa.string()))
        spelled = to_list_array(self.spellings.take(ids.values), ids.offsets.to_numpy())
        is_exact = pc.equal(pc.binary_join(spelled, b""), texts).to_numpy(
            zero_copy_only=False
        )

        ids = ids.filter(is_exact).flatten().to_numpy()
        call = parent_indices(call_bounds)
        word_ends = lengths_to_offsets(np.diff(bounds) * is_exact[call])
        by_word = to_list_array(
            ids, np.searchsorted(lengths_to_offsets(self.sizes[ids]), word_ends)
        )
        if not len(
            suspects := np.flatnonzero((~is_exact & (np.diff(call_bounds) > 1))[call])
        ):
            return by_word
        places = np.arange(len(words))
        places[suspects] = len(words) + np.arange(len(suspects))
        return pa.concat_arrays([by_word, self.spell(words.take(suspects), 1)]).take(
            places
        )

    def _encode_all(self, texts: pa.Array) -> pa.Array:
        starts = range(0, len(texts) or 1, _CALLS_PER_BATCH)
        batches = (texts.slice(start, _CALLS_PER_BATCH) for start in starts)
        kind = pa.list_(pa.int32())
        return pa.concat_arrays(
            [pa.array(self._encode(it.to_pylist()), kind) for it in batches]
        )


class ByteLevelTokenizer(ByteMappedTokenizer):
    """A byte-level BPE from a file of the ``tokenizers`` library."""

    def __init__(self, path: str):
        definition = json.loads(Path(path).read_bytes()) | {
            "truncation": None,
            "padding": None,
        }
        self._definition = json.dumps(definition)

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.encode_special_tokens = True
        return tokenizer

    @cached_property
    def spellings(self) -> pa.Array:
        # A visible Latin-1 byte is written as itself; the others take the characters from 256 on.
        hidden = [it for it in range(256) if it == 0x20 or not chr(it).isprintable()]
        restored = dict(enumerate(hidden, 256))
        entries = map(
            self._tokenizer.id_to_token, range(self._tokenizer.get_vocab_size())
        )
        return pa.array(
            [it.translate(restored).encode("latin-1", "replace") for it in entries]
        )

    def _encode(self, spaced_texts: list[str]) -> list[list[int]]:
        # Larger batches would be spread over all cores of the machine, though a task has one.
        encode = self._tokenizer.encode_batch_fast
        return [
            encode([text], add_special_tokens=False)[0].ids for text in spaced_texts
        ]


class SentencePieceTokenizer(ByteMappedTokenizer):
    """A SentencePiece model that puts a space in front of a text by itself."""

    def __init__(self, path: str):
        self._definition = Path(path).read_bytes()

    @cached_property
    def _processor(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._definition)

    @cached_property
    def spellings(self) -> pa.Array:
        def spelling(token: int) -> bytes:
            piece = self._processor.id_to_piece(token)
            if self._processor.is_byte(token):
                return bytes([int(piece.strip("<>"), 16)])
            return piece.replace("▁", " ").encode()

        return pa.array(map(spelling, range(self._processor.get_piece_size())))

    def _encode(self, spaced_texts: list[str]) -> list[list[int]]:
        return self._processor.encode(
            [text[1:] for text in spaced_texts], num_threads=1
        )
