"""Token ids of whole texts, from a file of the ``tokenizers`` library."""

import json
from collections.abc import Callable, Iterable
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel, Sequence, WhitespaceSplit

from rollcall.llm.arrays import pack_binary, unpack_binary
from rollcall.llm.words import split_words

_MAX_CACHED_WORDS = 600_000
_WORDS_PER_CALL = 256

# A word that is Latin-1 letters up to its end, or up to an ASCII digit or punctuation mark.
_LETTER_PREFIX_PATTERN = (
    r"^(?P<letters>[A-Za-zÀ-ÖØ-öø-ÿ]+)(?P<rest>(?:[[:punct:]0-9].*)?)$"
)


class Encoder:
    """Encodes texts without special tokens. It carries its definition, so tasks need no file."""

    def __init__(self, path: str):
        definition = json.loads(Path(path).read_bytes()) | {
            "truncation": None,
            "padding": None,
        }
        self._definition = json.dumps(definition)

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        return Tokenizer.from_str(self._definition)

    def _encode_each(self, texts: list[str]) -> list[bytes]:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(encoding.ids, np.uint32).tobytes() for encoding in encodings]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of the texts and their bounds. A null text has none."""
        encoded = self._encode_each(texts.fill_null("").to_pylist())
        return unpack_binary(pa.array(encoded, pa.large_binary()), np.uint32)


def _encode_with_cache(
    known: dict[str, bytes],
    words: pa.Array,
    encode: Callable[[list[str]], Iterable[bytes]],
) -> pa.Array:
    """The ids of each word, from what is ``known`` or else from ``encode``."""
    if len(known) > _MAX_CACHED_WORDS:
        known.clear()
    known[""], words = b"", words.dictionary_encode()
    distinct = words.dictionary.to_numpy(zero_copy_only=False)
    unknown = [word for word in distinct if word not in known]
    for start in range(0, len(unknown), _WORDS_PER_CALL):
        some = unknown[start : start + _WORDS_PER_CALL]
        known.update(zip(some, encode(some), strict=True))
    return pa.array([*map(known.get, distinct)], pa.binary()).take(words.indices)


class WordEncoder(Encoder):
    """The same ids, several times faster, for a byte-level BPE that works word by word.

    Such a tokenizer lower-cases, drops white space, parts letters from other characters and marks
    the end of each part. So every distinct word is encoded once per worker, and plain letters go
    straight to the BPE model.
    """

    def __init__(self, path: str):
        super().__init__(path)
        if not json.loads(self._definition)["model"].get("end_of_word_suffix"):
            raise ValueError(f"{path} does not mark the ends of words")
        self._known_letters, self._known_rests = {}, {}

    @cached_property
    def _bare_model(self) -> Tokenizer:
        bare = Tokenizer(self._tokenizer.model)
        as_bytes = ByteLevel(False, use_regex=False)
        bare.pre_tokenizer = Sequence([WhitespaceSplit(), as_bytes])
        return bare

    @cached_property
    def _ends_word(self) -> np.ndarray:
        tokens = map(
            self._tokenizer.id_to_token, range(self._tokenizer.get_vocab_size())
        )
        suffix = self._tokenizer.model.end_of_word_suffix
        return np.array([token.endswith(suffix) for token in tokens])

    def _encode_letters(self, words: list[str]) -> np.ndarray:
        [encoding] = self._bare_model.encode_batch_fast(
            [" ".join(words)], add_special_tokens=False
        )
        ids = np.array(encoding.ids, np.uint32)
        bounds = np.append(0, 1 + np.flatnonzero(self._ends_word[ids]))
        return pack_binary(ids, bounds).to_numpy(zero_copy_only=False)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        vocabulary, codes, bounds = split_words(texts)
        letters, rests = pc.extract_regex(vocabulary, _LETTER_PREFIX_PATTERN).flatten()
        letters = pc.utf8_lower(letters.fill_null(""))
        parts = (
            _encode_with_cache(self._known_letters, letters, self._encode_letters),
            _encode_with_cache(
                self._known_rests, pc.coalesce(rests, vocabulary), self._encode_each
            ),
        )
        ids, word_bounds = unpack_binary(
            pc.binary_join_element_wise(*parts, b"").take(codes), np.uint32
        )
        return ids, word_bounds[bounds]
