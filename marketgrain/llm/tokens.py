"""Tokenize full texts into token ids, serialized as little-endian unsigned 32-bit integers."""

from __future__ import annotations

import re
import struct
from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from marketgrain.llm.workers import release_memory, find_run_bounds

ID_BYTES = 4

# Together these limits cap each word cache at about 50 MB.
REMEMBERED_WORDS = 340_000
MAX_CACHED_WORD_LENGTH = 32

_SLICE_BYTES = 3 << 20

_LETTER = "[A-Za-zÀ-ÖØ-öø-ÿ]"
_PUNCTUATION = '!"#$%&()*,./:;?'
_PLAIN_WORD = f"^(?P<letters>{_LETTER}+)(?P<rest>[{_PUNCTUATION}]*)$"
_ALL_LETTERS = "".join(re.findall(_LETTER, "".join(map(chr, range(256)))))
_PROBE_TEXT = (
    f" It's  a\ttest:\n\n12 Étés , end.\r\n\x0b\x0c(x) {_ALL_LETTERS}{_PUNCTUATION} "
)


def id_bytes(ids: Sequence[int]) -> bytes:
    """Serialize token ids as little-endian uint32 values."""
    return struct.pack(f"<{len(ids)}I", *ids)


class Encoder:
    """Encodes text without special tokens, using a ``tokenizers`` model loaded from JSON.

    Some tokenizers ignore case and whitespace, and split letters from punctuation. For these, each distinct word is
    encoded once and cached, which is several times faster and gives the same ids. A probe text checks whether this
    fast path is safe to use.
    """

    def __init__(self, tokenizer_json: str) -> None:
        tokenizer = _load_tokenizer(tokenizer_json)
        self._ids = lambda text: tokenizer.encode(text, add_special_tokens=False).ids
        model = tokenizer.model
        pre_tokenizer = tokenizer.pre_tokenizer
        letters = "" if pre_tokenizer is None else _ALL_LETTERS
        char_map = {
            ord(letter): pre_tokenizer.pre_tokenize_str(letter)[0][0]
            for letter in letters
        }
        # Lowercase letters are unchanged by the normalizer and are not split, so they can go straight to the model.
        self._letter_runs = _WordCache(
            lambda run: [token.id for token in model.tokenize(run.translate(char_map))]
        )
        self._other_words = _WordCache(self._ids)
        self.by_word = self._by_word(pa.array([_PROBE_TEXT])) == [
            id_bytes(self._ids(_PROBE_TEXT))
        ]

    def encode(self, texts: pa.Array) -> Iterator[bytes]:
        """Yield the serialized token ids of each text. ``texts`` must not contain nulls."""
        for start, end in zip(
            *find_run_bounds(
                np.cumsum(pc.binary_length(texts).to_numpy()) // _SLICE_BYTES
            )
        ):
            release_memory()
            batch = texts[start:end]
            yield from (
                self._by_word(batch)
                if self.by_word
                else (id_bytes(self._ids(text.as_py())) for text in batch)
            )

    def _by_word(self, texts: pa.Array) -> list[bytes]:
        word_lists = pc.ascii_split_whitespace(texts)
        words = word_lists.values.dictionary_encode()
        letters, punctuation = pc.extract_regex(words.dictionary, _PLAIN_WORD).flatten()
        prefix_ids = self._letter_runs.of(pc.utf8_lower(letters.fill_null("")))
        ids = pc.binary_join_element_wise(
            prefix_ids,
            self._other_words.of(pc.coalesce(punctuation, words.dictionary)),
            b"",
        )
        return pc.binary_join(
            pa.ListArray.from_arrays(word_lists.offsets, ids.take(words.indices)), b""
        ).to_pylist()


@lru_cache(maxsize=1)
def _load_tokenizer(tokenizer_json: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


class _WordCache(dict):
    """A cache of token ids by word that encodes on a miss and is cleared when full."""

    def __init__(self, encode: Callable[[str], Sequence[int]]) -> None:
        super().__init__()
        self._encode = encode

    def of(self, words: pa.Array) -> pa.Array:
        """Return the serialized token ids of each word."""
        dict_encoded = words.dictionary_encode()
        ids = list(
            map(
                self.__getitem__, dict_encoded.dictionary.to_numpy(zero_copy_only=False)
            )
        )
        return pa.array(ids, pa.binary()).take(dict_encoded.indices)

    def __missing__(self, word: str) -> bytes:
        ids = id_bytes(self._encode(word))
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        if len(word) <= MAX_CACHED_WORD_LENGTH:
            self[word] = ids
        return ids
