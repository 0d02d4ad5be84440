"""Byte-level BPE tokenization with a word cache, so merges run only on cache misses."""

import json
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from numpy.lib.stride_tricks import sliding_window_view

from carbonloom.llm.tasks import from_binary, sizes_to_offsets, to_binary
from carbonloom.llm.words import HASH_STRIDE, mix_bits

# The pattern a byte-level pre-tokenizer uses to split text before applying BPE merges.
_PRETOKENIZE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Byte-level vocabularies map these bytes to themselves, and the rest in order starting at U+0100.
_PRINTABLE_BYTES = [*range(33, 127), *range(161, 173), *range(174, 256)]

# A Unicode noncharacter that delimits words encoded in a single call.
_SEPARATOR = "\ufdd1"

# Size of each worker's direct-mapped cache. A slot holds the last short word hashed to it and its ids.
_NUM_SLOTS = 2**20
_SLOT_BYTES, _SLOT_IDS = 16, 8


def _to_padded_matrix(
    column: pa.Array, dtype: type, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return binary values as rows padded with 1 bits, and a mask of those that fit ``width``."""
    values, sizes = from_binary(column, dtype)
    rows = sliding_window_view(np.pad(values, (0, width)), width)[
        sizes_to_offsets(sizes)[:-1]
    ]
    padding = np.triu(np.full((width + 1, width), np.iinfo(dtype).max, dtype))
    return rows | padding.take(sizes, axis=0, mode="clip"), sizes <= width


class Tokenizer:
    """Byte-level BPE tokenizer loaded from a file in the ``tokenizers`` library's format.

    Merges are applied by ``tiktoken``, which is several times faster. ``id_type`` is the narrowest
    dtype that holds all token ids.
    """

    def __init__(self, path: str | Path) -> None:
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        pre_tok = config["pre_tokenizer"] or {}
        if (
            pre_tok.get("type") != "ByteLevel"
            or pre_tok["add_prefix_space"]
            or config["normalizer"]
        ):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        non_printable = (byte for byte in range(256) if byte not in _PRINTABLE_BYTES)
        byte_decoder = dict(enumerate(non_printable, 256))
        added_tokens = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        ranks = {
            token.translate(byte_decoder).encode("latin-1"): rank
            for token, rank in config["model"]["vocab"].items()
            if token not in added_tokens
        }
        self._fence_id = max([*ranks.values(), *added_tokens.values()]) + 1
        self._merges = tiktoken.Encoding(
            Path(path).name,
            pat_str=_PRETOKENIZE_PATTERN,
            mergeable_ranks=ranks,
            special_tokens=added_tokens | {_SEPARATOR: self._fence_id},
        )
        self._added = set(added_tokens)
        self.id_type = np.uint16 if self._fence_id < 2**16 else np.uint32

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode non-null, valid UTF-8 texts as a binary column of ``id_type`` token ids.

        No token spans a visible character and a following space, so texts can be split there.
        """
        data, sizes = from_binary(texts, np.uint8)
        offsets = sizes_to_offsets(sizes)
        is_boundary = np.zeros(len(data) + 1, dtype=bool)
        is_boundary[1:-1] = ((data[1:] == 32) | (data[1:] == 10)) & (
            data[:-1] - 33 < 94
        )
        # Likewise, no token spans a letter and a following comma or period.
        is_boundary[1:-1] |= ((data[1:] == 44) | (data[1:] == 46)) & (
            data[:-1] - 97 < 26
        )
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = to_binary(data, np.diff(boundaries)).dictionary_encode()
        encoded = self._look_up(words.dictionary).take(words.indices)
        ids, counts = from_binary(encoded, self.id_type)
        return to_binary(
            ids, np.diff(sizes_to_offsets(counts)[np.searchsorted(boundaries, offsets)])
        )

    @cached_property
    def _memory(self) -> tuple[np.ndarray, np.ndarray]:
        """Cached words and token ids by slot. The padding byte never occurs in valid UTF-8."""
        empty_keys = np.full((_NUM_SLOTS, _SLOT_BYTES), 255, np.uint8)
        return empty_keys.view(np.uint64), np.zeros(
            (_NUM_SLOTS, _SLOT_IDS), self.id_type
        )

    def _look_up(self, words: pa.Array) -> pa.Array:
        cache_keys, cache_ids = self._memory
        padded_words, is_short = _to_padded_matrix(words, np.uint8, _SLOT_BYTES)
        keys = padded_words.view(np.uint64)
        slots = (
            mix_bits(keys[:, 0] * HASH_STRIDE + keys[:, 1]) & (_NUM_SLOTS - 1)
        ).view(np.int64)
        key_diff = cache_keys.take(slots, axis=0) ^ keys
        is_miss = ~is_short | (key_diff[:, 0] | key_diff[:, 1] != 0)
        rows = cache_ids.take(slots, axis=0)
        is_token = rows != np.iinfo(self.id_type).max
        cached = to_binary(
            rows[is_token], np.bitwise_count(is_token.view(np.uint64)).ravel()
        )

        encoded = self._merge(words.filter(is_miss))
        rows, ids_fit = _to_padded_matrix(encoded, self.id_type, _SLOT_IDS)
        misses = np.flatnonzero(is_miss)
        cacheable = np.flatnonzero(ids_fit & is_short[misses])
        targets, first = np.unique(slots[misses[cacheable]], return_index=True)
        cache_keys[targets], cache_ids[targets] = (
            keys[misses[cacheable[first]]],
            rows[cacheable[first]],
        )
        return pc.replace_with_mask(cached, is_miss, encoded)

    def _merge(self, words: pa.Array) -> pa.Array:
        """Encode each word as packed token ids, in one call unless a word contains the separator."""
        delimited = pc.binary_join_element_wise(words, b"", _SEPARATOR.encode())
        text = from_binary(delimited, np.uint8)[0].tobytes().decode()
        if text.count(_SEPARATOR) != len(words):
            return pa.array(map(self._merge_alone, words.to_pylist()), pa.binary())
        ids = self._merges.encode_to_numpy(text, allowed_special="all")
        is_separator = ids == self._fence_id
        sizes = np.diff(np.flatnonzero(is_separator), prepend=-1) - 1
        return to_binary(ids[~is_separator].astype(self.id_type), sizes)

    def _merge_alone(self, word: bytes) -> bytes:
        ids = self._merges.encode(
            word.decode(), allowed_special=self._added, disallowed_special=()
        )
        return np.array(ids, self.id_type).tobytes()
