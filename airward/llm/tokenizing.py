"""Encode texts with the tokenizers library, caching the token ids of each distinct word.

In a byte-level BPE tokenizer, a token never spans a single space between two other characters.
Texts can therefore be split at those spaces and cached piece by piece without changing the output.
"""

import json
import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from airward.llm.tasks import cached_for_stage
from airward.llm.words import (
    to_list_array,
    counts_to_offsets,
    to_string_array,
    to_utf8_buffer,
)

MAX_CACHE_BYTES = 64 << 20

_PIECES_PER_CALL = 256
# Control characters, the space, and the UTF-8 lead bytes of non-ASCII whitespace.
_WHITESPACE_CANDIDATE_BYTES = [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]
_TOKEN_IDS_TYPE = pa.list_(pa.uint32())


class TextEncoder:
    """Encodes whole texts with any tokenizer."""

    def __init__(self, definition: str) -> None:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return each text's token ids without adding special tokens. Nulls are treated as empty strings."""
        encodings = self._tokenizer.encode_batch_fast(
            texts.fill_null("").to_pylist(), add_special_tokens=False
        )
        return pa.array([encoding.ids for encoding in encodings], _TOKEN_IDS_TYPE)


class CachedPieceEncoder(TextEncoder):
    """Matches TextEncoder's output for byte-level BPE tokenizers, caching encoded pieces up to `memory_bytes`."""

    def __init__(self, definition: str, memory_bytes: int = MAX_CACHE_BYTES) -> None:
        super().__init__(definition)
        self._memory_bytes = memory_bytes
        self._known = pa.array([], pa.large_string())
        self._known_ids = pa.array([], _TOKEN_IDS_TYPE)
        self._is_plain = ~np.isin(np.arange(256), _WHITESPACE_CANDIDATE_BYTES)
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        for token_id, token in self._tokenizer.get_added_tokens_decoder().items():
            content = token.content.encode()
            self._token_bytes[token_id], self._is_plain[content[0]] = (
                len(content),
                False,
            )

    def _cuts(self, data: bytes) -> np.ndarray:
        """Return a mask of split points that no token can span, covering byte offsets 0 to len(data) inclusive."""
        byte_values = np.frombuffer(data, np.uint8)
        space_offsets = np.flatnonzero(byte_values[1:-1] == ord(" ")) + 1
        is_split_point = np.zeros(len(data) + 1, np.bool_)
        is_split_point[space_offsets] = (
            self._is_plain[byte_values[space_offsets - 1]]
            & self._is_plain[byte_values[space_offsets + 1]]
        )
        return is_split_point

    def _encode_pieces(self, pieces: pa.Array) -> pa.ListArray:
        """Encode pieces in concatenated chunks, which is twice as fast, then split the token ids by byte offset."""
        data, offsets = to_utf8_buffer(pieces)
        is_chunk_boundary = ~self._cuts(data)[offsets]
        is_chunk_boundary[::_PIECES_PER_CALL] = True
        # A split point depends on the byte after the space, which must belong to the same piece.
        is_chunk_boundary[:-1] |= np.diff(offsets) == 1
        token_ids = (
            super().encode(to_string_array(offsets[is_chunk_boundary], data)).flatten()
        )
        return to_list_array(
            np.searchsorted(
                counts_to_offsets(self._token_bytes[token_ids.to_numpy()]), offsets
            ),
            token_ids,
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        data, text_offsets = to_utf8_buffer(texts)
        is_split_point = self._cuts(data)
        is_split_point[text_offsets[1:] - 1] = False
        is_split_point[text_offsets] = True
        piece_offsets = np.flatnonzero(is_split_point)
        pieces = to_string_array(piece_offsets, data).dictionary_encode()

        # Look up the cached pieces in the batch, rather than the reverse, to keep the hash table small.
        batch_indices = pc.index_in(self._known, pieces.dictionary)
        cache_indices = np.full(len(pieces.dictionary), -1)
        cache_indices[batch_indices.drop_null().to_numpy()] = pc.indices_nonzero(
            batch_indices.is_valid()
        ).to_numpy()
        cache_misses = np.flatnonzero(cache_indices < 0)
        cache_indices[cache_misses] = len(self._known) + np.arange(len(cache_misses))
        new_pieces = pieces.dictionary.take(cache_misses)
        all_ids = pa.concat_arrays([self._known_ids, self._encode_pieces(new_pieces)])
        if (
            self._known.nbytes + new_pieces.nbytes + all_ids.nbytes
            <= self._memory_bytes
        ):
            self._known, self._known_ids = (
                pa.concat_arrays([self._known, new_pieces]),
                all_ids,
            )
        else:
            self._known, self._known_ids = pieces.dictionary, all_ids.take(
                cache_indices
            )

        ids_by_piece = all_ids.take(cache_indices[pieces.indices.to_numpy()])
        return to_list_array(
            ids_by_piece.offsets.to_numpy()[
                np.searchsorted(piece_offsets, text_offsets)
            ],
            ids_by_piece.flatten(),
        )


def _supports_piecewise_encoding(definition: dict) -> bool:
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    model = definition["model"]
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space", True)
        and not definition.get("normalizer")
        and model.get("type") == "BPE"
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and sum(len(token) == 1 for token in model["vocab"]) >= 256
        and not any(
            token["lstrip"] or token["rstrip"] or " " in token["content"]
            for token in definition["added_tokens"]
        )
    )


@cached_for_stage
def encoder_for(definition: str) -> TextEncoder:
    """Return the fastest exact encoder for a tokenizer's JSON definition. Cached per worker for the current stage."""
    return (
        CachedPieceEncoder(definition)
        if _supports_piecewise_encoding(json.loads(definition))
        else TextEncoder(definition)
    )
