"""Byte-level BPE: encode text to token ids with character offsets, and decode to bytes and text.

The ``tokenizers`` library applies the merges. It uses an alphabet of 256 printable characters,
one per byte, so a token may hold only part of a character; decoding therefore maps tokens back to
bytes and concatenates them before interpreting them as UTF-8.
"""

import base64
import os
from collections.abc import Sequence
from functools import cached_property, partial
from itertools import batched, count
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer, models, pre_tokenizers

from gridrisk.llm.batches import (
    map_arrow_batches,
    to_binary_array,
    lengths_to_offsets,
    from_utf8_buffers,
    split_long_text,
    to_utf8_buffers,
)

DEFAULT_RANKS = "byte_bpe_50k.tiktoken"

# Output columns supported by ``encode``, with their Spark SQL types.
OUTPUT_TYPES = {
    "n_tokens": "bigint",
    "ids": "array<int>",
    "packed_ids": "binary",
    "starts": "array<int>",
    "ends": "array<int>",
    "n_split": "bigint",
    "decoded": "binary",
    "lossless": "boolean",
}

# Each task caches token ids for this many bytes of words, so common words are encoded only once.
_MAX_CACHE_BYTES = 3 << 20
_WORDS_PER_CALL = 1024


def build_byte_alphabet() -> list[str]:
    """Map each byte to its own character if visible, else to the next unused one from U+0100."""
    fallback_chars = map(chr, count(256))
    byte_chars = map(chr, range(256))
    return [
        char if char.isprintable() and char != " " else next(fallback_chars)
        for char in byte_chars
    ]


class Vocabulary:
    """A byte-level BPE vocabulary over ``build_byte_alphabet``. A token's id is its rank."""

    def __init__(self, tokens: Sequence[bytes]):
        alphabet = build_byte_alphabet()
        self._spellings = [
            token.decode("latin-1").translate(alphabet) for token in tokens
        ]
        token_to_id = {
            token_str: rank for rank, token_str in enumerate(self._spellings)
        }
        # Two tokens merge if their concatenation is also a token, and lower ranks merge first.
        merges = [
            (token_str[:split], token_str[split:])
            for token_str in self._spellings
            for split in range(1, len(token_str))
            if token_str[:split] in token_to_id and token_str[split:] in token_to_id
        ]
        tokenizer = Tokenizer(models.BPE(token_to_id, merges, ignore_merges=True))
        tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
        self._definition = tokenizer.to_str().encode()
        self._remembered: dict[bytes, bytes] = {}
        self._room = _MAX_CACHE_BYTES

    @classmethod
    def from_ranks(cls, path: str | Path | None = None) -> "Vocabulary":
        """Read a local file of base64 tokens and ranks; by default the one in $TOKENIZER_DIR."""
        path = path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANKS)
        lines = (
            line.rpartition(b" ")
            for line in Path(path).read_bytes().splitlines()
            if line
        )
        tokens = {int(rank): base64.b64decode(token) for token, _, rank in lines}
        return cls([tokens[rank] for rank in range(len(tokens))])

    def __len__(self) -> int:
        return len(self._spellings)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text. Special tokens are treated as ordinary text."""
        encoded_chunks = [self._encode_words(chunk) for chunk in split_long_text(texts)]
        ids = np.concatenate([ids for ids, _ in encoded_chunks])
        return pa.ListArray.from_arrays(
            sum(row_offsets for _, row_offsets in encoded_chunks), ids
        )

    def offsets(self, encoded: pa.ListArray) -> tuple[pa.ListArray, pa.ListArray]:
        """Return the start and end offsets of each token, in code points.

        Tokens that share the bytes of a character each span that whole character.
        """
        ids, row_offsets = _flatten_lists(encoded)
        char_counts = self._characters_begun[ids]
        ends = np.cumsum(char_counts, dtype=np.int32)
        ends -= np.repeat(np.insert(ends, 0, 0)[row_offsets[:-1]], np.diff(row_offsets))
        starts = ends - char_counts - self._continues[ids]
        return pa.ListArray.from_arrays(row_offsets, starts), pa.ListArray.from_arrays(
            row_offsets, ends
        )

    def decode(self, encoded: pa.ListArray) -> pa.LargeBinaryArray:
        """Decode each list of token ids to bytes. Null or unknown ids decode to U+FFFD."""
        ids, row_offsets = _flatten_lists(encoded)
        lookup_ids = np.where((ids >= 0) & (ids < len(self)), ids, len(self))
        data, offsets = to_utf8_buffers(self._bytes.take(lookup_ids))
        return from_utf8_buffers(data, offsets[row_offsets])

    def _encode_words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = to_utf8_buffers(texts)
        boundaries = _find_word_boundaries(data, offsets)
        words = from_utf8_buffers(data, boundaries).dictionary_encode()
        unique_words = words.dictionary.to_numpy(zero_copy_only=False)
        packed_ids = np.fromiter(
            map(self._remembered.get, unique_words), object, len(unique_words)
        )
        is_cache_miss = ~packed_ids.astype(bool)
        packed_ids[is_cache_miss] = self._merge(unique_words[is_cache_miss])
        id_bytes, word_offsets = to_utf8_buffers(
            pa.array(packed_ids, pa.large_binary()).take(words.indices)
        )
        return (
            id_bytes.view(np.int32),
            word_offsets[np.searchsorted(boundaries, offsets)] // 4,
        )

    def _merge(self, words: np.ndarray) -> np.ndarray:
        """Encode words with the tokenizer and return each word's token ids as packed bytes."""
        flat_ids = []
        for batch in batched(map(bytes.decode, words), _WORDS_PER_CALL):
            flat_ids += self._tokenizer.encode_batch_fast(
                [batch], is_pretokenized=True
            )[0].ids
        ids = np.array(flat_ids, np.int32)
        byte_offsets = lengths_to_offsets(list(map(len, words)))
        word_offsets = np.searchsorted(
            lengths_to_offsets(self._lengths[ids]), byte_offsets
        )
        packed_ids = from_utf8_buffers(ids.view(np.uint8), 4 * word_offsets).to_numpy(
            zero_copy_only=False
        )
        if byte_offsets[-1] <= self._room:
            self._room -= byte_offsets[-1]
            self._remembered.update(zip(words, packed_ids))
        return packed_ids

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        return Tokenizer.from_buffer(self._definition)

    @cached_property
    def _bytes(self) -> pa.LargeBinaryArray:
        char_to_byte = {
            ord(char): byte for byte, char in enumerate(build_byte_alphabet())
        }
        tokens = [
            token_str.translate(char_to_byte).encode("latin-1")
            for token_str in self._spellings
        ]
        return pa.array([*tokens, "�".encode()], pa.large_binary())

    @cached_property
    def _lengths(self) -> np.ndarray:
        return np.diff(to_utf8_buffers(self._bytes)[1])

    @cached_property
    def _characters_begun(self) -> np.ndarray:
        data, offsets = to_utf8_buffers(self._bytes)
        return np.diff(lengths_to_offsets(data >> 6 != 0b10)[offsets]).astype(np.int32)

    @cached_property
    def _continues(self) -> np.ndarray:
        data, offsets = to_utf8_buffers(self._bytes)
        return data[offsets[:-1]] >> 6 == 0b10


def encode(
    documents: DataFrame,
    vocabulary: Vocabulary,
    outputs: Sequence[str] = ("n_tokens", "ids", "starts", "ends"),
    carry: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Tokenize each ``text`` and return the requested ``outputs``, without a shuffle.

    ``ids`` holds the token ids, and ``packed_ids`` the same as little-endian 32-bit integers.
    ``starts`` and ``ends`` are character offsets, and ``n_split`` counts tokens that start inside
    a character. ``decoded`` holds the decoded bytes, and ``lossless`` whether they equal the text.
    Null or empty text has no tokens. Very long text is encoded in chunks, which does not change
    the result.
    """
    schema = ", ".join(f"{name} {OUTPUT_TYPES[name]}" for name in outputs)
    batch_fn = partial(_encode_batch, vocabulary, frozenset(outputs))
    return map_arrow_batches(documents, ["text"], batch_fn, schema, carry)


def decode(
    encoded: DataFrame, vocabulary: Vocabulary, carry: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Decode each list of ``ids`` to its exact bytes (``decoded``) and a string (``text``).

    Incomplete characters become U+FFFD in ``text``. A null list is treated as empty.
    """

    def decode_batch(ids: pa.ListArray) -> dict:
        decoded = vocabulary.decode(ids)
        texts = [value.decode(errors="replace") for value in decoded.to_pylist()]
        return {"decoded": decoded, "text": texts}

    return map_arrow_batches(
        encoded, ["ids"], decode_batch, "decoded binary, text string", carry
    )


def _encode_batch(
    vocabulary: Vocabulary, wanted: frozenset[str], texts: pa.Array
) -> dict:
    encoded = vocabulary.encode(texts)
    ids, row_offsets = _flatten_lists(encoded)
    packed_ids = from_utf8_buffers(
        ids.astype("<i4", copy=False).view(np.uint8), 4 * row_offsets
    )
    columns = {
        "ids": encoded,
        "n_tokens": np.diff(row_offsets),
        "packed_ids": packed_ids,
    }
    if wanted & {"starts", "ends", "n_split"}:
        starts, ends = vocabulary.offsets(encoded)
        columns |= {
            "starts": starts,
            "ends": ends,
            "n_split": _count_overlapping_tokens(starts, ends),
        }
    if wanted & {"decoded", "lossless"}:
        columns["decoded"] = vocabulary.decode(encoded)
        columns["lossless"] = pc.equal(columns["decoded"], to_binary_array(texts))
    return columns


def _count_overlapping_tokens(starts: pa.ListArray, ends: pa.ListArray) -> np.ndarray:
    """Count the tokens in each text that start before the previous token ends."""
    overlaps = (
        np.flatnonzero(_flatten_lists(starts)[0][1:] < _flatten_lists(ends)[0][:-1]) + 1
    )
    row_offsets = _flatten_lists(starts)[1]
    same_row_overlaps = overlaps[~np.isin(overlaps, row_offsets)]
    return np.diff(np.searchsorted(same_row_overlaps, row_offsets))


def _find_word_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Find byte offsets no token crosses: between texts, and where whitespace follows a word."""
    # Every non-ASCII whitespace character has one of these as its second-to-last byte.
    may_be_whitespace = np.isin(np.arange(256), (0x80, 0x81, 0x9A, 0xC2))
    space_offsets = np.flatnonzero((data[2:] == ord(" ")) | (data[2:] == ord("\n"))) + 2
    prev_bytes = data[space_offsets - 1]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[space_offsets] = (prev_bytes > 0x20) & (
        (prev_bytes < 0x80) | ~may_be_whitespace[data[space_offsets - 2]]
    )
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)


def _flatten_lists(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    lengths = lists.value_lengths().fill_null(0).to_numpy()
    return lists.flatten().fill_null(-1).to_numpy(), lengths_to_offsets(lengths)
